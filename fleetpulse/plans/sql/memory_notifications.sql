-- uses: ring_elements
SELECT server, captured_at, event_time, leaves['Notification'] AS notification, COLUMNS('_mb$')
FROM ring_elements
WHERE ring_buffer_type = 'RING_BUFFER_RESOURCE_MONITOR'
