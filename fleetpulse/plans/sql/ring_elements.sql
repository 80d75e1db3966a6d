-- uses: distinct_captures
-- Each distinct, uncut ring record of a known capture, with its time and a map of its non-blank leaves.
SELECT server, captured_at, ring_buffer_type, record, pools,
       captured_at - to_milliseconds(ms_ticks - ticks) AS event_time,
       map_from_entries([(regexp_extract(leaf, '\w+'), split_part(leaf, '>', 2))
                         FOR leaf IN regexp_extract_all(record, '<\w+>\s*[^<\s][^<]*')]) AS leaves,
       TRY_CAST(leaves['TotalPhysicalMemory'] AS BIGINT) // 1024 AS total_physical_mb,
       TRY_CAST(leaves['AvailablePhysicalMemory'] AS BIGINT) // 1024 AS free_physical_mb,
       TRY_CAST(leaves['AvailableVirtualAddressSpace'] AS BIGINT) // 1024 AS free_address_space_mb,
       TRY_CAST(leaves['TotalPageFile'] AS BIGINT) // 1024 AS total_page_file_mb,
       TRY_CAST(leaves['AvailablePageFile'] AS BIGINT) // 1024 AS free_page_file_mb
FROM (SELECT DISTINCT * FROM ring_records)
JOIN distinct_captures USING (server, captured_at)
WHERE record LIKE '<Record%</Record>'
