-- uses: distinct_captures
SELECT server, captured_at, name AS cache_name, type AS cache_type, clock_hand, clock_status, pages_kb, entries_count,
       captured_at - to_milliseconds(ms_ticks - last_tick_time) AS last_move,
       sum(rounds_count)::BIGINT AS rounds, sum(removed_all_rounds_count)::BIGINT AS removed,
       sum(updated_last_round_count)::BIGINT AS updated, sum(pages_kb)::BIGINT AS total_pages_kb,
       sum(entries_count)::BIGINT AS total_entries
FROM (SELECT server, captured_at, ms_ticks, unnest(clock_hands, recursive := true) FROM distinct_captures)
JOIN (SELECT server, captured_at, unnest(caches, recursive := true) FROM distinct_captures)
    USING (server, captured_at, cache_address)
WHERE rounds_count > 0
GROUP BY ALL
