-- uses: capture_settings
WITH sized AS (
    SELECT *, [512, 819, 1228, 2048, 2560, 3072, 4096]
              [1 + len([band FOR band IN [2048, 4096, 8192, 12288, 24576, 32768] IF ram_mb > band])]::BIGINT AS os_reserve_mb,
           max_workers_count * MAP {'X64': 2, 'IA64': 4, 'X86': 0.5}[property['Architecture']]::DOUBLE AS stacks_mb,
           ram_mb - os_reserve_mb - stacks_mb - 256 * (property['Architecture'] = 'X86')::INT AS spare
    FROM capture_settings
)
SELECT server, captured_at, os_reserve_mb, stacks_mb,
       CASE WHEN spare IS NULL OR ram_mb <= 32768 THEN spare
            WHEN edition_id IN (284895786, 1293598313) THEN least(trunc(spare), 65536)
            WHEN edition_id = -1534726760 THEN least(trunc(spare), 131072)
            WHEN engine_edition IN (3, 8) THEN spare END AS recommended_mb,
       configured['max server memory (MB)'] AS max_mb,
       CASE WHEN stacks_mb IS NULL THEN 'warn_unknown_architecture'
            WHEN max_mb > recommended_mb THEN 'warn_above_recommended'
            ELSE 'ok' END AS verdict
FROM sized
