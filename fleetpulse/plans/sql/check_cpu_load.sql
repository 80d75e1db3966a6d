-- uses: cpu_slices
SELECT server, captured_at, min(idle_pct) AS lowest_idle_pct,
       CASE WHEN bool_or(idle_pct < 10) THEN 'warn_over_90'
            WHEN bool_or(idle_pct < 30) THEN 'warn_over_70'
            ELSE 'ok' END AS verdict
FROM cpu_slices
GROUP BY ALL
