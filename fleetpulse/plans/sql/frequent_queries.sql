-- uses: completion_events
SELECT query_hash, count(*) AS executions
FROM completion_events
WHERE query_hash <> '0'
GROUP BY ALL
ORDER BY executions DESC, query_hash
LIMIT 100
