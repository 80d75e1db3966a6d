-- uses: distinct_captures
-- Each capture with its version, memory in MB, and its settings and properties as maps.
SELECT *, (packed_version >> 24) & 255 AS major, (packed_version >> 16) & 255 AS minor,
       packed_version & 65535 AS build,
       total_physical_memory_kb // 1024 AS ram_mb, available_physical_memory_kb // 1024 AS free_mb,
       map_from_entries([(c.name, c.value) FOR c IN config]) AS configured,
       map_from_entries([(c.name, c.value_in_use) FOR c IN config]) AS in_use,
       map_from_entries([(p.name, p.value) FOR p IN properties]) AS property,
       TRY_CAST(property['EditionID'] AS BIGINT) AS edition_id,
       TRY_CAST(property['EngineEdition'] AS BIGINT) AS engine_edition
FROM distinct_captures
