-- Every catalog object with its schema.
SELECT server, database_id, object_id, schema_id, o.name AS object_name, o.type AS object_type, s.name AS schema_name
FROM (SELECT server, database_id, unnest(objects, recursive := true) FROM db_catalog) o
LEFT JOIN (SELECT server, database_id, unnest(db_schemas, recursive := true) FROM db_catalog) s
    USING (server, database_id, schema_id)
