-- The name of every database.
SELECT server, database_id, name AS database_name FROM db_catalog
