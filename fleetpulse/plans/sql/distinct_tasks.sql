SELECT DISTINCT * FROM tasks
