SELECT DISTINCT * FROM sessions
