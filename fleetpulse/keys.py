"""Join and grouping keys for fleet telemetry.

Session, request and task ids are unique only within a capture, and handles and database ids only within a
server. Every join and aggregation builds on one of these keys so that no scoping column is omitted.
"""

CAPTURE_KEY = ["server", "captured_at"]
SESSION_KEY = [*CAPTURE_KEY, "session_id"]
REQUEST_KEY = [*SESSION_KEY, "request_id"]
TRANSACTION_KEY = [*CAPTURE_KEY, "transaction_id"]

# task_address alone is unique within a capture. Including the nullable request key co-locates a request's tasks.
TASK_KEY = [*REQUEST_KEY, "task_address"]

DATABASE = ["server", "database_id"]
OBJECT_KEY = [*DATABASE, "object_id"]
BATCH = ["server", "sql_handle"]
