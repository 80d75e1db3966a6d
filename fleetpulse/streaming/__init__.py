"""Streaming jobs that keep output tables correct despite late or duplicate rows.

Telemetry can arrive days late, and a watermark would drop it. These jobs therefore keep their deduplication state
in date-partitioned tables instead of Spark's state store. Each micro-batch reads only the affected partitions and
commits atomically, so replaying it after a restart is idempotent.

Lookup tables are reloaded for each micro-batch and filtered to the ranges that the batch needs. Streamed rows are
joined with the lookup data available at that moment, so a capture's record must land before its views.
"""
