"""Catalog tables bucketed by session key.

Most capture reports join threads, sessions, requests and tasks on the session key. With unbucketed files, each of
these reports shuffles all four views. Bucketing incurs that shuffle only once, at write time.
"""

from pyspark.sql.functions import expr

from fleetpulse.functions.times import utc_date
from fleetpulse.keys import CAPTURE_KEY, SESSION_KEY
from fleetpulse.sources.telemetry import DAY_PARTITION, Telemetry

# Locks are not bucketed: they can be heavily skewed toward one session, and reports aggregate them before any shuffle.
BUCKET_KEYS = {
    "processes": [*CAPTURE_KEY, "spid"],
    "sessions": SESSION_KEY,
    "requests": SESSION_KEY,
    "tasks": SESSION_KEY,
}

# Spark session config that lets joins on the request key reuse the session key bucketing without a shuffle.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def save_bucketed(fleet: Telemetry, database: str, buckets: int) -> None:
    """Append the session views of ``fleet`` to bucketed tables of the same name in an existing catalog ``database``.

    Tables are partitioned by day and created if missing. Saving a time range again only appends duplicate rows,
    which reports count once.
    """
    if buckets < 1:
        raise ValueError("there must be at least one bucket")
    for view, keys in BUCKET_KEYS.items():
        df = (
            getattr(fleet, view)
            .distinct()
            .withColumn(DAY_PARTITION, expr(utc_date("captured_at")))
        )
        writer = (
            df.repartition(buckets, *keys)
            .write.partitionBy(DAY_PARTITION)
            .bucketBy(buckets, *keys)
        )
        writer.sortBy(*keys).saveAsTable(
            f"{database}.{view}", format="parquet", mode="append"
        )
