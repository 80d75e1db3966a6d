"""Contention reports: blocking chains, waits and locks."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.keys import CAPTURE_KEY, REQUEST_KEY
from fleetpulse.models.wait_clusters import cluster_servers, build_wait_profiles
from fleetpulse.operators import blocking, locks, requests, waits
from fleetpulse.operators.hot_keys import find_hot_groups
from fleetpulse.sources.telemetry import Source, Telemetry


def waiter_blocker_report(
    spark: SparkSession, source: Source, pages: bool = False
) -> DataFrame:
    """Pair each waiting task with its blocking session and flag head blockers.

    If ``pages`` is set, page waits also include the page, its class and its owner.
    """
    telemetry = Telemetry.open(spark, source)
    pairs = requests.build_waiter_blocker_pairs(
        telemetry.sessions,
        telemetry.requests,
        telemetry.tasks,
        telemetry.captures,
        telemetry.plan_cache,
    )
    return waits.with_awaited_page(pairs) if pages else pairs


def block_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Count the sessions that each session blocks, directly or transitively."""
    return blocking.block_leaders(Telemetry.open(spark, source).processes)


def blocking_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each blocked session to its head blocker and flag whether that blocker is idle."""
    return blocking.blocking_chains(Telemetry.open(spark, source).processes)


def blocking_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group consecutive captures into blocking episodes, with the blocker, duration and waiter count."""
    telemetry = Telemetry.open(spark, source)
    return blocking.blocking_episodes(telemetry.processes, telemetry.captures)


def longest_wait_per_task(spark: SparkSession, source: Source) -> DataFrame:
    """Return the longest wait for each waiting task."""
    return waits.longest_wait_per_task(Telemetry.open(spark, source).tasks)


def wait_resources(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate waits by resource to expose contention on allocation pages, latches and remote servers."""
    telemetry = Telemetry.open(spark, source)
    return waits.wait_resources(telemetry.tasks, telemetry.db_catalog)


def wait_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise task waits in one row per request."""
    telemetry = Telemetry.open(spark, source)
    return waits.wait_summary(telemetry.tasks, telemetry.captures, telemetry.db_catalog)


def server_wait_clusters(
    spark: SparkSession, source: Source, num_clusters: int = 4
) -> DataFrame:
    """Cluster servers by wait profile so that similar servers can be tuned together."""
    return cluster_servers(
        build_wait_profiles(waits.task_waits(Telemetry.open(spark, source).tasks)),
        num_clusters,
    )


def blocked_objects(spark: SparkSession, source: Source) -> DataFrame:
    """Return the table or other resource that each blocked session is waiting on."""
    telemetry = Telemetry.open(spark, source)
    return locks.blocked_objects(
        telemetry.tasks, telemetry.processes, telemetry.db_catalog
    )


def request_wait_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the file, page, table and index each request waits on, distinguishing allocation and data pages."""
    telemetry = Telemetry.open(spark, source)
    return locks.wait_targets(telemetry.requests, telemetry.db_catalog)


def lock_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count each request's locks by resource, mode and status."""
    return locks.lock_summary(Telemetry.open(spark, source).lock_requests)


def resolved_locks(spark: SparkSession, source: Source) -> DataFrame:
    """Count each request's locks by database, schema, object, index and principal name."""
    telemetry = Telemetry.open(spark, source)
    return locks.resolved_locks(
        locks.lock_summary(telemetry.lock_requests), telemetry.db_catalog
    )


def lock_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Render each request's locks as XML nested by database and object, splitting large trees into numbered parts."""
    telemetry = Telemetry.open(spark, source)
    hot_groups = find_hot_groups(telemetry.lock_requests, CAPTURE_KEY)
    tree = locks.lock_tree(
        locks.lock_summary(telemetry.lock_requests), telemetry.db_catalog, hot_groups
    )
    return tree.selectExpr(
        *REQUEST_KEY,
        "part",
        "bigint(array_size(databases)) AS locked_databases",
        "to_xml(struct(databases AS database), map('rowTag', 'request', 'indent', '')) AS lock_tree",
    )
