"""Server memory usage: buffer pool, memory clerks, cache eviction and in-memory tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.text import is_in
from fleetpulse.functions.times import ticks_to_timestamp
from fleetpulse.functions.units import bytes_to_mb, pages_to_mb, total, truncated_mean
from fleetpulse.keys import CAPTURE_KEY, OBJECT_KEY
from fleetpulse.operators.captures import explode_capture_entries
from fleetpulse.operators.catalog import get_catalog_objects, with_database_name

# Memory clerks reported individually. The rest are aggregated under "Others".
NAMED_CLERKS = (
    "CACHESTORE_COLUMNSTOREOBJECTPOOL",
    "CACHESTORE_CLRPROC",
    "CACHESTORE_OBJCP",
    "CACHESTORE_PHDR",
    "CACHESTORE_SQLCP",
    "CACHESTORE_TEMPTABLES",
    "MEMORYCLERK_SQLBUFFERPOOL",
    "MEMORYCLERK_SQLCLR",
    "MEMORYCLERK_SQLGENERAL",
    "MEMORYCLERK_SQLLOGPOOL",
    "MEMORYCLERK_SQLOPTIMIZER",
    "MEMORYCLERK_SQLQUERYCOMPILE",
    "MEMORYCLERK_SQLQUERYEXEC",
    "MEMORYCLERK_SQLQUERYPLAN",
    "MEMORYCLERK_SQLSTORENG",
    "MEMORYCLERK_XTP",
    "OBJECTSTORE_LOCK_MANAGER",
    "OBJECTSTORE_SNI_PACKET",
    "USERSTORE_DBMETADATA",
    "USERSTORE_OBJPERM",
)


def compute_buffer_pool_usage(buffer_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate cached pages per database and NUMA node, including page density and average read latency."""
    group_keys = [*CAPTURE_KEY, "database_id", "numa_node", "is_in_bpool_extension"]
    usage = (
        buffer_pages.where("file_id IS NOT NULL AND page_id IS NOT NULL")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            expr("count(DISTINCT file_id, page_id) AS pages"),
            expr("sum(row_count) AS row_count"),
            expr("sum(free_space_in_bytes) AS free_bytes"),
            expr(f"{truncated_mean('read_microsec')} AS avg_read_microsec"),
        )
    )
    return with_database_name(usage, catalog, name_resource_database=True).selectExpr(
        *group_keys,
        "database_name",
        "pages",
        f"{pages_to_mb('pages')} AS size_mb",
        "row_count div pages AS rows_per_page",
        "free_bytes div pages AS free_bytes_per_page",
        "avg_read_microsec",
    )


def compute_memory_clerk_usage(captures: DataFrame) -> DataFrame:
    """Sum allocated KB per capture and clerk type. The ``Others`` group excludes locked (AWE) pages."""
    is_named = is_in("type", NAMED_CLERKS)
    allocated_kb = total(
        "pages_kb",
        "virtual_memory_committed_kb",
        "shared_memory_committed_kb",
        f"IF({is_named}, awe_allocated_kb, 0)",
    )
    return (
        explode_capture_entries(captures, "clerks")
        .where("type IS NOT NULL")
        .groupBy(*CAPTURE_KEY, expr(f"IF({is_named}, type, 'Others') AS clerk_type"))
        .agg(expr(f"sum({allocated_kb}) AS allocated_kb"))
    )


def get_cache_clock_activity(captures: DataFrame) -> DataFrame:
    """Return caches with at least one clock hand sweep. Sweeps evict entries under memory pressure."""
    cache_lookup = (
        "get(caches, int(array_position(caches.cache_address, cache_address)) - 1)"
    )
    group_exprs = [
        "cache.name AS cache_name",
        "cache.type AS cache_type",
        "clock_hand",
        "clock_status",
        "cache.pages_kb AS pages_kb",
        "cache.entries_count AS entries_count",
        f"{ticks_to_timestamp('last_tick_time')} AS last_move",
    ]
    return (
        explode_capture_entries(captures, "clock_hands", "caches", "ms_ticks")
        .selectExpr("* EXCEPT (caches)", f"{cache_lookup} AS cache")
        .where("rounds_count > 0 AND cache IS NOT NULL")
        .groupBy(*CAPTURE_KEY, *map(expr, group_exprs))
        .agg(
            expr("sum(rounds_count) AS rounds"),
            expr("sum(removed_all_rounds_count) AS removed"),
            expr("sum(updated_last_round_count) AS updated"),
            expr("sum(cache.pages_kb) AS total_pages_kb"),
            expr("sum(cache.entries_count) AS total_entries"),
        )
    )


def compute_in_memory_usage(
    captures: DataFrame, eligibility: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the memory usage of in-memory tables at three levels: per consumer, per eligible database and total."""

    def select_level(
        df: DataFrame, level: str, item: tuple[str, str], sizes: list[str], unit: str
    ) -> DataFrame:
        projected = df.selectExpr(
            *CAPTURE_KEY,
            f"'{level}'",
            f"bigint({item[0]})",
            f"string({item[1]})",
            *sizes,
            f"'{unit}'",
        )
        return projected.toDF(
            *CAPTURE_KEY, "level", "item_id", "item_name", "allocated", "used", "unit"
        )

    consumers = explode_capture_entries(captures, "memory_consumers")
    object_consumers = consumers.where("object_id > 0").join(
        get_catalog_objects(catalog), OBJECT_KEY, "left"
    )
    totals = consumers.groupBy(*CAPTURE_KEY).agg(
        expr("sum(allocated_bytes) AS allocated_bytes"),
        expr("sum(used_bytes) AS used_bytes"),
    )
    databases = (
        explode_capture_entries(captures, "table_memory")
        .selectExpr(
            *CAPTURE_KEY,
            "database_id",
            "stack(2, table_allocated_kb, table_used_kb, index_allocated_kb, index_used_kb) AS (allocated, used)",
        )
        .groupBy(*CAPTURE_KEY, "database_id")
        .agg(expr("sum(allocated) AS allocated"), expr("sum(used) AS used"))
        .join(eligibility.where("is_eligible"), [*CAPTURE_KEY, "database_id"])
    )
    sizes_mb = [bytes_to_mb("allocated_bytes"), bytes_to_mb("used_bytes")]
    return (
        select_level(
            object_consumers, "consumer", ("consumer_id", "object_name"), sizes_mb, "MB"
        )
        .unionByName(select_level(totals, "total", ("NULL", "NULL"), sizes_mb, "MB"))
        .unionByName(
            select_level(
                databases,
                "database",
                ("database_id", "database_name"),
                ["allocated", "used"],
                "KB",
            )
        )
    )
