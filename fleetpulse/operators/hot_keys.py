"""Skew-aware lookups, aggregates and row numbering for groups that may be too large for a single task.

A window is the cheapest way to number or aggregate the rows of a group, but it processes the whole group in one task.
Jobs therefore call ``find_hot_groups`` on their input first. Only the hot groups use a distributed implementation,
which spreads them across many tasks and gives the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from fleetpulse.cluster import checkpoint, shared_folder

# Session config key and default for the maximum rows of one group in a single task. At the default size,
# the most expensive step, computing counts over a blocking graph, uses about 300 MB.
GROUP_ROWS_PER_TASK_KEY = "spark.fleetpulse.groupRowsPerTask"
DEFAULT_GROUP_ROWS_PER_TASK = 32_768

# Keys of the groups that are too large for a single task, or None if there are none.
HotGroups = DataFrame | None
Transform = Callable[[DataFrame], DataFrame]


def find_hot_groups(table: DataFrame, keys: list[str]) -> HotGroups:
    """Return the keys of the groups in ``table`` above the per-task row limit, or None. Scans only the key columns.

    Hot groups require the shared folder. It is checked here so that a missing setting fails fast, even without skew.
    """
    shared_folder(table.sparkSession)
    max_rows = int(
        table.sparkSession.conf.get(
            GROUP_ROWS_PER_TASK_KEY, str(DEFAULT_GROUP_ROWS_PER_TASK)
        )
    )
    hot_keys = table.groupBy(*keys).count().where(col("count") > max_rows).select(*keys)
    return None if hot_keys.isEmpty() else checkpoint(hot_keys)


def apply_with_skew_split(
    rows: DataFrame, hot: HotGroups, default_fn: Transform, skew_fn: Transform
) -> DataFrame:
    """Apply ``skew_fn`` to the rows of hot groups and ``default_fn`` to all other rows, then union the results."""
    if hot is None:
        return default_fn(rows)
    regular_rows, hot_rows = (
        rows.join(hot, hot.columns, how).select(*rows.columns)
        for how in ("left_anti", "left_semi")
    )
    return default_fn(regular_rows).unionByName(skew_fn(hot_rows))


def look_up(
    rows: DataFrame, entries: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup table ``entries``, which has one row per key. The first key must be a string column.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle. Entries that were
    just aggregated by the join key would skip that shuffle, so the key is recomputed to force one.
    """
    return rows.join(entries.withColumn(keys[0], concat(keys[0], lit(""))), keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: list[str], totals: dict[str, str], hot: HotGroups
) -> DataFrame:
    """Add per-group aggregates to each row. ``totals`` maps column names to SQL aggregates. Keys must not be null."""

    def aggregate_with_window(regular_rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return regular_rows.withColumns(
            {name: expr(agg_sql).over(window) for name, agg_sql in totals.items()}
        )

    def aggregate_with_join(hot_rows: DataFrame) -> DataFrame:
        hot_rows = checkpoint(hot_rows)
        aggregates = hot_rows.groupBy(*keys).agg(
            *(expr(agg_sql).alias(name) for name, agg_sql in totals.items())
        )
        return look_up(hot_rows, aggregates, keys)

    return apply_with_skew_split(rows, hot, aggregate_with_window, aggregate_with_join)


def with_sort_position(
    rows: DataFrame, keys: list[str], order_by: Sequence[Column | str], hot: HotGroups
) -> DataFrame:
    """Add ``sort_position``, the 1-based row number within each group sorted by ``order_by``. Keys must not be null.

    A global sort spreads each hot group across consecutive partitions. Rows are numbered within each partition, then
    offset using a running total of the group's per-partition row counts.
    """

    def number_with_window(regular_rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return regular_rows.withColumn(
            "sort_position", row_number().over(window).cast("bigint")
        )

    def number_with_offsets(hot_rows: DataFrame) -> DataFrame:
        partition_key = [*keys, "_task"]
        id_columns = {
            "_task": spark_partition_id(),
            "_row": monotonically_increasing_id(),
        }
        sorted_rows = checkpoint(
            hot_rows.orderBy(*keys, *order_by).withColumns(id_columns)
        )
        partition_stats = sorted_rows.groupBy(*partition_key).agg(
            expr("count(*) AS size"), expr("max(_row) AS last_row")
        )
        last_position = F.sum("size").over(Window.partitionBy(*keys).orderBy("_task"))
        offsets = partition_stats.select(
            *partition_key, (last_position - col("last_row")).alias("_shift")
        )
        return sorted_rows.join(offsets, partition_key).select(
            *rows.columns, expr("_row + _shift AS sort_position")
        )

    return apply_with_skew_split(rows, hot, number_with_window, number_with_offsets)
