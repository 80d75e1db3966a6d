"""Tests that grouped operators return the same rows with or without skew handling and split hot keys across tasks."""

import random
from collections import Counter
from itertools import groupby
from unittest import mock

import pytest
from pyspark.sql.functions import expr

from fleetpulse.operators import hot_keys
from fleetpulse.operators.hot_keys import (
    GROUP_ROWS_PER_TASK_KEY,
    find_hot_groups,
    look_up,
    with_sort_position,
    with_group_aggregates,
)
from tests.support import collect_by_key, frame, settings, values

ORDER = ["score", "n"]


@pytest.fixture(scope="module")
def scores() -> list[tuple]:
    """Return skewed rows that include one hot server, one single-row server, and tied and null scores."""
    rng = random.Random(12)
    servers = (
        ["hot"] * 3000 + [f"db{rng.randrange(40)}" for _ in range(1000)] + ["lone"]
    )
    rng.shuffle(servers)
    return [
        (server, rng.choice([None, *range(50)]), n) for n, server in enumerate(servers)
    ]


@pytest.fixture
def table(spark, scores):
    """Yield the scores as a DataFrame, with Spark configured to treat it as too large to broadcast or fit in one task."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(spark, large_table_conf):
        yield frame("server STRING, score BIGINT, n BIGINT", scores).repartition(8)


def collect_ordered_by_server(scores: list[tuple]) -> dict[str, list[int]]:
    sorted_rows = sorted(
        scores, key=lambda row: (row[0], row[1] is not None, row[1], row[2])
    )
    return {
        server: [n for _, _, n in group]
        for server, group in groupby(sorted_rows, lambda row: row[0])
    }


def max_task_share_of_hot_rows(df) -> float:
    row_counts = Counter(
        partition
        for partition, server, *_ in values(df, "spark_partition_id()", "*")
        if server == "hot"
    )
    return max(row_counts.values()) / row_counts.total()


def find_hot_servers(df, limit: int):
    with settings(df.sparkSession, {GROUP_ROWS_PER_TASK_KEY: str(limit)}):
        return find_hot_groups(df, ["server"])


def test_group_is_hot_above_configured_threshold(table):
    assert (
        find_hot_groups(table, ["server"]) is None
        and find_hot_servers(table, 3000) is None
    )
    assert values(find_hot_servers(table, 2999)) == [("hot",)]


def test_shared_folder_is_required_even_without_hot_groups(table):
    with mock.patch.object(
        hot_keys, "shared_folder", side_effect=RuntimeError
    ), pytest.raises(RuntimeError):
        find_hot_groups(table, ["server"])


@pytest.mark.parametrize("limit", [3000, 100, 0])
def test_sort_positions_are_sequential_within_each_group(table, scores, limit):
    hot_groups = find_hot_servers(table, limit)
    assert collect_by_key(
        with_sort_position(table, ["server"], ORDER, hot_groups), "n", "sort_position"
    ) == {
        n: position
        for group in collect_ordered_by_server(scores).values()
        for position, n in enumerate(group, 1)
    }
    assert (
        with_sort_position(table.where("n < 0"), ["server"], ORDER, hot_groups).count()
        == 0
    )


@pytest.mark.parametrize("limit", [3000, 100, 0])
def test_group_aggregates_include_all_rows_in_group(table, scores, limit):
    expected_counts = Counter(
        server for server, score, _ in scores if score is not None
    )
    aggregated_df = with_group_aggregates(
        table, ["server"], {"scored": "count(score)"}, find_hot_servers(table, limit)
    )
    assert collect_by_key(aggregated_df, "n", "scored") == {
        n: expected_counts[server] for server, _, n in scores
    }
    assert (max_task_share_of_hot_rows(aggregated_df) < 0.5) == (limit < 3000)


def test_checkpoints_only_hot_group_rows(table):
    hot_groups = find_hot_servers(table, 100)
    with mock.patch.object(
        hot_keys, "checkpoint", wraps=hot_keys.checkpoint
    ) as checkpoint_spy:
        with_sort_position(table, ["server"], ORDER, hot_groups)
    assert set(values(checkpoint_spy.call_args.args[0], "server")) == {"hot"}


def test_lookup_against_aggregate_splits_hot_key_unlike_plain_join(table):
    sizes_df = table.groupBy("server").agg(expr("count(*) AS size"))
    assert max_task_share_of_hot_rows(table.join(sizes_df, "server")) == 1
    assert (
        max_task_share_of_hot_rows(look_up(table, sizes_df, ["server"], "inner")) < 0.5
    )
