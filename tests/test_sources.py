"""Test file I/O, atomic store loads and the shared cluster directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fleetpulse import Store, Telemetry
from fleetpulse.cluster import new_scratch_path, shared_folder
from fleetpulse.functions.times import utc_date
from fleetpulse.plans.health import check_memory_pressure
from fleetpulse.plans.workload import frequent_queries
from fleetpulse.sources.files import FORMAT_OPTIONS, read_files, read_table, write_files
from fleetpulse.sources.store import ConcurrentWriteError
from tests import rows
from tests.rows import NOON, at
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    write_landing_file,
    stopped,
    values,
)


def get_formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_special_characters_and_timestamps_round_trip(spark, tmp_path, file_format):
    texts = [
        '"SELECT a, "b"\nFROM c"',
        " padded ",
        "a\r\nb\rc",
        "back\\slash\\",
        "#🚚",
        "NULL",
        "",
        None,
    ]
    df = frame(
        "text STRING, time TIMESTAMP, n BIGINT",
        [(text, at(milliseconds=n), n) for n, text in enumerate(texts)],
    )
    write_files(df, str(tmp_path / "out"), file_format)
    assert_same_rows(
        read_files(spark, df.schema, str(tmp_path / "out"), file_format), df
    )


def test_write_files_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(Exception, match="already exists"):
        write_files(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_columns_missing_from_older_schema_read_as_null(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "requests",
        make_arrow_table("requests", [rows.request(51)]).drop_columns(
            ["dop", "live_plan"]
        ),
    )
    write_landing_file(tmp_path, "requests", [rows.request(52, dop=4)])
    assert sorted(
        values(Telemetry.open(spark, str(tmp_path)).requests, "session_id", "dop")
    ) == [(51, None), (52, 4)]


def test_unknown_tables_and_formats_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown table"):
        read_table(spark, "weather", "anywhere")
    with pytest.raises(ValueError, match="unknown file format"):
        read_table(spark, "requests", "anywhere", "xlsx")
    with pytest.raises(ValueError, match="unknown tables"):
        Telemetry.empty(spark).replace(weather=spark.range(1))


def test_split_assigns_each_row_to_exactly_one_load(fleet_of):
    fleet = fleet_of(
        requests=[rows.request(hour, captured_at=at(hours=hour)) for hour in range(7)]
    )
    assert [
        values(load.requests, "session_id") for load in fleet.split("requests", 3)
    ] == [[0, 1], [2, 3], [4, 5, 6]]


def test_predicate_pushdown_and_column_pruning(spark, sample, sample_source):
    assert "GreaterThanOrEqual(captured_at" in get_formatted_plan(
        sample.between(since=NOON).requests
    )
    assert "schedulers" not in get_formatted_plan(
        check_memory_pressure(spark, sample_source)
    )
    plan = get_formatted_plan(frequent_queries(spark, sample_source))
    assert (
        "In(event_name" in plan
        and "struct<event_id:bigint,event_name:string,event_data:string>" in plan
    )
    assert plan.count("field(event_data") == 1


def test_time_range_filter_prunes_day_partitions(spark, tmp_path):
    for day in range(3):
        partition_dir = tmp_path / "requests.parquet" / f"day={at(days=day).date()}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("requests", [rows.request(day, captured_at=at(days=day))]),
            partition_dir / "0.parquet",
        )
    fleet = Telemetry.open(spark, str(tmp_path))
    assert (fleet.requests.count(), "day" in fleet.requests.columns) == (3, False)

    # Add a synthetic corrupt file so the read fails if this partition is not pruned.
    (partition_dir / "1.parquet").write_text("not a table")
    assert values(fleet.between(at(hours=1), at(hours=25)).requests, "session_id") == [
        1
    ]


def make_day_key_df(*pairs: tuple):
    return frame("day STRING, key BIGINT", list(pairs))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store whose table ``t`` has keys 1 and 2 in partition ``a`` and a null key in partition ``b``."""
    store = Store(spark, str(tmp_path / "store"))
    with store.load() as load:
        load.append("t", make_day_key_df(("a", 1), ("a", 2), ("b", None)), "day")
    return store


def test_insert_new_skips_existing_keys(store):
    with store.load() as load:
        inserted_df = load.insert_new(
            "t",
            make_day_key_df(("a", 2), ("a", 3), ("b", None), (None, 4)),
            ["key"],
            "day",
        )
    assert sorted(values(inserted_df, "key")) == [3, 4]
    assert store.read("t").count() == 5
    assert sorted(values(store.read("t", ["a", "z"]), "key")) == [1, 2, 3]


def test_deduplication_reads_only_the_incoming_time_ranges(store):
    def make_timestamped_df(*hours: int | None):
        return frame(
            "key BIGINT, time TIMESTAMP",
            [(hour, hour and at(hours=hour)) for hour in hours],
        )

    day = utc_date("time")
    incoming_df = make_timestamped_df(2, 3, 4, 26, 80, None)
    with store.load() as load:
        load.append("timed", make_timestamped_df(1, 2, 4, 5, 25, 26, 50, None), day)
        assert set(
            values(load.read_around("timed", incoming_df, day, "time"), "key")
        ) == {2, 4, 26, None}
        assert sorted(
            values(
                load.insert_new("timed", incoming_df, ["key"], day, time="time"), "key"
            )
        ) == [3, 80]


def test_merge_rewrites_only_affected_partitions(store):
    unaffected_paths = store.current().paths("t", ["b"])
    with store.load() as load:
        load.merge(
            "t",
            make_day_key_df(("a", 4)),
            lambda combined_df: combined_df.groupBy("day").sum().toDF("day", "key"),
            "day",
        )
    assert set(values(store.read("t"))) == {("a", 7), ("b", None)}
    assert store.current().paths("t", ["b"]) == unaffected_paths


def test_compaction_merges_directories_and_preserves_rows(store):
    with store.load() as load:
        load.append("t", make_day_key_df(("a", 3)), "day")
    previous_version = store.current()
    with store.load() as load:
        load.compact("t")
    assert (len(previous_version.paths("t")), len(store.current().paths("t"))) == (3, 2)
    assert_same_rows(store.read("t"), previous_version.read("t"))


def test_failed_load_leaves_all_tables_unchanged(store):
    with stopped(), store.load() as load:
        load.overwrite("t", make_day_key_df(("a", 9)))
        load.append("other", make_day_key_df(("a", 9)))
    assert store.read("t").count() == 3
    with pytest.raises(LookupError):
        store.read("other")
    assert len(store.unused_folders()) == 2


def test_dropped_partitions_stay_readable_and_are_reported_as_unused(store):
    snapshot_df = store.read("t")
    dropped_paths = store.current().paths("t", ["a"])
    with store.load() as load:
        load.drop_partitions("t", ["a"])
    assert (snapshot_df.count(), store.read("t").count()) == (3, 1)
    assert store.unused_folders() == dropped_paths


def test_overwrite_each_routes_rows_to_multiple_tables(store):
    columns_by_table = {"t": ["key", "day"], "odd": ["key"], "none": ["day"]}
    routing_expr = "decode(key, 1, 'odd', 2, 't')"
    with store.load() as load:
        load.overwrite_each(
            columns_by_table,
            make_day_key_df(("a", 1), ("b", 2), ("c", 3)),
            routing_expr,
        )
    assert [values(store.read(table)) for table in columns_by_table] == [
        [(2, "b")],
        [(1,)],
        [],
    ]


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="other columns"), store.load() as load:
        load.append("t", spark.range(1))


def test_concurrent_write_rejects_second_commit(store):
    with pytest.raises(ConcurrentWriteError), store.load() as slow_load:
        slow_load.drop_partitions("t", ["a"])
        with store.load() as fast_load:
            fast_load.drop_partitions("t", ["b"])
    assert store.current().partitions("t") == ["a"]


def test_scratch_path_is_under_checkpoint_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark, "job")).parent == checkpoint_dir
    assert str(checkpoint_dir) in shared_folder(spark)


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("name", ["db2\\SALES", "db[3]", "db{4}*"])
def test_store_supports_glob_characters_in_target_path(spark, tmp_path, name):
    store = Store(spark, str(tmp_path / name))
    for row_count in (2, 3):
        with store.load() as load:
            load.overwrite("numbers", spark.range(row_count), "id % 2")
    assert sorted(values(store.read("numbers"), "id")) == [0, 1, 2]
    assert len(store.unused_folders()) == 1
