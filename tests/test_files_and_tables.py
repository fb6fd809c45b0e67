from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    time_ago,
    simulate_previous_run,
    configured,
    get_file_mtimes,
    create_df,
    keyed,
    physical_plan,
    count_scanned_rows,
    crash_before_write_to,
    make_tick,
)
from tickspark.files import Location, materialize, resolve_work_folder
from tickspark.operators.keyed import first_per_key
from tickspark.schemas import MESSAGE_POSITION_SCHEMA, PRICE_TICKS_SCHEMA
from tickspark.sources.versioned import (
    VersionedTable,
    daily_partition,
    create_message_table,
)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        Location(spark, tmp_path / "ticks"),
        PRICE_TICKS_SCHEMA,
        daily_partition("fetch_timestamp"),
    )


@pytest.fixture
def ticks(spark):
    return lambda *rows: create_df(spark, "price_ticks", rows)


def read_tick_ids(table):
    return sorted(row.tick_id for row in table.read().collect())


def test_removes_only_folders_created_in_current_run(spark, tmp_path):
    root = Location(spark, tmp_path)
    owned_folder = root.new_folder("work")
    for folder in (root / "theirs", owned_folder):
        (folder / "note").write_text("币")
    assert not any(
        folder.remove_if_own()
        for folder in (root, root / "theirs", owned_folder / "../theirs")
    )
    assert owned_folder.remove_if_own()
    assert root.names() == ["theirs"] and (root / "theirs/note").read_text() == "币"


def test_files_are_never_overwritten(spark, tmp_path):
    location = Location(spark, tmp_path / "note")
    location.write_text("first")
    with pytest.raises(FileExistsError):
        location.write_text("second")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_work_folder(cluster_session, "rows")


def test_failed_or_interrupted_replace_leaves_table_readable(open_table, ticks):
    open_table().replace(ticks(make_tick(1)))
    with pytest.raises(Exception, match="broken input"):
        open_table().replace(
            ticks(make_tick(2)).withColumn("name", F.raise_error("broken input"))
        )
    with crash_before_write_to("ticks"):
        open_table().replace(ticks(make_tick(3)))
    assert read_tick_ids(open_table()) == [1]
    open_table().replace(ticks(make_tick(4)))
    assert read_tick_ids(open_table()) == [4]


def test_append_is_idempotent_per_batch_and_rejects_stale_batch_id(open_table, ticks):
    for batch_id in (0, 1, 1, 2, 2):
        open_table().append(ticks(make_tick(batch_id)), batch_id)
    assert read_tick_ids(open_table()) == [0, 1, 2]
    with pytest.raises(ValueError, match="another checkpoint"):
        open_table().append(ticks(make_tick(9)), 0)


def test_merge_rewrites_only_affected_partitions(open_table, ticks):
    table = open_table()
    table.append(ticks(make_tick(1, at=time_ago(days=1)), make_tick(2), make_tick(3)))
    unaffected_files = table.read(["2025-01-14"]).inputFiles()
    table.merge(
        ticks(make_tick(2, price=5.0)),
        lambda df: first_per_key(df, ["tick_id"], [-F.col("current_price_usd")]),
    )
    assert keyed(table.read(), "tick_id", "current_price_usd") == {
        1: 1.0,
        2: 5.0,
        3: 1.0,
    }
    assert table.read(["2025-01-14"]).inputFiles() == unaffected_files


def test_expiry_retains_rows_at_cutoff_or_with_null_timestamp(open_table, ticks):
    table, cutoff = open_table(), time_ago(days=3)
    timestamps = [
        time_ago(days=9),
        time_ago(days=3, microseconds=1),
        cutoff,
        None,
        time_ago(days=-1),
    ]
    table.append(
        ticks(*(make_tick(tick_id, at=ts) for tick_id, ts in enumerate(timestamps)))
    )
    assert [table.expire("fetch_timestamp", cutoff) for _ in range(2)] == [2, 0]
    assert read_tick_ids(table) == [2, 3, 4]


def test_lazy_expiry_does_not_rewrite_files_or_affect_later_writes(
    open_table, ticks, tmp_path
):
    timestamps = [
        time_ago(days=9),
        time_ago(days=3, hours=2),
        time_ago(days=3, hours=1),
        time_ago(days=3),
        None,
    ]
    open_table().append(
        ticks(*(make_tick(tick_id, at=ts) for tick_id, ts in enumerate(timestamps)))
    )
    mtimes_before = get_file_mtimes(tmp_path, "*.parquet")
    assert [
        open_table().expire_lazily("fetch_timestamp", cutoff)
        for cutoff in (*timestamps[2:4], timestamps[3])
    ] == [2, 1, 0]
    assert get_file_mtimes(tmp_path, "*.parquet").items() <= mtimes_before.items()

    open_table().append(ticks(make_tick(5, at=timestamps[1])))
    open_table().compact(max_writes=1)
    assert read_tick_ids(open_table()) == [3, 4, 5]
    assert open_table().expire_lazily("fetch_timestamp", time_ago(days=2)) == 2
    assert open_table().partitions() == ["undated"]


def test_deduplication_scan_cost_is_independent_of_history_size(spark, tmp_path):
    def create_positions_df(start, end):
        """Create message positions for two topic partitions with widely separated offsets."""
        stack_expr = "stack(2, 0, id, 1, id + 500000) AS (partition_id, message_offset)"
        return spark.range(start, end).selectExpr("'raw' AS topic", stack_expr)

    table = create_message_table(Location(spark, tmp_path), MESSAGE_POSITION_SCHEMA)
    scanned_row_counts = []
    for end in range(1000, 10_001, 1000):
        table.append(create_positions_df(end - 1000, end))
        if end in (1000, 10_000):
            new_positions_df = table.not_stored(
                create_positions_df(end - 5, end + 5), MESSAGE_POSITION_SCHEMA.names
            )
            scanned_row_counts.append(count_scanned_rows(new_positions_df))
    assert new_positions_df.count() == 10
    with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = physical_plan(
            table.not_stored(
                create_positions_df(9995, 10_005), MESSAGE_POSITION_SCHEMA.names
            )
        )
    assert all(
        f"GreaterThanOrEqual(message_offset,{start})" in plan
        for start in (9995, 509_995)
    )
    assert scanned_row_counts == [2000, 2000]


def test_compaction_merges_each_append_once(open_table, ticks):
    table = open_table()
    for tick_id in range(7):
        table.append(ticks(make_tick(tick_id)))
        table.compact(max_writes=2)
    assert read_tick_ids(table) == list(range(7))
    assert len(table.read().inputFiles()) == 3


def test_repeated_replace_retains_only_current_and_previous_versions(open_table, ticks):
    table = open_table()
    for tick_id in range(4):
        previous_df = table.read()
        table.replace(ticks(make_tick(tick_id)))
    assert len(table.root.names()) == 2
    assert [row.tick_id for row in previous_df.collect()] == [2]


def test_vacuum_reports_but_does_not_delete_files_from_previous_run(
    open_table, ticks, tmp_path
):
    table = open_table()
    with simulate_previous_run():
        table.replace(ticks(make_tick(1)))
    (previous_run_file,) = get_file_mtimes(tmp_path, "*.parquet")
    for tick_id in (2, 3, 4):
        table.replace(ticks(make_tick(tick_id)))
    assert [Path(folder) for folder in table.vacuum()] == [previous_run_file.parent]
    assert len(get_file_mtimes(tmp_path, "*.parquet")) == 2 and read_tick_ids(
        table
    ) == [4]
