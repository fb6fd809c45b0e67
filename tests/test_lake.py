import json
from contextlib import nullcontext
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    time_ago,
    simulate_previous_run,
    assert_matches_sql,
    assert_same_rows,
    configured,
    get_file_mtimes,
    create_df,
    incoming,
    keyed,
    land,
    physical_plan,
    collect_records,
    stopping_at,
    make_tick,
)
from tickspark.files import Location
from tickspark.plans import lake, monitoring, reports
from tickspark.sources.lake import HourPartition, Lake
from tickspark.sources.objects import EXPORT_MANIFEST, read_json
from tickspark.sources.tables import read_table, read_ticks

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
YEAR_BOUNDARY_TICKS = [
    make_tick(1, at=time_ago(days=14, hours=18, microseconds=1)),
    make_tick(2, at=NEW_YEAR),
    make_tick(3),
]


def create_populated_lake(location, ticks):
    tick_lake = Lake(location)
    tick_lake.create()
    tick_lake.append(create_df(location.spark, "price_ticks", ticks), "test")
    return tick_lake


def test_lake_views_match_reports_after_repeated_setup(spark, awkward_dir, tmp_path):
    for _ in range(2):
        partitions_df = lake.lake_catalog_setup(
            spark, awkward_dir, output=str(tmp_path), database="views", today=NOW.date()
        )
    assert_matches_sql(partitions_df, "lake_catalog_setup", awkward_dir)
    assert_matches_sql(
        spark.table("views.daily_price_summary"), "daily_price_summary", awkward_dir
    )
    assert_matches_sql(
        spark.table("views.market_cap_distribution"),
        "cap_distribution_today",
        awkward_dir,
    )
    movers_df = reports.top_movers_today(spark, str(tmp_path))
    assert_matches_sql(movers_df, "top_movers_today", awkward_dir)
    assert collect_records(spark.table("views.top_movers_24h")) == collect_records(
        movers_df.drop("place")
    )
    for single_day_df in (
        spark.table("views.top_movers_24h"),
        reports.cap_distribution_of_day(spark, str(tmp_path)),
    ):
        assert "PartitionFilters: []" not in physical_plan(single_day_df)


def test_views_default_to_current_date(spark, tmp_path):
    ticks = [
        make_tick(1, "PAST", price_change_percentage_24h=1.0),
        make_tick(2, "NOW", datetime.now(UTC), price_change_percentage_24h=1.0),
    ]
    tick_lake = create_populated_lake(Location(spark, tmp_path), ticks)
    tick_lake.create_views()
    assert [
        row.symbol
        for row in spark.table(f"{tick_lake.database}.top_movers_24h").collect()
    ] == ["NOW"]


def test_columns_missing_from_files_read_as_null(spark, tmp_path):
    spark.range(1).toDF("tick_id").write.parquet(
        f"{tmp_path}/it's a lake/year=2025/month=1/day=5/hour=7"
    )
    tick_lake = Lake(Location(spark, tmp_path / "it's a lake"))
    tick_lake.create()
    assert collect_records(tick_lake.read().select("tick_id", "symbol", "hour")) == [
        {"tick_id": 0, "symbol": None, "hour": 7}
    ]


def test_batch_retry_after_failed_partition_registration_writes_no_duplicates(
    spark, tmp_path
):
    data_dir = land(
        tmp_path / "in",
        incoming_ticks=[
            incoming(1, batch_timestamp=NEW_YEAR),
            incoming(2),
            incoming(3),
        ],
    )
    options = {"output": str(tmp_path / "lake"), "database": "retried"}
    with stopping_at(
        type(spark), "sql", lambda _, statement: "ADD IF NOT EXISTS" in statement
    ):
        lake.lake_batch_load(spark, data_dir, **options)
    land(tmp_path / "in", incoming_ticks=[incoming(4)])
    assert_matches_sql(
        lake.lake_batch_load(spark, data_dir, **options), "lake_batch_load", data_dir
    )
    assert (tmp_path / "lake/year=2025/month=1/day=1/hour=0").is_dir()


def test_orphaned_files_from_killed_job_are_not_committed(spark, tmp_path):
    orphan_path = (
        f"{tmp_path}/_temporary/0/task_1_0001_m_000000/year=2025/month=1/day=15/hour=18"
    )
    create_df(spark, "price_ticks", [make_tick(1)]).write.parquet(orphan_path)
    assert (
        create_populated_lake(Location(spark, tmp_path), [make_tick(1)]).read().count()
        == 1
    )


@pytest.mark.parametrize("is_own", [True, False])
def test_expiration_persists_and_deletes_only_partitions_created_by_current_run(
    spark, tmp_path, is_own
):
    root = Location(spark, tmp_path)
    with nullcontext() if is_own else simulate_previous_run():
        tick_lake = create_populated_lake(root, YEAR_BOUNDARY_TICKS)
    mtimes = get_file_mtimes(tmp_path, "*.parquet")
    assert tick_lake.expire(NEW_YEAR) == {HourPartition(2024, 12, 31, 23): is_own}
    report = json.loads((tmp_path / "_expired/2025-01-01T00.json").read_text())
    assert report["deleted" if is_own else "left_on_storage"] == [
        f"{root}/year=2024/month=12/day=31/hour=23"
    ]

    spark.sql(f"DROP TABLE {tick_lake.table}")
    tick_lake = create_populated_lake(root, YEAR_BOUNDARY_TICKS)
    tick_lake.register_all_partitions()
    assert tick_lake.expire(NEW_YEAR) == {}
    for ticks_df in (tick_lake.read(), read_ticks(spark, str(root))):
        assert sorted(row.tick_id for row in ticks_df.collect()) == [2, 3]
    retained_mtimes = {
        path: mtime
        for path, mtime in mtimes.items()
        if "year=2025" in path.parts or not is_own
    }
    assert get_file_mtimes(tmp_path, "*.parquet") == retained_mtimes


def test_expiration_does_not_delete_partition_created_by_previous_run(spark, tmp_path):
    with simulate_previous_run():
        create_populated_lake(Location(spark, tmp_path), [make_tick(1)])
    assert create_populated_lake(Location(spark, tmp_path), [make_tick(2)]).expire(
        time_ago(days=-1)
    ) == {HourPartition(2025, 1, 15, 18): False}
    assert len(get_file_mtimes(tmp_path, "*.parquet")) == 2


def test_large_hourly_partition_is_written_by_multiple_tasks(spark, tmp_path):
    tick_lake = Lake(Location(spark, tmp_path))
    tick_lake.create()
    ticks_df = (
        spark.range(30_000, numPartitions=6)
        .toDF("tick_id")
        .withColumn("batch_timestamp", F.lit(NOW))
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        tick_lake.append(ticks_df, "test")
    assert tick_lake.read().count() == 30_000 and len(tick_lake.read().inputFiles()) > 1


def test_compaction_deduplicates_per_day_and_recovers_from_crash(spark, tmp_path):
    first_tick = make_tick(1, name="first", sparkline_7d=[1.0, None])
    late_tick = make_tick(3, batch_timestamp=time_ago(days=-1))
    ticks = [
        make_tick(2, price=2.0, batch_timestamp=time_ago(hours=3)),
        first_tick,
        late_tick,
        make_tick(4, None),
        make_tick(5, None),
    ]
    data_dir = land(tmp_path / "in", price_ticks=ticks)
    options = {"lake": f"{tmp_path}/hourly", "output": f"{tmp_path}/daily"}
    with stopping_at(
        Location, "move_to", lambda _, target: str(target).endswith("day=16")
    ):
        lake.lake_compaction(spark, data_dir, **options)
    hourly_mtimes = get_file_mtimes(tmp_path / "hourly")

    daily_stats = sorted(
        map(tuple, lake.lake_compaction(spark, data_dir, **options).collect())
    )
    assert daily_stats == [(2025, 1, 15, 2, 4, 1, 3, 1), (2025, 1, 16, 1, 1, 0, 1, 1)]
    expected_df = create_df(spark, "price_ticks", ticks[1:])
    assert_same_rows(
        collect_records(
            spark.read.parquet(options["output"]).select(expected_df.columns)
        ),
        collect_records(expected_df),
    )
    assert get_file_mtimes(tmp_path / "hourly") == hourly_mtimes

    daily_mtimes = get_file_mtimes(tmp_path / "daily", "*.parquet")
    lake.lake_compaction(spark, data_dir, **options)
    assert get_file_mtimes(tmp_path / "daily", "*.parquet") == daily_mtimes
    create_populated_lake(
        Location(spark, options["lake"]), [make_tick(6, at=time_ago(days=-1))]
    )
    assert keyed(
        lake.lake_compaction(spark, data_dir, **options), "day", "rows_after"
    ) == {15: 3, 16: 2}
    assert (
        get_file_mtimes(
            tmp_path / "daily/year=2025/month=1/day=15", "*.parquet"
        ).items()
        <= daily_mtimes.items()
    )


def test_object_listing_matches_file_system(spark, tmp_path):
    bucket = tmp_path / "a 100% bucket"
    sizes = {
        "top.txt": 1,
        "a/empty.parquet": 0,
        "a/_manifest.json": 2,
        "a/.hidden": 3,
        "a/b=1/c/d/e/f/币 %20.csv": 4,
    }
    for key, size in sizes.items():
        (bucket / key).parent.mkdir(parents=True, exist_ok=True)
        (bucket / key).write_bytes(b"x" * size)

    def list_objects(prefix, column="size_bytes"):
        return keyed(
            lake.lake_object_listing(spark, "", bucket=str(bucket), prefix=prefix),
            "object_key",
            column,
        )

    assert list_objects("") == sizes
    assert list_objects("elsewhere/") == {}
    (last_modified,) = list_objects("a/_man", "last_modified").values()
    assert last_modified.timestamp() == pytest.approx(
        (bucket / "a/_manifest.json").stat().st_mtime, abs=1e-3
    )
    assert monitoring.bucket_metrics(spark, "", bucket=str(bucket)).first()[:2] == (
        5,
        10,
    )


def test_object_listing_creates_lake_when_bucket_is_omitted(spark, tmp_path):
    listing_df = lake.lake_object_listing(
        spark, land(tmp_path, price_ticks=YEAR_BOUNDARY_TICKS)
    )
    sizes = keyed(listing_df, "object_key", "size_bytes")
    assert (
        sum(key.endswith(".parquet") for key in sizes) == 3
        and sizes["tick-data/_SUCCESS"] == 0
    )


def test_crawl_adds_and_deprecates_columns_without_modifying_files(spark, tmp_path):
    def write_and_crawl(folder, *columns):
        spark.range(1).selectExpr(*columns).write.parquet(f"{tmp_path}/{folder}/part=1")
        mtimes = get_file_mtimes(tmp_path)
        schema_rows = lake.crawl_lake_schema(
            spark, str(tmp_path), database="crawled"
        ).collect()
        assert get_file_mtimes(tmp_path) == mtimes
        return {row.column_name: row[1:] for row in schema_rows}

    assert write_and_crawl("generation=9", "id", "'' AS old") == {
        "id": ("bigint", "kept", 1, 1),
        "old": ("string", "kept", 1, 1),
    }
    assert write_and_crawl("generation=10", "id", "array(1.5D) AS new") == {
        "id": ("bigint", "kept", 2, 2),
        "old": ("string", "deprecated", 2, 1),
        "new": ("array<double>", "added", 2, 1),
    }
    assert (
        keyed(spark.sql("SHOW TBLPROPERTIES crawled.ticks"), "key", "value")[
            "deprecated_columns"
        ]
        == "old"
    )
    with pytest.raises(ValueError, match="type of id"):
        write_and_crawl("generation=11", "'one' AS id")


def test_promotion_overwrites_processed_records_and_preserves_raw_files(
    spark, awkward_dir, tmp_path
):
    source_records = collect_records(read_table(spark, awkward_dir, "incoming_ticks"))
    data_dir = land(tmp_path / "in", incoming_ticks=source_records[:100])
    bucket = tmp_path / "bucket"
    lake.raw_to_processed_promotion(
        spark, data_dir, output=str(bucket), now=time_ago(days=1)
    )
    raw_mtimes = get_file_mtimes(bucket / "raw-data")
    land(tmp_path / "in", incoming_ticks=source_records[100:])
    processed_df = lake.raw_to_processed_promotion(spark, data_dir, output=str(bucket))

    def build_expected_record(row):
        unchanged = {name: row[name] for name in processed_df.columns[:5]}
        folder = f"raw-data/{row['batch_timestamp']:%Y-%m-%d}/"
        return {
            **unchanged,
            "source_folder": folder,
            "processing_timestamp": NOW,
            "stage": "processed",
        }

    assert_same_rows(
        collect_records(processed_df.drop("source_key")),
        [build_expected_record(row) for row in source_records],
    )
    assert raw_mtimes.items() <= get_file_mtimes(bucket / "raw-data").items()
    assert processed_df.filter(
        ~F.col("source_key").startswith(F.col("source_folder"))
    ).isEmpty()
    for record_id, key in keyed(processed_df, "record_id", "source_key").items():
        assert f'"record_id":{record_id},' in (bucket / key).read_text()


def test_export_overwrites_output_preserves_columns_and_writes_manifest(
    spark, awkward_dir, tmp_path
):
    ticks_df = read_table(spark, awkward_dir, "price_ticks")
    export_dir = tmp_path / "export"
    lake.json_export(
        spark,
        land(tmp_path / "earlier", price_ticks=[make_tick(1)]),
        output=str(export_dir),
    )
    lake.json_export(spark, awkward_dir, output=str(export_dir))
    exported_df = read_json([Location(spark, export_dir)], ticks_df.schema)
    assert collect_records(exported_df.orderBy("tick_id")) == collect_records(
        ticks_df.orderBy("tick_id")
    )
    assert json.loads((export_dir / EXPORT_MANIFEST).read_text()) == {
        "record_count": ticks_df.count(),
        "upload_timestamp": "2025-01-15T18:00:00+00:00",
        "data_format": "json",
        "version": "1.0",
    }
