import pytest

from tests.awkward_data import EdgeCaseTables
from tests.support import (
    NOW,
    time_ago,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    incoming,
    keyed,
    land,
    physical_plan,
    collect_records,
    crash_before_write_to,
    make_tick,
)
from tickspark.files import Location
from tickspark.operators.rollup import compute_hourly_statistics
from tickspark.plans import quality, reports, store
from tickspark.schemas import BUCKET_OBJECTS_SCHEMA
from tickspark.settings import JobSettings
from tickspark.sources.hot_store import HotStore
from tickspark.sources.hourly import HourlyTable
from tickspark.sources.tables import read_table
from tickspark.sources.versioned import VersionedTable

EXISTING_TICKS = [
    make_tick(1, "OLD"),
    make_tick(2, "BAD", price=-1.0),
    make_tick(3, "LOOSE", data_source=None),
]
INCOMING_RECORDS = [
    incoming(1, "OLD", "2025-01-15T19:00:00+01:00", current_price_usd=9.0),
    incoming(2, "BAD"),
    incoming(3, "LOOSE", data_source=None),
    incoming(4, "NEW", market_cap_rank=0),
    incoming(5, "NEW", current_price_usd=5.0),
    incoming(6, "NEW"),
    incoming(7, "NEW", "n/a"),
]


@pytest.mark.parametrize("stopped_table", ["price_ticks", "price_ticks_quarantine"])
def test_resumed_load_does_not_insert_duplicates(spark, tmp_path, stopped_table):
    data_dir = land(
        tmp_path / "in", price_ticks=EXISTING_TICKS, incoming_ticks=INCOMING_RECORDS[:3]
    )
    output = str(tmp_path / "store")
    store.hot_store_load(spark, data_dir, output=output)
    land(tmp_path / "in", incoming_ticks=INCOMING_RECORDS[3:])
    with crash_before_write_to(stopped_table):
        store.hot_store_load(spark, data_dir, output=output)

    outcomes = keyed(
        store.hot_store_load(spark, data_dir, output=output), "record_id", "outcome"
    )
    assert outcomes == dict(
        enumerate(
            "duplicate inserted inserted rejected inserted duplicate rejected".split(),
            start=1,
        )
    )
    prices = HotStore(Location(spark, output)).prices
    stored = collect_records(prices.rows.read())
    assert sorted((row["symbol"], row["current_price_usd"]) for row in stored) == [
        *(("BAD", 1.0), ("LOOSE", 1.0), ("LOOSE", 1.0), ("NEW", 5.0), ("OLD", 1.0))
    ]
    audit_columns = (
        "processed_timestamp",
        "inserted_at",
        "data_type",
        "stage",
        "document_version",
    )
    assert {tuple(map(row.get, audit_columns)) for row in stored} == {
        (NOW, NOW, "realtime", "hot_store", 1)
    }
    reasons = keyed(prices.quarantine.read(), "tick_id", "reasons")
    assert reasons == {
        2: ["negative_price"],
        4: ["rank_below_one"],
        7: ["missing_fetch_timestamp"],
    }


def test_bootstrap_is_idempotent_and_views_match_reports(spark, awkward_dir, tmp_path):
    store.hot_store_bootstrap(spark, awkward_dir, output=str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path, "*.parquet")
    assert_matches_sql(
        store.hot_store_bootstrap(spark, awkward_dir, output=str(tmp_path)),
        "hot_store_bootstrap",
        awkward_dir,
    )
    assert get_file_mtimes(tmp_path, "*.parquet") == mtimes_before
    assert HotStore(Location(spark, tmp_path)).settings() == JobSettings(30, 10, 5, 15)
    assert collect_records(spark.table("latest_prices")) == collect_records(
        reports.latest_prices(spark, str(tmp_path))
    )
    assert collect_records(spark.table("top_movers_24h")) == collect_records(
        reports.top_movers_latest(spark, str(tmp_path))
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (store.market_overview_ingest, "overviews"),
        (store.run_metrics_record, "metrics"),
    ],
)
def test_stored_and_quarantined_rows_match_job_report(
    spark, awkward_dir, tmp_path, job, name
):
    job(spark, awkward_dir, output=str(tmp_path))
    report_df = job(spark, awkward_dir, output=str(tmp_path))
    stored_flags = keyed(report_df, report_df.columns[0], "stored")
    table = getattr(HotStore(Location(spark, tmp_path)), name)
    assert keyed(table.rows.read(), table.row_id, "inserted_at") == {
        key: NOW for key in stored_flags if stored_flags[key]
    }
    quarantined = keyed(table.quarantine.read(), table.row_id, "reasons")
    assert set(quarantined) == {key for key in stored_flags if not stored_flags[key]}


def test_union_of_valid_and_quarantined_ticks_equals_latest_input(
    spark, awkward_dir, tmp_path
):
    quality.tick_validation(
        spark,
        land(tmp_path / "earlier", price_ticks=EXISTING_TICKS),
        output=str(tmp_path / "out"),
    )
    quarantined_df = quality.tick_validation(
        spark, awkward_dir, output=str(tmp_path / "out")
    )
    ticks_df = read_table(spark, awkward_dir, "price_ticks")
    assert_same_rows(
        collect_records(spark.read.parquet(f"{tmp_path}/out").select(ticks_df.columns)),
        collect_records(ticks_df),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/verdict=valid").count()
        == ticks_df.count() - quarantined_df.count()
    )


def test_resumed_or_repeated_merge_matches_full_rebuild(spark, tmp_path):
    history = [make_tick(1, "OLD"), make_tick(2, "OLD", time_ago(days=20))]
    data_dir = land(
        tmp_path / "in", price_ticks=history, incoming_ticks=INCOMING_RECORDS[:3]
    )
    output = str(tmp_path / "out")
    store.hourly_rollup_merge(spark, data_dir, output=output)
    land(
        tmp_path / "in",
        incoming_ticks=[
            incoming(8, "OLD", "2025-01-15T18:30:00", current_price_usd=3.0)
        ],
    )
    with crash_before_write_to("hourly"):
        store.hourly_rollup_merge(spark, data_dir, output=output)

    assert keyed(
        store.hourly_rollup_merge(spark, data_dir, output=output),
        "merge_action",
        "avg_price",
    ) == {"updated": 2.0}
    assert store.hourly_rollup_merge(spark, data_dir, output=output).isEmpty()
    all_ticks = [
        *history,
        make_tick(2, "BAD"),
        make_tick(3, "LOOSE"),
        make_tick(8, "OLD", time_ago(minutes=-30), 3.0),
    ]
    hourly_df = HourlyTable(Location(spark, output) / "hourly").read()
    assert_same_rows(
        collect_records(hourly_df),
        collect_records(
            compute_hourly_statistics(create_df(spark, "price_ticks", all_ticks))
        ),
    )


def test_merge_does_not_rewrite_files_and_reapplies_after_refresh(spark, tmp_path):
    late_record = incoming(
        1, "OLD", time_ago(days=20, minutes=-5).isoformat(), current_price_usd=3.0
    )
    data_dir = land(
        tmp_path / "in",
        price_ticks=[make_tick(1, "OLD"), make_tick(2, "OLD", time_ago(days=20))],
        incoming_ticks=[late_record],
    )
    output = tmp_path / "out"
    hourly_table = HourlyTable(Location(spark, output / "hourly"))
    for _ in range(2):
        store.hourly_rollup_refresh(spark, data_dir, output=str(output))
        files_before = set(hourly_table.read().inputFiles())
        changed_df = store.hourly_rollup_merge(spark, data_dir, output=str(output))
        assert keyed(changed_df, "symbol", "ticks_added") == {"OLD": 1}
        assert keyed(hourly_table.read(), "hour_start", "avg_price") == {
            NOW: 1.0,
            time_ago(days=20): 2.0,
        }
        assert files_before < set(hourly_table.read().inputFiles())


def test_views_reflect_later_changes_to_their_own_store_only(spark, tmp_path):
    incoming_records = [
        incoming(1, "AAA", time_ago(hours=-1).isoformat(), current_price_usd=9.0),
        incoming(2, "BBB"),
    ]
    tied_record = incoming(3, "TIE", current_price_usd=7.0, data_source="backup_feed")
    land(tmp_path / "in", market_overviews=[], run_metrics=[])
    data_dir = land(
        tmp_path / "in",
        price_ticks=[make_tick(8), make_tick(9, "TIE")],
        incoming_ticks=[*incoming_records, tied_record],
    )
    store.hot_store_bootstrap(spark, data_dir, output=f"{tmp_path}/store")
    store.hot_store_load(spark, data_dir, output=f"{tmp_path}/another")
    assert keyed(spark.table("latest_prices"), "symbol", "current_price_usd") == {
        "AAA": 1.0,
        "TIE": 1.0,
    }
    store.hot_store_load(spark, data_dir, output=f"{tmp_path}/store")
    assert keyed(spark.table("latest_prices"), "symbol", "current_price_usd") == {
        "AAA": 9.0,
        "BBB": 1.0,
        "TIE": 1.0,
    }
    HotStore(Location(spark, tmp_path / "store")).clean_up(time_ago(minutes=-1), 0)
    assert keyed(spark.table("latest_prices"), "symbol", "current_price_usd") == {
        "AAA": 9.0
    }


def test_joining_both_views_scans_store_once(spark, tmp_path):
    prices = HotStore(Location(spark, tmp_path)).prices
    prices.create_views()
    ticks = [
        make_tick(1, "AAA", price_change_percentage_24h=1.0),
        make_tick(2, "BBB", price_change_percentage_24h=-2.0),
    ]
    prices.insert(create_df(spark, "price_ticks", ticks), "a_feed", NOW)

    movers_df = spark.table("top_movers_24h").select("symbol", "place")
    joined_df = (
        spark.table("latest_prices")
        .select("symbol", "current_price_usd")
        .join(movers_df, "symbol", "left")
    )
    assert sorted(map(tuple, joined_df.collect())) == [("AAA", 1.0, 2), ("BBB", 1.0, 1)]
    assert (
        physical_plan(joined_df).split("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_views_are_consistent_for_null_duplicate_and_tied_ticks(spark, tmp_path):
    history = [
        make_tick(1, "QUIET", time_ago(hours=1), price_change_percentage_24h=99.0),
        make_tick(2, "QUIET"),
        make_tick(3, None, price_change_percentage_24h=98.0),
        make_tick(4, "UNDATED", None, price_change_percentage_24h=97.0),
        make_tick(5, "", time_ago(days=40), price_change_percentage_24h=-9.0),
        make_tick(6, "TIE", data_source=None, price_change_percentage_24h=5.0),
    ]
    incoming_records = [incoming(1, "TIE", price_change_percentage_24h=96.0)]
    result_df = store.hot_store_live_views(
        spark,
        land(tmp_path, price_ticks=history * 2, incoming_ticks=incoming_records * 2),
    )
    for stage in ("history", "arrivals"):
        assert keyed(
            result_df.filter(result_df.stage == stage), "symbol", "mover_place"
        ) == {"": 1, "TIE": 2, "QUIET": None}
    assert keyed(
        result_df.filter(result_df.stage == "cleanup"), "symbol", "mover_place"
    ) == {"TIE": 1, "QUIET": None}


def test_retention_cleanup_is_resumable_and_idempotent(spark, awkward_dir, tmp_path):
    with crash_before_write_to("deleted_objects"):
        store.retention_cleanup(spark, awkward_dir, output=str(tmp_path))
    store.retention_cleanup(spark, awkward_dir, output=str(tmp_path))
    rerun_df = store.retention_cleanup(spark, awkward_dir, output=str(tmp_path))
    assert set(keyed(rerun_df, "table_name", "rows_deleted").values()) == {0}

    cutoff = time_ago(days=30)
    retained_ticks = [
        row
        for row in collect_records(read_table(spark, awkward_dir, "price_ticks"))
        if (row["fetch_timestamp"] or NOW) >= cutoff
    ]
    stored_df = spark.read.parquet(
        *map(str, get_file_mtimes(tmp_path / "price_ticks", "*.parquet"))
    )
    assert_same_rows(collect_records(stored_df), retained_ticks)
    expired_objects = [
        row
        for row in collect_records(read_table(spark, awkward_dir, "bucket_objects"))
        if row["last_modified"] < cutoff
    ]
    assert_same_rows(
        collect_records(
            VersionedTable(
                Location(spark, tmp_path / "deleted_objects"), BUCKET_OBJECTS_SCHEMA
            ).read()
        ),
        expired_objects,
    )


def test_table_statistics_match_data_files(spark, tmp_path):
    land(tmp_path, price_ticks=EXISTING_TICKS)
    data_dir = land(
        tmp_path,
        price_ticks=EXISTING_TICKS,
        market_overviews=[],
        run_metrics=EdgeCaseTables(2).run_metrics()[:4],
    )
    sizes = [
        sum(f.stat().st_size for f in (tmp_path / f"{name}.parquet").iterdir())
        for name in ("price_ticks", "run_metrics")
    ]
    assert sorted(map(tuple, store.store_table_stats(spark, data_dir).collect())) == [
        ("market_overviews", 0, 10, 0, 0.0, sum(sizes)),
        ("price_ticks", 6, 10, sizes[0], sizes[0] / 6, sum(sizes)),
        ("run_metrics", 4, 10, sizes[1], sizes[1] / 4, sum(sizes)),
    ]


def test_table_statistics_for_empty_store(spark, tmp_path):
    HotStore(Location(spark, tmp_path)).create()
    assert [
        row.total_size_bytes
        for row in store.store_table_stats(spark, str(tmp_path)).collect()
    ] == [0, 0, 0]
