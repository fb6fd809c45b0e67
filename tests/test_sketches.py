"""Check that sketch estimates stay within their stated error bounds."""

import math
import random

from pyspark.sql import functions as F

from tests.support import (
    NOW,
    time_ago,
    create_df,
    keyed,
    land,
    make_message,
    collect_records,
    make_tick,
)
from tickspark.operators import sketches
from tickspark.plans import monitoring


def test_small_symbol_counts_are_exact(spark, tmp_path):
    ticks = [
        make_tick(tick_id, symbol)
        for tick_id, symbol in enumerate(["A", "A", "a", "A ", "", None])
    ]
    data_dir = land(
        tmp_path,
        price_ticks=[
            *ticks,
            make_tick(8, "A", time_ago(days=1)),
            make_tick(9, None, time_ago(days=2)),
        ],
    )
    assert sorted(
        map(tuple, monitoring.approx_tracked_symbols(spark, data_dir).collect())
    ) == [
        ("2025-01-13", 1, 0),
        ("2025-01-14", 1, 1),
        ("2025-01-15", 6, 4),
        ("all", 8, 4),
    ]


def test_large_symbol_counts_are_within_tolerance_and_ignore_duplicates(spark):
    ticks_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("symbol"), F.lit(NOW).alias("batch_timestamp")
    )
    estimates = keyed(
        sketches.estimate_distinct_symbols(ticks_df.coalesce(1)),
        "period",
        "symbol_estimate",
    )
    assert abs(estimates["all"] - 200_000) < 0.03 * 200_000
    assert (
        keyed(
            sketches.estimate_distinct_symbols(ticks_df.union(ticks_df)),
            "period",
            "symbol_estimate",
        )
        == estimates
    )


def test_empty_input_returns_total_row(spark):
    assert [
        tuple(row)
        for row in sketches.estimate_distinct_symbols(
            create_df(spark, "price_ticks", [])
        ).collect()
    ] == [("all", 0, 0)]


def test_percentile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(7)
    changes = {"nano": [rng.gauss(0, 9) for _ in range(30_000)], "mega": [-4.0]}
    market_caps = {"nano": 999_999, "mega": 10**11}
    pairs = [
        (market_caps[category], change)
        for category in market_caps
        for change in changes[category]
    ] + [(0, 1.0), (None, 1.0), (5, None)]
    ticks = (
        make_tick(1, market_cap_usd=cap, price_change_percentage_24h=change)
        for cap, change in pairs
    )
    rows = collect_records(
        sketches.estimate_move_percentiles(create_df(spark, "price_ticks", ticks))
    )
    assert len(rows) == 2
    for row in rows:
        abs_changes = sorted(map(abs, changes[row["market_cap_category"]]))
        assert row["tick_count"] == len(abs_changes)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (
                row[name]
                in abs_changes[
                    int((quantile - 0.005) * len(abs_changes)) : math.ceil(
                        (quantile + 0.005) * len(abs_changes)
                    )
                ]
            )


def test_detects_hot_keys_in_long_tailed_distribution(spark, tmp_path):
    counts = {"HOT": 20_000, "": 1200, "EDGE": 600, "COOL": 299}
    keys = [key for key, count in counts.items() for _ in range(count)]
    keys += [f"tail-{index}" for index in range(60_000 - len(keys))] + [None] * 5000
    random.Random(8).shuffle(keys)
    messages = [
        make_message(offset, None, message_key=key) for offset, key in enumerate(keys)
    ] + [make_message(0, None, "other")] * 9000
    hot_keys = {
        row["message_key"]: row
        for row in collect_records(
            monitoring.approx_hot_keys(spark, land(tmp_path, topic_messages=messages))
        )
    }
    assert hot_keys.keys() == {"HOT", "", "EDGE"}
    for key, row in hot_keys.items():
        assert row["total_messages"] == 60_000
        assert abs(row["estimated_messages"] - counts[key]) <= 120
        assert row["share_percent"] == 100 * row["estimated_messages"] / 60_000
