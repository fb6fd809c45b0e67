"""Compare range-partitioned windows with plain Python on data skewed toward one symbol and one timestamp."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import (
    time_ago,
    configured,
    create_df,
    keyed,
    collect_records,
    make_tick,
)
from tickspark.operators.ranges import RANGE_COLUMN, split_into_ranges
from tickspark.operators.series import (
    RunningAggregate,
    as_of_join,
    with_bounded_window,
    with_running_aggregates,
    with_trailing_sums,
)

ORDER_COLS = ["fetch_timestamp", "tick_id"]
PRICE_COL = "current_price_usd"


@pytest.fixture(scope="module")
def ticks():
    rng = random.Random(3)
    return [
        make_tick(
            tick_id,
            rng.choice(["HOT", "HOT", "HOT", None, f"S{rng.randrange(30)}"]),
            time_ago(hours=rng.choice([30, rng.randrange(100)])),
            float(rng.randrange(1, 50)),
        )
        for tick_id in rng.sample(range(5000), 600)
    ]


@pytest.fixture(params=["2", "40"], ids=["long ranges", "short ranges"])
def rows(spark, ticks, request):
    with configured(spark, {"spark.sql.shuffle.partitions": request.param}):
        yield create_df(spark, "price_ticks", ticks).select(
            "symbol", *ORDER_COLS, PRICE_COL
        )


def iter_series(ticks):
    for symbol in {row["symbol"] for row in ticks}:
        sorted_ticks = sorted(
            (row for row in ticks if row["symbol"] == symbol),
            key=lambda row: [row[name] for name in ORDER_COLS],
        )
        yield [row["tick_id"] for row in sorted_ticks], [
            row[PRICE_COL] for row in sorted_ticks
        ]


def test_ranges_preserve_sort_order_and_split_skewed_timestamp(rows, ticks):
    ranged_df, split_series_df = split_into_ranges(rows, ["symbol"], ORDER_COLS)
    range_by_tick_id = keyed(ranged_df, "tick_id", RANGE_COLUMN)
    split_tick_ids = set(keyed(split_series_df, "tick_id", RANGE_COLUMN))
    for ids, _ in iter_series(ticks):
        range_ids = [range_by_tick_id[tick_id] for tick_id in ids]
        assert range_ids == sorted(range_ids)
        assert len(set(range_ids)) == 1 or split_tick_ids.issuperset(ids)
    assert (
        max(
            Counter(
                (row["symbol"], row[RANGE_COLUMN]) for row in collect_records(ranged_df)
            ).values()
        )
        < len(ticks) / 4
    )
    skewed_tick_ids = [
        row["tick_id"]
        for row in ticks
        if (row["symbol"], row["fetch_timestamp"]) == ("HOT", time_ago(hours=30))
    ]
    assert len({range_by_tick_id[tick_id] for tick_id in skewed_tick_ids}) > 1


def test_running_aggregates_in_both_directions(rows, ticks):
    price = F.col(PRICE_COL)
    result = with_running_aggregates(
        rows,
        ["symbol"],
        ORDER_COLS,
        peak=RunningAggregate(F.max, price),
        rest=RunningAggregate(F.sum, price, to_end=True),
    )
    expected = {}
    for ids, prices in iter_series(ticks):
        expected.update(
            zip(
                ids,
                zip(
                    accumulate(prices, max),
                    (sum(prices[index:]) for index in range(len(ids))),
                ),
            )
        )
    assert {
        row["tick_id"]: (row["peak"], row["rest"]) for row in collect_records(result)
    } == expected


def test_bounded_window_spans_multiple_ranges(rows, ticks):
    def build_window_columns(window):
        return {"around": F.collect_list("tick_id").over(window.rowsBetween(-20, 3))}

    result = with_bounded_window(
        rows, ["symbol"], ORDER_COLS, build_window_columns, before=20, after=3
    )
    expected = {
        ids[i]: ids[max(0, i - 20) : i + 4]
        for ids, _ in iter_series(ticks)
        for i in range(len(ids))
    }
    assert keyed(result, "tick_id", "around") == expected


def test_trailing_sums_include_tied_timestamps_and_exclude_window_start(rows, ticks):
    window_duration = timedelta(hours=7)

    def is_in_window(row, other):
        age = row["fetch_timestamp"] - other["fetch_timestamp"]
        return other["symbol"] == row["symbol"] and timedelta() <= age < window_duration

    result = with_trailing_sums(
        rows, ["symbol"], *ORDER_COLS, window_duration, total=F.col(PRICE_COL)
    )
    expected = {
        row["tick_id"]: math.fsum(
            other[PRICE_COL] for other in ticks if is_in_window(row, other)
        )
        for row in ticks
    }
    assert keyed(result, "tick_id", "total") == expected


def test_as_of_join_matches_latest_fact_and_breaks_ties_by_lowest_id(rows, ticks):
    facts = [row for row in ticks if row[PRICE_COL] < 12]

    def get_latest_fact_id(row):
        candidates = (
            f
            for f in facts
            if f["symbol"] == row["symbol"]
            and f["fetch_timestamp"] <= row["fetch_timestamp"]
        )
        return max(
            candidates,
            key=lambda fact: (fact["fetch_timestamp"], -fact["tick_id"]),
            default={},
        ).get("tick_id")

    facts_df = rows.filter(F.col(PRICE_COL) < 12).selectExpr(
        "symbol", "fetch_timestamp", "tick_id AS fact_id"
    )
    result = as_of_join(
        rows, facts_df, ["symbol"], "fetch_timestamp", F.col("tick_id"), "fact_id"
    )
    assert keyed(result, "tick_id", "fact_id") == {
        row["tick_id"]: get_latest_fact_id(row) for row in ticks
    }
