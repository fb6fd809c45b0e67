import random
import statistics

import pytest

from tests.support import (
    time_ago,
    configured,
    create_df,
    keyed,
    collect_records,
    make_tick,
)
from tickspark.operators import indicators
from tickspark.operators.correlation import return_correlations


def create_hourly_ticks(spark, prices):
    ticks = (
        make_tick(index, at=time_ago(hours=2 * (len(prices) - index)), price=price)
        for index, price in enumerate(prices)
    )
    return create_df(spark, "price_ticks", ticks)


def collect_in_time_order(df, column):
    return [row[column] for row in collect_records(df.orderBy("hour_start"))]


@pytest.fixture(scope="module")
def years_of_prices():
    rng = random.Random(5)
    return [
        scale * rng.uniform(1, 2) for scale in (1e5, 1e-6, 1.0) for _ in range(2500)
    ]


def test_ema_matches_recurrence_across_blocks(spark, years_of_prices):
    spans = (1, 2, 12, 26)
    result = indicators.compute_exponential_moving_averages(
        create_hourly_ticks(spark, years_of_prices), spans
    ).cache()
    for span in spans:
        expected = years_of_prices[:1]
        for price in years_of_prices[1:]:
            expected.append((expected[-1] * (span - 1) + 2 * price) / (span + 1))
        assert collect_in_time_order(result, f"ema_{span}") == pytest.approx(
            expected, rel=1e-11, abs=0
        )


def test_rsi_matches_recurrence_across_blocks(spark, years_of_prices):
    deltas = [
        current - previous
        for previous, current in zip(years_of_prices, years_of_prices[1:])
    ]
    gain, loss = (
        statistics.fmean(max(sign * delta, 0) for delta in deltas[:14])
        for sign in (1, -1)
    )
    expected = [100 * gain / (gain + loss)]
    for delta in deltas[14:]:
        gain = (13 * gain + max(delta, 0)) / 14
        loss = (13 * loss + max(-delta, 0)) / 14
        expected.append(100 * gain / (gain + loss))
    result = collect_in_time_order(
        indicators.relative_strength_index(create_hourly_ticks(spark, years_of_prices)),
        "rsi",
    )
    assert result[:14] == [None] * 14
    assert result[14:] == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize(("step", "index"), [(0.0, 50.0), (0.1, 100.0), (-0.1, 0.0)])
def test_rsi_is_exact_for_flat_and_monotonic_prices(spark, step, index):
    result = indicators.relative_strength_index(
        create_hourly_ticks(spark, [7 + step * hour for hour in range(40)])
    )
    assert collect_in_time_order(result, "rsi") == [None] * 14 + [index] * 26


def test_24h_average_preserves_precision_after_large_prices(spark):
    ticks = [
        make_tick(1, at=time_ago(hours=25), price=1e12),
        make_tick(2, at=time_ago(hours=23), price=1e-9),
        make_tick(3, price=3e-9),
    ]
    averages = keyed(
        indicators.moving_averages(create_df(spark, "price_ticks", ticks)),
        "tick_id",
        "average_24h",
    )
    assert averages[3] == pytest.approx(2e-9, rel=1e-14, abs=0)


def test_correlations_merge_across_batches_and_include_only_top_coins(spark):
    rng = random.Random(6)
    prices = {
        symbol: {day: rng.uniform(1, 9) for day in rng.sample(range(60), 50)}
        for symbol in ("A", "B", "SMALL")
    }
    prices["PEGGED"] = dict.fromkeys(range(60), 1.0)
    prices["YOUNG"] = {day: rng.uniform(1, 9) for day in range(5)}
    ticks = [
        make_tick(
            day,
            symbol,
            time_ago(days=60 - day),
            price,
            market_cap_usd=1 if symbol == "SMALL" else 2,
        )
        for symbol, series in prices.items()
        for day, price in series.items()
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = collect_records(
            return_correlations(create_df(spark, "price_ticks", ticks), coins=4)
        )
    common_days = [
        day
        for day in range(60)
        if all({day, day - 1} <= prices[symbol].keys() for symbol in "AB")
    ]
    expected = statistics.correlation(
        *(
            [prices[s][day] / prices[s][day - 1] - 1 for day in common_days]
            for s in "AB"
        )
    )
    assert {(row["symbol_a"], row["symbol_b"]): row["correlation"] for row in rows} == {
        ("A", "B"): pytest.approx(expected, rel=1e-12),
        ("A", "PEGGED"): None,
        ("B", "PEGGED"): None,
    }
