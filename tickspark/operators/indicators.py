"""Technical indicators over each symbol's positive prices.

Tick-level indicators use the range-partitioned windows from `series`. Hourly and daily indicators first
aggregate ticks to one row per period, which bounds each symbol's window partition by the number of periods.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickspark.functions.market import (
    MARKET_CAP_COL,
    CAP_CATEGORIES,
    PRICE_COL,
    percent,
    percent_change,
)
from tickspark.functions.ordering import newest_tick_first, composite_key
from tickspark.functions.times import DAY, HOUR, period_start, utc_date
from tickspark.operators.keyed import first_per_key
from tickspark.operators.series import (
    RunningAggregate,
    with_bounded_window,
    with_running_aggregates,
    with_trailing_sums,
)
from tickspark.operators.ticks import select_positive_series

TICK_ORDER = ("fetch_timestamp", "tick_id")


def closing_value(value_col: str) -> Column:
    """Return an aggregate expression that selects `value_col` from a group's latest tick."""
    return F.min_by(value_col, composite_key(newest_tick_first()))


def previous_day_value(value_col: str, key_col: str = "symbol") -> Column:
    """Return `value_col` for the previous calendar day, or null. Expects one row per `key_col` and `trade_date`."""
    window = Window.partitionBy(key_col).orderBy("trade_date")
    return F.when(
        F.lag("trade_date").over(window) == F.date_sub("trade_date", 1),
        F.lag(value_col).over(window),
    )


def compute_hourly_closes(ticks: DataFrame) -> DataFrame:
    hour = period_start("fetch_timestamp", HOUR).alias("hour_start")
    return (
        select_positive_series(ticks)
        .groupBy("symbol", hour)
        .agg(closing_value(PRICE_COL).alias("close_price"))
    )


def moving_averages(ticks: DataFrame, length: int = 12) -> DataFrame:
    """Compute each tick's moving average price over the last `length` ticks and over the last 24 hours."""

    def build_sma(window: WindowSpec) -> dict[str, Column]:
        is_complete = F.lag(PRICE_COL, length - 1).over(window).isNotNull()
        return {
            f"average_{length}": F.when(
                is_complete, F.avg(PRICE_COL).over(window.rowsBetween(1 - length, 0))
            )
        }

    with_sma = with_bounded_window(
        select_positive_series(ticks),
        ["symbol"],
        TICK_ORDER,
        build_sma,
        before=length - 1,
    )
    with_sums = with_trailing_sums(
        with_sma,
        ["symbol"],
        *TICK_ORDER,
        DAY,
        price_sum=F.col(PRICE_COL),
        ticks_24h=F.lit(1),
    )
    return with_sums.select(
        *with_sma.columns,
        (F.col("price_sum") / F.col("ticks_24h")).alias("average_24h"),
        "ticks_24h",
    )


def compute_exponential_moving_averages(
    ticks: DataFrame, spans: tuple[int, ...] = (12, 26)
) -> DataFrame:
    """Compute exponential moving averages of the hourly closes, each seeded with the first close."""
    closes = compute_hourly_closes(ticks)
    df = _with_step_index(closes)
    close = F.col("close_price")
    for span in spans:
        alpha = 2 / (span + 1)
        increment = F.when(F.col("step") == 0, close).otherwise(alpha * close)
        df = _with_decayed_sums(df, 1 - alpha, {f"ema_{span}": increment})
    return df.drop("step")


def relative_strength_index(ticks: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's RSI of the hourly closes: null for the first `periods` rows, 50 with no gains or losses."""
    closes = compute_hourly_closes(ticks)
    price_change = F.zeroifnull(
        F.col("close_price") - F.lag("close_price").over(_hourly_window())
    )
    df = _with_step_index(closes).withColumn("move", price_change)
    step = F.col("step")
    # Seed the averages with the simple mean of the first `periods` changes, then apply Wilder's smoothing.
    increments = {
        name: F.when(step < periods, 0.0)
        .when(step == periods, F.sum(change).over(_hourly_window()))
        .otherwise(change)
        / periods
        for name, change in (
            ("gain", F.greatest("move", F.lit(0.0))),
            ("loss", F.greatest(-F.col("move"), F.lit(0.0))),
        )
    }
    smoothed = _with_decayed_sums(df, (periods - 1) / periods, increments)
    gain_share = F.coalesce(
        F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(0.5)
    )
    return smoothed.select(
        *closes.columns, F.when(step >= periods, 100 * gain_share).alias("rsi")
    )


def daily_candles(ticks: DataFrame) -> DataFrame:
    """Compute OHLC candles per symbol and UTC day, with the return since the previous day's close."""
    candles = (
        select_positive_series(ticks)
        .groupBy("symbol", utc_date("fetch_timestamp").alias("trade_date"))
        .agg(
            F.min_by(PRICE_COL, composite_key(TICK_ORDER)).alias("open_price"),
            F.max(PRICE_COL).alias("high_price"),
            F.min(PRICE_COL).alias("low_price"),
            closing_value(PRICE_COL).alias("close_price"),
            F.count("*").alias("data_points"),
        )
    )
    return candles.withColumn(
        "return_percent",
        percent_change(previous_day_value("close_price"), "close_price"),
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak and trough, using the earliest ticks on ties."""
    candidate = F.struct(
        F.col(PRICE_COL).alias("price"),
        (-F.unix_micros("fetch_timestamp")).alias("earliness"),
    )
    with_peaks = with_running_aggregates(
        select_positive_series(ticks),
        ["symbol"],
        TICK_ORDER,
        peak=RunningAggregate(F.max, candidate),
    )
    drawdowns = with_peaks.withColumn(
        "drawdown", percent(F.col("peak.price") - F.col(PRICE_COL), "peak.price")
    )
    return first_per_key(
        drawdowns, ["symbol"], [-F.col("drawdown"), *TICK_ORDER]
    ).select(
        "symbol",
        F.col("drawdown").alias("max_drawdown_percent"),
        F.col("peak.price").alias("peak_price"),
        F.timestamp_micros(-F.col("peak.earliness")).alias("peak_at"),
        F.col(PRICE_COL).alias("trough_price"),
        F.col("fetch_timestamp").alias("trough_at"),
    )


def cap_tier_migrations(ticks: DataFrame) -> DataFrame:
    """Find days on which a symbol's closing market cap category differs from its previous available close."""
    window = Window.partitionBy("symbol").orderBy("trade_date")
    closes = (
        select_positive_series(ticks, MARKET_CAP_COL)
        .groupBy("symbol", utc_date("fetch_timestamp").alias("trade_date"))
        .agg(closing_value(MARKET_CAP_COL).alias(MARKET_CAP_COL))
    )
    transitions = closes.select(
        "symbol",
        "trade_date",
        F.lag("trade_date").over(window).alias("previous_date"),
        F.lag(CAP_CATEGORIES.of(MARKET_CAP_COL)).over(window).alias("from_category"),
        CAP_CATEGORIES.of(MARKET_CAP_COL).alias("to_category"),
        MARKET_CAP_COL,
        F.when(F.col(MARKET_CAP_COL) > F.lag(MARKET_CAP_COL).over(window), "up")
        .otherwise("down")
        .alias("direction"),
    )
    return transitions.filter("from_category != to_category")


def summarize_sparklines(ticks: DataFrame) -> DataFrame:
    """Compute the range, mean, overall change and largest step of the positive prices in each tick's sparkline."""
    points = F.filter("sparkline_7d", lambda point: point > 0)
    # Exploding a one-element array makes Spark evaluate the filter once, however often `points` is referenced.
    sparklines = ticks.filter(F.size("sparkline_7d") > 0).select(
        "tick_id", "symbol", F.explode(F.array(points)).alias("points")
    )
    point_count = F.size("points")
    step_changes = F.zip_with(
        "points",
        F.slice("points", 2, point_count),
        lambda point, next_point: F.abs(percent_change(point, next_point)),
    )
    return sparklines.filter(point_count > 0).select(
        "tick_id",
        "symbol",
        point_count.alias("point_count"),
        F.array_min("points").alias("low_price"),
        F.array_max("points").alias("high_price"),
        (
            F.aggregate("points", F.lit(0.0), lambda acc, point: acc + point)
            / point_count
        ).alias("avg_price"),
        percent_change(F.element_at("points", 1), F.element_at("points", -1)).alias(
            "change_percent"
        ),
        F.array_max(step_changes).alias("largest_step_percent"),
    )


def _hourly_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("hour_start")


def _with_step_index(closes: DataFrame) -> DataFrame:
    return closes.withColumn("step", F.row_number().over(_hourly_window()) - 1)


def _with_decayed_sums(
    df: DataFrame, decay: float, increments: dict[str, Column]
) -> DataFrame:
    """Evaluate the recurrence `total = decay * previous total + increment` per symbol using window sums.

    The total at step k is decay^k times the running sum of increment / decay^i. To keep these powers
    within the range of a double, steps are split into blocks, and each block carries over the decayed
    totals of the preceding blocks. No history is truncated.
    """
    df = df.withColumns(increments)
    if decay == 0:
        return df
    block_length = int(math.log(1e-100) / math.log(decay))
    offset = F.col("step") % block_length
    block_window = (
        Window.partitionBy("symbol", "_block")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = _hourly_window().rowsBetween(Window.unboundedPreceding, -1)

    def sum_within_block(name: str) -> Column:
        return F.col("_scale") * F.sum(F.col(name) / F.col("_scale")).over(block_window)

    def add_carry(name: str) -> Column:
        block_totals = F.collect_list(
            F.when(offset == block_length - 1, F.col(name))
        ).over(preceding_window)
        carry = F.aggregate(
            block_totals,
            F.lit(0.0),
            lambda acc, block_total: acc * decay**block_length + block_total,
        )
        return F.col(name) + carry * decay * F.col("_scale")

    return (
        df.withColumns(
            {
                "_block": F.floor(F.col("step") / block_length),
                "_scale": F.pow(F.lit(decay), offset),
            }
        )
        .withColumns({name: sum_within_block(name) for name in increments})
        .withColumns({name: add_carry(name) for name in increments})
        .drop("_block", "_scale")
    )
