"""Reports by lake day (a tick's UTC processing date). Duplicate and invalid ticks are included."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.market import (
    MARKET_CAP_COL,
    PRICE_CHANGE_COL,
    FIVE_CAP_TIERS,
    PRICE_COL,
    THREE_CAP_TIERS,
    VOLUME_COL,
    percent,
)
from tickspark.functions.ordering import desc_nulls_last_keys
from tickspark.functions.times import DAY, start_of_day, utc_date
from tickspark.operators.keyed import rank_top_n, with_global_rank
from tickspark.operators.market_reports import get_latest_ticks


def filter_by_lake_days(
    ticks: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter ticks to an inclusive processing date range, using partition pruning in the lake and Parquet statistics elsewhere."""
    if {"year", "month", "day"} <= set(ticks.columns):
        return ticks.filter(
            F.make_date("year", "month", "day").between(start_date, end_date)
        )
    processed_at = F.col("batch_timestamp")
    return ticks.filter(
        (processed_at >= start_of_day(start_date))
        & (processed_at < start_of_day(end_date) + DAY)
    )


def daily_price_summary(ticks: DataFrame) -> DataFrame:
    """Compute the price range, average price and volume, and tick count per symbol and day."""
    daily_df = ticks.groupBy("symbol", utc_date("batch_timestamp").alias("date")).agg(
        F.avg(PRICE_COL).alias("avg_price"),
        F.min(PRICE_COL).alias("min_price"),
        F.max(PRICE_COL).alias("max_price"),
        F.avg(VOLUME_COL).alias("avg_volume"),
        F.count("*").alias("data_points"),
    )
    return daily_df.selectExpr(
        "symbol",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "* EXCEPT (symbol, date)",
    )


def rank_daily_movers(ticks: DataFrame, day: date) -> DataFrame:
    """Rank symbols by the absolute price change of their latest tick of the day."""
    latest_df = get_latest_ticks(
        filter_by_lake_days(ticks, day, day),
        "name",
        PRICE_COL,
        PRICE_CHANGE_COL,
        MARKET_CAP_COL,
        VOLUME_COL,
    )
    order_by = [-F.abs(PRICE_CHANGE_COL), F.col("symbol").asc_nulls_last()]
    ranked_df = with_global_rank(
        latest_df.filter(F.col(PRICE_CHANGE_COL).isNotNull()), order_by
    )
    return ranked_df.select(F.col("place").cast("int"), *latest_df.columns)


def largest_moves_of_day(ticks: DataFrame, day: date, limit: int = 10) -> DataFrame:
    """Return the day's ticks with the largest absolute price change. A symbol may appear more than once."""
    moves_df = filter_by_lake_days(ticks, day, day).select(
        "tick_id", "symbol", "name", PRICE_COL, PRICE_CHANGE_COL
    )
    return rank_top_n(
        moves_df, [*desc_nulls_last_keys(F.abs(PRICE_CHANGE_COL)), "tick_id"], limit
    )


def summarize_coins_by_cap_tier(ticks: DataFrame, day: date) -> DataFrame:
    """Aggregate each symbol's latest tick of the day into five market cap tiers, largest total first."""
    latest_df = get_latest_ticks(
        filter_by_lake_days(ticks, day, day), MARKET_CAP_COL
    ).filter(F.col(MARKET_CAP_COL).isNotNull())
    tiers_df = latest_df.groupBy(
        FIVE_CAP_TIERS.of(MARKET_CAP_COL).alias("market_cap_category")
    ).agg(
        F.count("*").alias("coin_count"),
        F.sum(MARKET_CAP_COL).alias("total_market_cap"),
        F.avg(MARKET_CAP_COL).alias("avg_market_cap"),
    )
    return tiers_df.orderBy(F.desc("total_market_cap"), "market_cap_category")


def summarize_ticks_by_cap_tier(ticks: DataFrame, day: date) -> DataFrame:
    """Aggregate all of the day's ticks into three market cap tiers.

    Ticks with a null market cap go in the top tier. Sums use decimals because they may overflow 64 bits.
    """
    tier = F.coalesce(
        THREE_CAP_TIERS.of(MARKET_CAP_COL), F.lit(THREE_CAP_TIERS.top)
    ).alias("market_cap_category")
    total_market_cap = F.sum(F.col(MARKET_CAP_COL).cast("decimal(38,0)")).alias(
        "total_market_cap"
    )
    return (
        filter_by_lake_days(ticks, day, day)
        .groupBy(tier)
        .agg(F.count("*").alias("coin_count"), total_market_cap)
    )


def price_volatility(ticks: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute each symbol's price volatility (sample standard deviation relative to the mean), highest first."""
    # Merging partial moments introduces floating-point error, which must not make a pegged coin look volatile.
    is_constant = (F.count(PRICE_COL) > 1) & (F.min(PRICE_COL) == F.max(PRICE_COL))
    price_stddev = F.when(is_constant, 0.0).otherwise(F.stddev_samp(PRICE_COL))
    return (
        filter_by_lake_days(ticks, start_date, end_date)
        .groupBy("symbol")
        .agg(
            F.avg(PRICE_COL).alias("avg_price"), price_stddev.alias("price_volatility")
        )
        .withColumn("volatility_percent", percent("price_volatility", "avg_price"))
        .orderBy(F.desc_nulls_last("volatility_percent"), "symbol")
    )
