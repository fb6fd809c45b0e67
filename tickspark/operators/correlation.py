"""Correlation matrix of daily returns for the top coins by market cap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.files import materialize
from tickspark.functions.market import MARKET_CAP_COL, PRICE_COL
from tickspark.functions.times import utc_date
from tickspark.operators.indicators import closing_value, previous_day_value
from tickspark.operators.ticks import filter_series_ticks


def return_correlations(
    ticks: DataFrame, coins: int = 100, min_common_days: int = 5
) -> DataFrame:
    """Compute pairwise Pearson correlations of daily returns for the top `coins` symbols by latest market cap.

    Each pair uses only the days on which both symbols have a return. Pairs are generated from one
    array of at most `coins` returns per day, which avoids a self-join, and are partially aggregated
    before the shuffle.
    """
    closes = materialize(
        filter_series_ticks(ticks)
        .filter((F.col(PRICE_COL) > 0) & (F.col(MARKET_CAP_COL) > 0))
        .groupBy("symbol", utc_date("fetch_timestamp").alias("trade_date"))
        .agg(
            closing_value(PRICE_COL).alias(PRICE_COL),
            closing_value(MARKET_CAP_COL).alias(MARKET_CAP_COL),
        )
    )
    latest_caps = closes.groupBy("symbol").agg(
        F.max_by(MARKET_CAP_COL, "trade_date").alias(MARKET_CAP_COL)
    )
    top_symbols = latest_caps.orderBy(F.desc(MARKET_CAP_COL), "symbol").limit(coins)
    daily_returns = (
        closes.join(F.broadcast(top_symbols), "symbol", "left_semi")
        .withColumn("gain", F.col(PRICE_COL) / previous_day_value(PRICE_COL) - 1)
        .filter(F.col("gain").isNotNull())
        .groupBy("trade_date")
        .agg(F.sort_array(F.collect_list(F.struct("symbol", "gain"))).alias("returns"))
    )
    exploded_returns = daily_returns.select(
        "returns", F.posexplode("returns").alias("place", "a")
    )
    pairs = exploded_returns.select(
        "a", F.explode(F.slice("returns", F.col("place") + 2, coins)).alias("b")
    )
    both_vary = (F.min("a.gain") < F.max("a.gain")) & (
        F.min("b.gain") < F.max("b.gain")
    )
    coefficient = F.try_divide(
        F.covar_pop("a.gain", "b.gain"), F.stddev_pop("a.gain") * F.stddev_pop("b.gain")
    )
    correlations = pairs.groupBy(
        F.col("a.symbol").alias("symbol_a"), F.col("b.symbol").alias("symbol_b")
    ).agg(
        F.count("*").cast("int").alias("common_days"),
        F.when(both_vary, coefficient).alias("correlation"),
    )
    return correlations.filter(F.col("common_days") >= min_common_days)
