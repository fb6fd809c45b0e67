"""Approximate aggregations using mergeable sketches: one pass, fixed memory per task, and no row shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.market import (
    MARKET_CAP_COL,
    CAP_CATEGORIES,
    PRICE_CHANGE_COL,
    percent,
)
from tickspark.functions.times import utc_date

# A theta sketch with 2**14 entries is exact up to that cardinality and has a 0.8% standard error above it.
_LOG_THETA_ENTRIES = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_symbols(ticks: DataFrame) -> DataFrame:
    """Count ticks and estimate distinct symbols per UTC batch date, merging the daily sketches for the `all` row."""
    # Sketches ignore empty strings, so hash the symbols to count the empty symbol too.
    symbol_hash = F.when(F.col("symbol").isNotNull(), F.xxhash64("symbol"))
    daily_sketches = ticks.groupBy(utc_date("batch_timestamp").alias("day")).agg(
        F.count("*").alias("tick_count"),
        F.theta_sketch_agg(symbol_hash, _LOG_THETA_ENTRIES).alias("symbols"),
    )
    agg_exprs = (
        F.zeroifnull(F.sum("tick_count")).alias("tick_count"),
        F.theta_sketch_estimate(F.theta_union_agg("symbols", _LOG_THETA_ENTRIES)).alias(
            "symbol_estimate"
        ),
    )
    daily_estimates = (
        daily_sketches.groupBy("day")
        .agg(*agg_exprs)
        .selectExpr("CAST(day AS STRING) AS period", "* EXCEPT (day)")
    )
    return daily_estimates.unionByName(
        daily_sketches.agg(F.lit("all").alias("period"), *agg_exprs)
    )


def estimate_move_percentiles(ticks: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the absolute 24-hour price change per market cap category."""
    percentiles = F.percentile_approx(
        F.abs(PRICE_CHANGE_COL), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        ticks.filter((F.col(MARKET_CAP_COL) > 0) & F.col(PRICE_CHANGE_COL).isNotNull())
        .groupBy(CAP_CATEGORIES.of(MARKET_CAP_COL).alias("market_cap_category"))
        .agg(
            F.count("*").alias("tick_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_hot_keys(messages: DataFrame, share_percent: float = 1.0) -> DataFrame:
    """Return every key with at least `share_percent` of keyed deliveries, and none with less than half that share."""
    # Tracking ten counters per candidate keeps the estimation error below a fifth of `share_percent`.
    num_candidates = int(200 / share_percent)
    top_k = messages.filter(F.col("message_key").isNotNull()).agg(
        F.expr(
            f"approx_top_k(message_key, {num_candidates}, {10 * num_candidates})"
        ).alias("top"),
        F.count("*").alias("total_messages"),
    )
    key_shares = top_k.select(F.inline("top"), "total_messages").select(
        F.col("item").alias("message_key"),
        F.col("count").alias("estimated_messages"),
        percent("count", "total_messages").alias("share_percent"),
        "total_messages",
    )
    return key_shares.filter(F.col("share_percent") >= 0.75 * share_percent)
