"""Operators that enrich ticks with other market feeds and group coins by shared ticker symbols."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.files import materialize
from tickspark.functions.market import (
    MARKET_CAP_COL,
    PRICE_CHANGE_COL,
    PRICE_COL,
    percent,
    percent_change,
)
from tickspark.functions.ordering import newest_first
from tickspark.functions.times import DAY, to_micros, period_number, utc_date
from tickspark.operators.components import find_connected_components
from tickspark.operators.indicators import closing_value
from tickspark.operators.keyed import first_per_key, join_dimension, union_by_name
from tickspark.operators.series import as_of_join
from tickspark.operators.ticks import select_positive_series, filter_series_ticks

TOTAL_CAP = "total_market_cap_usd"


def compute_market_shares(ticks: DataFrame, overviews: DataFrame) -> DataFrame:
    """Compute each tick's percentage of total market cap via an as-of join to the latest overview at most a day older."""
    fetched_at = F.col("fetch_timestamp")
    day = period_number("fetch_timestamp", DAY)
    tick_caps_df = ticks.filter(
        fetched_at.isNotNull() & (F.col(MARKET_CAP_COL) > 0)
    ).select("tick_id", "symbol", fetched_at, MARKET_CAP_COL, day.alias("day"))
    # An overview can only match ticks from the same day or the next, so the join can be partitioned by day.
    total_caps_df = overviews.filter(
        fetched_at.isNotNull() & (F.col(TOTAL_CAP) > 0)
    ).select(
        F.explode(F.array(day, day + 1)).alias("day"),
        fetched_at,
        fetched_at.alias("observed_at"),
        "overview_id",
        TOTAL_CAP,
    )
    joined_df = as_of_join(
        tick_caps_df,
        total_caps_df,
        ["day"],
        "fetch_timestamp",
        F.col("tick_id"),
        "overview_id",
    )
    is_within_tolerance = F.unix_micros(fetched_at) - F.unix_micros(
        "observed_at"
    ) <= to_micros(DAY)
    return joined_df.select(
        "tick_id",
        "symbol",
        fetched_at,
        F.when(is_within_tolerance, F.col("overview_id")).alias("overview_id"),
        F.when(is_within_tolerance, F.col(TOTAL_CAP)).alias(TOTAL_CAP),
        F.when(is_within_tolerance, percent(MARKET_CAP_COL, TOTAL_CAP)).alias(
            "share_percent"
        ),
    )


def sentiment_and_moves(ticks: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the symbols that closed up and down per UTC day, and join the day's latest Fear and Greed reading."""
    trade_date = utc_date("fetch_timestamp").alias("trade_date")
    moves_df = filter_series_ticks(ticks).filter(F.col(PRICE_CHANGE_COL).isNotNull())
    daily_df = (
        moves_df.groupBy("symbol", trade_date)
        .agg(closing_value(PRICE_CHANGE_COL).alias("change"))
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("symbol_count"),
            F.count_if(F.col("change") > 0).alias("gainers"),
            F.count_if(F.col("change") < 0).alias("losers"),
            F.avg("change").alias("avg_change_percent"),
        )
    )
    sentiment_df = readings.select(
        trade_date,
        "fear_greed_value",
        "fear_greed_classification",
        "fetch_timestamp",
        "response_id",
    )
    latest_sentiment_df = first_per_key(
        sentiment_df, ["trade_date"], newest_first("fetch_timestamp", "response_id")
    )
    return daily_df.join(
        latest_sentiment_df.drop("fetch_timestamp", "response_id"), "trade_date", "left"
    )


def trending_follow_through(mentions: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the return per trending coin and day, from its first mention until up to 24 hours later.

    Each coin has at most two price lookups per day. Only the last tick as of each lookup and the
    last tick of the day are needed, so ticks are pre-aggregated to those before sorting.
    """
    daily_mentions_df = materialize(
        mentions.groupBy(
            "coin_id", utc_date("fetch_timestamp").alias("trend_date")
        ).agg(
            F.count_distinct("response_id").alias("sightings"),
            F.min("fetch_timestamp").alias("first_seen_at"),
        )
    )
    entry_time = F.col("first_seen_at")
    exit_time = F.timestamp_micros(F.unix_micros(entry_time) + to_micros(DAY))
    lookups_df = daily_mentions_df.withColumn(
        "moment", F.explode(F.array(entry_time, exit_time))
    )
    cutoffs_df = lookups_df.groupBy("coin_id", utc_date("moment").alias("day")).agg(
        F.min("moment").alias("early"), F.max("moment").alias("late")
    )
    fetched_at = F.col("fetch_timestamp")
    prices_df = select_positive_series(ticks, key="coin_id").withColumn(
        "day", utc_date(fetched_at)
    )
    prices_by_interval = join_dimension(
        prices_df, cutoffs_df, ["coin_id", "day"]
    ).groupBy(
        "coin_id", "day", fetched_at <= F.col("early"), fetched_at <= F.col("late")
    )
    closing_quotes_df = prices_by_interval.agg(
        F.struct(
            F.max(fetched_at).alias("moment"), closing_value(PRICE_COL).alias("price")
        ).alias("quote")
    )
    timeline_df = union_by_name(
        lookups_df, closing_quotes_df.select("coin_id", "quote.moment", "quote")
    )
    forward_filled_df = timeline_df.withColumn(
        "quote", F.max("quote").over(Window.partitionBy("coin_id").orderBy("moment"))
    )
    trades_df = (
        forward_filled_df.filter(entry_time.isNotNull())
        .groupBy(*daily_mentions_df.columns)
        .agg(
            F.max(F.when(F.col("moment") == entry_time, F.col("quote.price"))).alias(
                "entry_price"
            ),
            F.max(
                F.when(F.col("quote.moment") > entry_time, F.col("quote.price"))
            ).alias("exit_price"),
        )
    )
    return trades_df.withColumn(
        "return_percent", percent_change("entry_price", "exit_price")
    )


def build_identity_groups(ticks: DataFrame) -> DataFrame:
    """Group coins that are connected, directly or transitively, by a shared ticker symbol.

    Histories are keyed by symbol, so they conflate coins that belong to the same group.
    """
    normalized_df = ticks.filter(F.col("coin_id").isNotNull()).select(
        "coin_id", F.upper(F.trim("symbol")).alias("symbol")
    )
    coin_symbols_df = materialize(
        normalized_df.filter(F.col("symbol") != "").distinct()
    )
    # An edge from each coin to the symbol's minimum coin_id connects them all without generating every pair.
    representatives_df = coin_symbols_df.groupBy("symbol").agg(
        F.min("coin_id").alias("owner")
    )
    edges_df = join_dimension(coin_symbols_df, representatives_df, ["symbol"]).select(
        "coin_id", "owner"
    )
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "coin_id"
    )
    coins_df = materialize(
        edges_df.groupBy("coin_id")
        .agg(
            F.count("*").alias("own_symbols"),
            F.count_if(F.col("owner") == F.col("coin_id")).alias("owned"),
        )
        .join(components_df, "coin_id", "left")
        .withColumn("group_id", F.coalesce("root", "coin_id"))
    )
    group_stats_df = coins_df.groupBy("group_id").agg(
        F.count("*").alias("group_coins"), F.sum("owned").alias("group_symbols")
    )
    return join_dimension(coins_df, group_stats_df, ["group_id"]).select(
        "coin_id", "group_id", "group_coins", "group_symbols", "own_symbols"
    )
