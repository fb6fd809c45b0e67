"""Health metrics for market data feeds: freshness, gaps, coverage and source failover."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.market import PRICE_COL, percent_change
from tickspark.functions.ordering import newest_tick_first, composite_key
from tickspark.functions.times import (
    HOUR,
    to_micros,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from tickspark.operators.keyed import first_per_key, union_by_name
from tickspark.operators.normalize import parse_coin_responses
from tickspark.operators.ticks import TICK_KEY, filter_series_ticks
from tickspark.schemas import BRIEF_COIN_BODY_SCHEMA
from tickspark.settings import CYCLE_SECONDS

CYCLE = timedelta(seconds=CYCLE_SECONDS)
MAIN_SOURCES = ("main_detail", "main_markets")
SOURCE_PREFERENCE = (*MAIN_SOURCES, "backup_feed")
TOO_MANY_REQUESTS = 429
CALLS_PER_MINUTE = 100


def compute_freshness(
    ticks: DataFrame, now: datetime, stale_after: timedelta = HOUR
) -> DataFrame:
    """Compute the age of each symbol's latest tick. Ticks after `now` are counted but do not affect freshness."""
    fetched_at = F.col("fetch_timestamp")
    last_fetch = F.max(F.when(fetched_at <= now, fetched_at))
    age = seconds_between(last_fetch, F.lit(now))
    return (
        ticks.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            last_fetch.alias("last_fetch"),
            age.alias("age_seconds"),
            F.coalesce(age > stale_after.total_seconds(), F.lit(True)).alias(
                "is_stale"
            ),
            F.count_if(fetched_at > now).alias("future_ticks"),
        )
    )


def fetch_gaps(ticks: DataFrame, gap_threshold: timedelta = HOUR) -> DataFrame:
    """Find gaps longer than `gap_threshold` between a symbol's consecutive ticks.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last ticks matter.
    """
    buckets = (
        filter_series_ticks(ticks)
        .groupBy("symbol", period_number("fetch_timestamp", gap_threshold))
        .agg(
            F.min("fetch_timestamp").alias("first"),
            F.max("fetch_timestamp").alias("last"),
        )
    )
    previous_fetch = F.lag("last").over(Window.partitionBy("symbol").orderBy("first"))
    gaps = buckets.select(
        "symbol", previous_fetch.alias("gap_start"), F.col("first").alias("gap_end")
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.filter(gap_micros > to_micros(gap_threshold)).withColumns(
        {
            "gap_seconds": gap_micros / 1e6,
            "missed_cycles": F.call_function("div", gap_micros, F.lit(to_micros(CYCLE)))
            - 1,
        }
    )


def compute_fetch_coverage(responses: DataFrame, settings: DataFrame) -> DataFrame:
    """Count API calls by outcome for every coin that was requested or is listed in `supported_coins`."""
    supported_coins = (
        settings.select(F.explode("supported_coins").alias("entry"))
        .select(F.trim("entry").alias("coin_id"), F.lit(True).alias("is_supported"))
        .filter(F.col("coin_id") != "")
    )
    calls = parse_coin_responses(responses, BRIEF_COIN_BODY_SCHEMA).select(
        "coin_id",
        F.lit(False).alias("is_supported"),
        "is_usable",
        "http_status",
        "fetch_timestamp",
    )
    usable_count = F.count_if("is_usable")
    throttled_count = F.count_if(F.col("http_status") == TOO_MANY_REQUESTS)
    return (
        union_by_name(calls, supported_coins)
        .groupBy("coin_id")
        .agg(
            F.bool_or("is_supported").alias("is_supported"),
            F.count("is_usable").alias("calls"),
            usable_count.alias("usable"),
            throttled_count.alias("throttled"),
            (F.count("is_usable") - usable_count - throttled_count).alias("failed"),
            F.max(F.when(F.col("is_usable"), F.col("fetch_timestamp"))).alias(
                "last_usable_at"
            ),
        )
    )


def compute_call_rates(
    *response_tables: DataFrame, calls_per_minute: int = CALLS_PER_MINUTE
) -> DataFrame:
    """Compute call counts, peak calls per minute and minutes over the rate limit per UTC hour, across all endpoints."""
    calls = union_by_name(
        *(
            responses.select("fetch_timestamp", "http_status")
            for responses in response_tables
        )
    )
    minute_counts = calls.groupBy(
        period_start("fetch_timestamp", timedelta(minutes=1)).alias("minute")
    ).agg(
        F.count("*").alias("made"),
        F.count_if(F.col("http_status") == TOO_MANY_REQUESTS).alias("refused"),
    )
    return minute_counts.groupBy(period_start("minute", HOUR).alias("hour_start")).agg(
        F.sum("made").alias("calls"),
        F.sum("refused").alias("throttled"),
        F.max("made").alias("peak_per_minute"),
        F.count_if(F.col("made") > calls_per_minute).alias("minutes_over_limit"),
    )


def arrival_delays(ticks: DataFrame) -> DataFrame:
    """Summarize fetch-to-processing latency per source and lake day. Ticks delayed by over one cycle are late."""
    delay = seconds_between("fetch_timestamp", "batch_timestamp")
    return ticks.groupBy(
        "data_source", utc_date("batch_timestamp").alias("lake_day")
    ).agg(
        F.count("*").alias("tick_count"),
        F.count_if(delay > CYCLE_SECONDS).alias("late_ticks"),
        F.count_if(utc_date("fetch_timestamp") < utc_date("batch_timestamp")).alias(
            "from_earlier_days"
        ),
        F.count_if(delay < 0).alias("future_ticks"),
        F.max(delay).alias("max_delay_seconds"),
    )


def source_disagreements(ticks: DataFrame, tolerance_percent: float) -> DataFrame:
    """Find timestamps where the sources' first positive prices for a symbol differ by over `tolerance_percent`."""
    priced_ticks = ticks.dropna(subset=list(TICK_KEY)).filter(F.col(PRICE_COL) > 0)
    quotes = priced_ticks.groupBy(*TICK_KEY).agg(
        F.min_by(PRICE_COL, "tick_id").alias(PRICE_COL)
    )
    price_ranges = quotes.groupBy("symbol", "fetch_timestamp").agg(
        F.count("*").alias("sources"),
        F.min_by("data_source", composite_key([PRICE_COL, "data_source"])).alias(
            "low_source"
        ),
        F.min(PRICE_COL).alias("low_price"),
        F.max_by("data_source", composite_key([PRICE_COL, "data_source"])).alias(
            "high_source"
        ),
        F.max(PRICE_COL).alias("high_price"),
    )
    spread = percent_change("low_price", "high_price")
    return price_ranges.withColumn("spread_percent", spread).filter(
        F.col("spread_percent") > tolerance_percent
    )


def build_failover_series(ticks: DataFrame) -> DataFrame:
    """Select the latest price per symbol and cycle from the highest-priority source that has one."""
    source = F.col("data_source")
    cycle_start = period_start("fetch_timestamp", CYCLE).alias("cycle_start")
    priced_ticks = filter_series_ticks(ticks).filter(F.col(PRICE_COL) > 0)
    quotes = priced_ticks.select(
        "symbol", cycle_start, "tick_id", source, PRICE_COL, "fetch_timestamp"
    )
    priority = F.zeroifnull(
        F.array_position(F.lit(list(reversed(SOURCE_PREFERENCE))), source)
    )
    selected = first_per_key(
        quotes,
        ["symbol", "cycle_start"],
        [-priority, *newest_tick_first()],
        candidates=F.count("*"),
    )
    failed_over = source.isNull() | ~source.isin(*MAIN_SOURCES)
    return selected.select(
        "symbol",
        "cycle_start",
        "tick_id",
        source,
        PRICE_COL,
        failed_over.alias("failed_over"),
        "candidates",
    )
