"""Histories derived from ticks: backfilled hourly prices, SCD Type 2 coin versions and a market index."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickspark.functions.market import MARKET_CAP_COL, PRICE_COL
from tickspark.functions.ordering import newest_tick_first
from tickspark.functions.times import HOUR, to_micros, period_number, utc_date
from tickspark.operators.indicators import previous_day_value
from tickspark.operators.keyed import first_per_key
from tickspark.operators.series import (
    RunningAggregate,
    compute_exact_medians,
    with_bounded_window,
    with_running_aggregates,
)
from tickspark.operators.ticks import filter_series_ticks
from tickspark.schemas import TIMESTAMP, INT, LONG, STRING, build_schema

OBSERVATION_KEY = ("coin_id", "fetch_timestamp")
OBSERVATION_SCHEMA = build_schema(
    coin_id=STRING, fetch_timestamp=TIMESTAMP, symbol=STRING, name=STRING
)
COIN_VERSION_SCHEMA = build_schema(
    coin_id=STRING,
    version=INT,
    symbol=STRING,
    name=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    observations=LONG,
)
BASE_INDEX_LEVEL = 1000.0


def backfill_hourly_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest tick price per symbol and UTC hour, falling back to the latest sparkline covering that hour.

    The last sparkline point maps to the tick's hour, and each preceding point to one hour earlier.
    """
    # Append the tick's own price so that a single pass yields both sparkline and tick prices.
    points = F.concat(
        F.coalesce("sparkline_7d", F.array().cast("array<double>")), F.array(PRICE_COL)
    )
    exploded_points = (
        filter_series_ticks(ticks)
        .withColumn("n", F.size(points))
        .select("*", F.posexplode(points))
    )
    offset_from_end = F.col("n") - F.col("pos") - 1
    hour = period_number("fetch_timestamp", HOUR) - F.greatest(
        offset_from_end - 1, F.lit(0)
    )
    candidate_prices = exploded_points.filter(F.col("col") > 0).select(
        "symbol",
        F.timestamp_micros(hour * to_micros(HOUR)).alias("hour_start"),
        F.col("col").alias("price_usd"),
        F.when(offset_from_end == 0, "tick").otherwise("sparkline").alias("origin"),
        "tick_id",
        "fetch_timestamp",
    )
    priority_order = [F.col("origin") != "tick", *newest_tick_first()]
    return first_per_key(
        candidate_prices, ["symbol", "hour_start"], priority_order
    ).drop("fetch_timestamp")


def extract_coin_observations(ticks: DataFrame) -> DataFrame:
    """Return one `OBSERVATION_SCHEMA` row per coin and timestamp, from the first tick with a symbol and a name."""
    ticker = F.upper(F.trim("symbol")).alias("symbol")
    observations = filter_series_ticks(ticks, "coin_id").select(
        "tick_id", *OBSERVATION_KEY, ticker, "name"
    )
    valid_observations = observations.filter(
        (F.col("symbol") != "") & F.col("name").isNotNull()
    )
    return first_per_key(valid_observations, OBSERVATION_KEY, ["tick_id"]).drop(
        "tick_id"
    )


def build_coin_versions(observations: DataFrame) -> DataFrame:
    """Collapse a coin's consecutive observations with the same symbol and name into one `COIN_VERSION_SCHEMA` row."""

    def build_valid_to(window: WindowSpec) -> dict[str, Column]:
        next_differs = F.lead(F.struct("symbol", "name")).over(window) != F.struct(
            "symbol", "name"
        )
        return {
            "valid_to": F.when(next_differs, F.lead("fetch_timestamp").over(window))
        }

    ends_version = F.col("valid_to").isNotNull().cast("int")
    with_valid_to = with_bounded_window(
        observations,
        ["coin_id"],
        ["fetch_timestamp"],
        build_valid_to,
        before=1,
        after=1,
    )
    with_end_counts = with_running_aggregates(
        with_valid_to,
        ["coin_id"],
        ["fetch_timestamp"],
        ended=RunningAggregate(F.sum, ends_version),
    )
    version = (F.col("ended") - ends_version + 1).cast("int").alias("version")
    return with_end_counts.groupBy("coin_id", version, "symbol", "name").agg(
        F.min("fetch_timestamp").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        F.count("*").alias("observations"),
    )


def compute_cap_weighted_index(ticks: DataFrame) -> DataFrame:
    """Compute the market-cap-weighted return and compounded index level per UTC day.

    Constituents are the coins priced on both that day and the previous day, weighted by the previous
    day's market cap. Prices and market caps are daily medians, for robustness against outlier ticks.
    """
    valid_ticks = filter_series_ticks(ticks, "coin_id").filter(
        (F.col(PRICE_COL) > 0) & (F.col(MARKET_CAP_COL) > 0)
    )
    unpivoted = valid_ticks.select(
        "coin_id",
        utc_date("fetch_timestamp").alias("trade_date"),
        F.expr(
            f"stack(2, true, {PRICE_COL}, false, double({MARKET_CAP_COL})) AS (is_price, value)"
        ),
    )
    medians = compute_exact_medians(
        unpivoted, ["coin_id", "trade_date", "is_price"], "value"
    )
    daily_quotes = medians.groupBy("coin_id", "trade_date").agg(
        F.max_by("value", "is_price").alias("price"),
        F.min_by("value", "is_price").alias("cap"),
    )
    coin_returns = daily_quotes.select(
        "trade_date",
        (100 * (F.col("price") / previous_day_value("price", "coin_id") - 1)).alias(
            "gain"
        ),
        previous_day_value("cap", "coin_id").alias("weight"),
    )
    index_returns = coin_returns.groupBy("trade_date").agg(
        F.count("gain").alias("constituents"),
        F.zeroifnull(F.sum(F.col("gain") * F.col("weight")) / F.sum("weight")).alias(
            "return_percent"
        ),
    )

    def append_level(levels: Column, day: Column) -> Column:
        previous_level = F.coalesce(
            F.try_element_at(levels, F.lit(-1)), F.lit(BASE_INDEX_LEVEL)
        )
        return F.array_append(levels, previous_level * (1 + day.return_percent / 100))

    return_series = index_returns.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("day")
    )
    with_levels = return_series.withColumn(
        "index_level", F.aggregate("day", F.array().cast("array<double>"), append_level)
    )
    return with_levels.select(F.inline(F.arrays_zip("day", "index_level"))).select(
        "day.*", "index_level"
    )
