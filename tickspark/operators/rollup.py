"""Hourly price and volume aggregates that can be updated incrementally with new ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.market import PRICE_COL, VOLUME_COL
from tickspark.functions.times import HOUR, period_start
from tickspark.operators.ticks import filter_series_ticks
from tickspark.schemas import DOUBLE, TIMESTAMP, LONG, STRING, build_schema

HOUR_KEY = ("symbol", "hour_start")
STATISTIC_COLUMNS = (
    "avg_price",
    "max_price",
    "min_price",
    "avg_volume",
    "data_points",
    "last_updated",
)

# Averages cannot be merged, so the underlying sums and counts are stored too.
HOURLY_SCHEMA = build_schema(
    symbol=STRING,
    hour_start=TIMESTAMP,
    avg_price=DOUBLE,
    max_price=DOUBLE,
    min_price=DOUBLE,
    avg_volume=DOUBLE,
    data_points=LONG,
    last_updated=TIMESTAMP,
    price_sum=DOUBLE,
    price_count=LONG,
    volume_sum=DOUBLE,
    volume_count=LONG,
)


def compute_hourly_statistics(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one `HOURLY_SCHEMA` row per symbol and UTC hour of fetch time."""
    partial_aggregates = filter_series_ticks(ticks).select(
        "symbol",
        period_start("fetch_timestamp", HOUR).alias("hour_start"),
        *(
            F.col(PRICE_COL).alias(name)
            for name in ("max_price", "min_price", "price_sum")
        ),
        F.col(PRICE_COL).isNotNull().cast("long").alias("price_count"),
        F.col(VOLUME_COL).cast("double").alias("volume_sum"),
        F.col(VOLUME_COL).isNotNull().cast("long").alias("volume_count"),
        F.lit(1).alias("data_points"),
        F.col("fetch_timestamp").alias("last_updated"),
    )
    return merge_hours(partial_aggregates)


def merge_hours(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per symbol and hour."""

    def compute_average(metric: str) -> Column:
        return F.try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")).alias(
            f"avg_{metric}"
        )

    return parts.groupBy(*HOUR_KEY).agg(
        compute_average("price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        compute_average("volume"),
        F.sum("data_points").alias("data_points"),
        F.max("last_updated").alias("last_updated"),
        *(
            F.sum(name).alias(name)
            for name in ("price_sum", "price_count", "volume_sum", "volume_count")
        ),
    )
