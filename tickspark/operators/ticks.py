"""Tick key definitions and the cleaning steps shared by most jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.market import PRICE_COL, enrichment_columns
from tickspark.functions.ordering import composite_key
from tickspark.functions.times import parse_timestamp
from tickspark.operators.keyed import first_per_key

TICK_KEY = ("symbol", "fetch_timestamp", "data_source")
TIME_COLUMNS = (
    "fetch_timestamp",
    "batch_timestamp",
    "last_updated",
    "ath_date",
    "atl_date",
)


def build_dedup_key(*id_cols: str) -> list[Column | str]:
    """Build the key used to deduplicate ticks.

    If any `TICK_KEY` column is null, `id_cols` are added to the key so that unrelated ticks are not
    treated as duplicates. This also avoids data skew on null keys.
    """
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in TICK_KEY))
    return [*TICK_KEY, F.when(has_null_key, composite_key(id_cols)).alias("_identity")]


def deduplicate(ticks: DataFrame, order_col: str = "tick_id") -> DataFrame:
    """Keep the first occurrence of each tick by `order_col` and add its occurrence count as `copies`."""
    return first_per_key(
        ticks, build_dedup_key(order_col), [order_col], copies=F.count("*")
    )


def parse_timestamps(records: DataFrame) -> DataFrame:
    """Parse string-typed time columns as timestamps; unparsable values become null."""
    string_cols = [
        name
        for name, dtype in records.dtypes
        if name in TIME_COLUMNS and dtype == "string"
    ]
    return records.withColumns({name: parse_timestamp(name) for name in string_cols})


def normalize_incoming(records: DataFrame) -> DataFrame:
    """Convert incoming records to the stored tick format."""
    return parse_timestamps(records).withColumnRenamed("record_id", "tick_id")


def filter_series_ticks(ticks: DataFrame, key: str = "symbol") -> DataFrame:
    """Keep ticks with a non-null series `key` and fetch timestamp."""
    return ticks.filter(F.col(key).isNotNull() & F.col("fetch_timestamp").isNotNull())


def select_positive_series(
    ticks: DataFrame, value_col: str = PRICE_COL, key: str = "symbol"
) -> DataFrame:
    """Select the ID, key, timestamp and value of ticks that pass `filter_series_ticks` and have a positive `value_col`."""
    return (
        filter_series_ticks(ticks, key)
        .filter(F.col(value_col) > 0)
        .select("tick_id", key, "fetch_timestamp", value_col)
    )


def enrich(ticks: DataFrame, now: datetime | Column) -> DataFrame:
    """Add price, market cap and volatility categories, turnover, distance from ATH and an enrichment timestamp."""
    return ticks.withColumns(
        {**enrichment_columns(), "enrichment_timestamp": F.lit(now)}
    )
