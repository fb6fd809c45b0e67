"""Jobs that validate, deduplicate and enrich ingested rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.files import Location, publish, resolve_work_folder
from tickspark.functions.market import (
    PRICE_CHANGE_COL,
    PRICE_COL,
    enrichment_columns,
    run_success_rate,
)
from tickspark.operators.ticks import TICK_KEY, deduplicate, enrich
from tickspark.operators.validation import (
    METRICS_RULES,
    OVERVIEW_RULES,
    TICK_RULES,
    Rules,
    with_validation_result,
)
from tickspark.settings import DEFAULT_NOW
from tickspark.sources.tables import read_table


def tick_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined ticks separately, and return the quarantined ticks with all rule violations."""
    validated = write_by_validation_result(
        read_table(spark, data_dir, "price_ticks"),
        TICK_RULES,
        resolve_work_folder(spark, "judged", output),
    )
    return validated.filter(F.col("verdict") == "quarantined").select(
        "tick_id", *TICK_KEY, "reasons"
    )


def market_overview_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined market overviews separately, and return each row's validation result."""
    overviews = read_table(spark, data_dir, "market_overviews")
    validated = write_by_validation_result(
        overviews, OVERVIEW_RULES, resolve_work_folder(spark, "judged", output)
    )
    return validated.select("overview_id", "fetch_timestamp", "is_valid", "reasons")


def run_metrics_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined run metrics separately, and return their success rates and validation results."""
    metrics = read_table(spark, data_dir, "run_metrics").withColumn(
        "success_rate", run_success_rate()
    )
    validated = write_by_validation_result(
        metrics, METRICS_RULES, resolve_work_folder(spark, "judged", output)
    )
    return validated.select("metric_id", "success_rate", "is_valid", "reasons")


def write_by_validation_result(
    df: DataFrame, rules: Rules, folder: Location
) -> DataFrame:
    """Validate `df`, overwrite `verdict=valid` and `verdict=quarantined` with the full rows, and read them back."""
    validation_status = F.when(F.col("is_valid"), "valid").otherwise("quarantined")
    validated = with_validation_result(df, rules).withColumn(
        "verdict", validation_status
    )
    staging_folder = (folder / "_staging").new_folder("verdicts")
    validated.write.partitionBy("verdict").parquet(str(staging_folder))
    publish(
        staging_folder,
        folder,
        {name: name for name in staging_folder.names()},
        ["verdict=valid", "verdict=quarantined"],
    )
    return df.sparkSession.read.schema(validated.schema).parquet(str(folder))


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks by symbol, fetch time and source, keeping the first with its occurrence count."""
    return deduplicate(
        read_table(spark, data_dir, "price_ticks").select(
            "tick_id", *TICK_KEY, PRICE_COL, PRICE_CHANGE_COL
        )
    )


def tick_enrichment(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Enrich ticks with price, market cap and volatility categories, turnover and distance from the all-time high."""
    enriched = enrich(read_table(spark, data_dir, "price_ticks"), now)
    return enriched.select(
        "tick_id", "symbol", *enrichment_columns(), "enrichment_timestamp"
    )
