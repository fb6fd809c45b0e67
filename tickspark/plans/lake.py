"""Jobs that load and maintain the data lake and other files in the object store."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.files import Location, materialize, resolve_work_folder
from tickspark.functions.market import MARKET_CAP_COL, PRICE_COL
from tickspark.operators.keyed import union_by_name
from tickspark.settings import DEFAULT_NOW, HISTORY_FEED, INCOMING_FEED, LAKE_PREFIX
from tickspark.sources.catalog import crawl
from tickspark.sources.lake import DAY_COLUMNS, HOUR_COLUMNS, Lake, compact_by_day
from tickspark.sources.objects import LandingZone, export_json, list_objects, read_json
from tickspark.sources.tables import read_settings, read_table

logger = logging.getLogger(__name__)


def lake_catalog_setup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Load historical ticks into a lake at `output`, register its table and views, and return partition statistics.

    The current-day views use the current date unless `today` overrides it. The job is idempotent.
    """
    lake = _create_lake_with_history(
        data_dir, resolve_work_folder(spark, "lake", output), database
    )
    lake.register_all_partitions()
    lake.create_views(today)
    partition_path = F.format_string(
        "/".join(f"{name}=%d" for name in HOUR_COLUMNS), *HOUR_COLUMNS
    )
    return (
        lake.read()
        .groupBy(*HOUR_COLUMNS)
        .agg(
            partition_path.alias("partition_path"),
            F.count("*").alias("row_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.min("fetch_timestamp").alias("first_fetch"),
            F.max("fetch_timestamp").alias("last_fetch"),
        )
    )


def lake_batch_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Append the incoming ticks to the lake with batch metadata and parsed timestamps, and read them back.

    An empty batch is rejected, and reloading a batch adds no rows.
    """
    lake = Lake(resolve_work_folder(spark, "lake", output), database)
    lake.create()
    upload = lake.append(
        read_table(spark, data_dir, "incoming_ticks").withColumnRenamed(
            "record_id", "tick_id"
        ),
        INCOMING_FEED,
    )
    logger.info(
        "upload to %s: %s, %d records",
        lake.location,
        upload.status,
        upload.record_count,
    )
    return (
        lake.read()
        .filter(F.col("feed") == INCOMING_FEED)
        .select(
            F.col("tick_id").alias("record_id"),
            *(
                "symbol",
                PRICE_COL,
                "fetch_timestamp",
                "last_updated",
                "ath_date",
                "atl_date",
                "batch_timestamp",
            ),
            *(
                "data_type",
                "partition_date",
                "partition_hour",
                "high_24h",
                *HOUR_COLUMNS,
            ),
        )
    )


def lake_partition_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
    now: datetime = DEFAULT_NOW,
    settings_id: str = "default",
) -> DataFrame:
    """Drop hourly partitions entirely before the retention cutoff, and return row counts per partition.

    If no lake exists at `output`, one is created from historical ticks. A manifest under the lake's
    `_expired` lists the dropped folders: those deleted, and those left in storage by earlier runs.
    """
    lake = _get_or_create_lake(
        data_dir, resolve_work_folder(spark, "lake", output), database
    )
    counts_before = materialize(
        lake.read().groupBy(*HOUR_COLUMNS).agg(F.count("*").alias("rows_before"))
    )
    cutoff = now - timedelta(
        days=read_settings(spark, data_dir, settings_id).data_retention_days
    )
    dropped = lake.expire(cutoff)
    logger.info(
        "dropped %d hours of %s and deleted %d",
        len(dropped),
        lake.location,
        sum(dropped.values()),
    )
    counts_after = lake.read().groupBy(*HOUR_COLUMNS).count()
    is_dropped = F.col("count").isNull()
    rows_after = F.zeroifnull("count")
    return counts_before.join(counts_after, list(HOUR_COLUMNS), "left").select(
        *HOUR_COLUMNS,
        is_dropped.alias("dropped"),
        "rows_before",
        rows_after.alias("rows_after"),
    )


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compact the hourly `lake` into deduplicated daily files at `output`, and return statistics per day.

    Days unchanged since an earlier run are skipped. If no hourly lake exists, one is created from
    historical ticks.
    """
    hourly_lake = _get_or_create_lake(
        data_dir, resolve_work_folder(spark, "lake", lake)
    )
    compacted = compact_by_day(
        hourly_lake, resolve_work_folder(spark, "daily-lake", output)
    )
    row_counts = union_by_name(
        hourly_lake.read().groupBy(*HOUR_COLUMNS).agg(F.count("*").alias("hour_rows")),
        compacted.groupBy(*DAY_COLUMNS, "_metadata.file_path").agg(
            F.count("*").alias("file_rows")
        ),
    )
    return row_counts.groupBy(*DAY_COLUMNS).agg(
        F.count("hour_rows").cast("int").alias("hours_merged"),
        F.sum("hour_rows").alias("rows_before"),
        (F.sum("hour_rows") - F.sum("file_rows")).alias("duplicates_removed"),
        F.sum("file_rows").alias("rows_after"),
        F.count("file_rows").cast("int").alias("files_after"),
    )


def lake_object_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str | None = None,
    prefix: str = LAKE_PREFIX,
) -> DataFrame:
    """List the key, size and modification time of each file under `prefix` without opening it.

    If `bucket` is omitted, write the historical ticks to a lake in a new bucket and list that bucket.
    """
    root = resolve_work_folder(spark, "bucket", bucket)
    if bucket is None:
        _create_lake_with_history(data_dir, root / LAKE_PREFIX)
    return list_objects(root, prefix)


def crawl_lake_schema(
    spark: SparkSession, data_dir: str, *, database: str = "tick_lake"
) -> DataFrame:
    """Evolve the `<database>.ticks` schema to match the lake at `data_dir`, and describe its columns."""
    return crawl(Location(spark, data_dir), database)


def raw_to_processed_promotion(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Land the incoming ticks as raw files, copy them to the processed zone, and return the processed rows.

    Each processed row records its source file. Rerunning the promotion overwrites the copies.
    """
    zone = LandingZone(resolve_work_folder(spark, "bucket", output))
    zone.land(read_table(spark, data_dir, "incoming_ticks"))
    zone.promote(now)
    return zone.read_processed().select(
        "record_id",
        "symbol",
        "name",
        PRICE_COL,
        "fetch_timestamp",
        "source_folder",
        "source_key",
        "processing_timestamp",
        "stage",
    )


def json_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Export all ticks losslessly as JSON Lines with a manifest, and read their main columns back."""
    ticks = read_table(spark, data_dir, "price_ticks")
    folder = resolve_work_folder(spark, "export", output)
    export_json(ticks, folder, now)
    return read_json([folder], ticks.schema).select(
        "tick_id",
        "symbol",
        "name",
        PRICE_COL,
        MARKET_CAP_COL,
        "fetch_timestamp",
        "ath_date",
        "sparkline_7d",
    )


def _create_lake_with_history(
    data_dir: str, location: Location, database: str | None = None
) -> Lake:
    lake = Lake(location, database)
    lake.create()
    history = read_table(location.spark, data_dir, "price_ticks")
    if not history.isEmpty():
        lake.append(history, HISTORY_FEED)
    return lake


def _get_or_create_lake(
    data_dir: str, location: Location, database: str | None = None
) -> Lake:
    if not location.names():
        return _create_lake_with_history(data_dir, location, database)
    lake = Lake(location, database)
    lake.create()
    return lake
