"""Object store inventory and table size statistics."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.operators.keyed import union_by_name
from tickspark.settings import LAKE_PREFIX, PROCESSED_PREFIX, RAW_PREFIX

# The lake's lifecycle rule: the minimum object age in days for each storage class.
LIFECYCLE_DAYS = {"STANDARD_IA": 30, "GLACIER": 90, "EXPIRED": 365}


def compute_bucket_totals(objects: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the bucket's size and its total, raw and processed object counts."""
    total_bytes = F.zeroifnull(F.sum("size_bytes"))
    key = F.col("object_key")
    return objects.agg(
        F.count("*").alias("total_objects"),
        total_bytes.alias("total_size_bytes"),
        F.bround(total_bytes / 2**20, 2).alias("total_size_mb"),
        F.count_if(key.startswith(RAW_PREFIX)).alias("raw_data_files"),
        F.count_if(key.startswith(PROCESSED_PREFIX)).alias("processed_data_files"),
        F.lit(now).alias("last_calculated"),
    )


def summarize_file_types(objects: DataFrame) -> DataFrame:
    """Aggregate object counts and sizes by file extension (the lowercased text after the key's last dot)."""
    file_type = F.lower(F.substring_index("object_key", ".", -1)).alias("file_type")
    return objects.groupBy(file_type).agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_size_bytes"),
    )


def summarize_storage_classes(objects: DataFrame, now: datetime) -> DataFrame:
    """Aggregate object counts and sizes by lifecycle storage class. The rule applies only to lake objects."""
    storage_class = F.when(~F.col("object_key").startswith(LAKE_PREFIX), "STANDARD")
    for class_name, min_age_days in reversed(LIFECYCLE_DAYS.items()):
        storage_class = storage_class.when(
            F.col("last_modified") <= now - timedelta(days=min_age_days), class_name
        )
    return objects.groupBy(
        storage_class.otherwise("STANDARD").alias("storage_class")
    ).agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_size_bytes"),
        F.min("last_modified").alias("oldest"),
        F.max("last_modified").alias("newest"),
    )


def promotion_backlog(objects: DataFrame) -> DataFrame:
    """Find raw objects whose processed copy is `missing` or `stale` (older than the raw object)."""
    key = F.col("object_key")
    raw = objects.filter(key.startswith(RAW_PREFIX)).withColumn(
        "processed_key",
        F.concat(F.lit(PROCESSED_PREFIX), F.substr(key, F.lit(len(RAW_PREFIX) + 1))),
    )
    processed = objects.filter(key.startswith(PROCESSED_PREFIX)).select(
        key.alias("processed_key"), F.col("last_modified").alias("copied_at")
    )
    backlog = raw.join(processed, "processed_key", "left").filter(
        "copied_at IS NULL OR copied_at < last_modified"
    )
    reason = F.when(F.col("copied_at").isNull(), "missing").otherwise("stale")
    return backlog.select(
        key.alias("source_key"),
        "processed_key",
        reason.alias("reason"),
        "size_bytes",
        "last_modified",
    )


def compute_table_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-table and total row counts and sizes for a few file-backed tables, without reading data columns."""
    summary = union_by_name(
        *(_compute_table_size(table_name, df) for table_name, df in tables.items())
    ).agg(
        F.collect_list(F.struct("*")).alias("tables"),
        F.sum("document_count").alias("total_documents"),
        F.sum("size_bytes").alias("total_size_bytes"),
    )
    avg_document_bytes = F.zeroifnull(
        F.try_divide("size_bytes", "document_count")
    ).alias("avg_document_bytes")
    return summary.select("*", F.inline("tables")).select(
        "table_name",
        "document_count",
        "total_documents",
        "size_bytes",
        avg_document_bytes,
        "total_size_bytes",
    )


def _compute_table_size(table_name: str, df: DataFrame) -> DataFrame:
    if df.inputFiles():
        file_stats = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    else:
        file_stats = df.selectExpr("0 AS file_size", "0 AS count")
    return file_stats.agg(
        F.lit(table_name).alias("table_name"),
        F.zeroifnull(F.sum("count")).alias("document_count"),
        F.zeroifnull(F.sum("file_size")).alias("size_bytes"),
    )
