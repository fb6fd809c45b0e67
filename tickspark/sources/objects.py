"""Object store access: file listing, JSON exports, and the raw and processed zones."""

import json
import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickspark.files import EmptyBatchError, Location, publish
from tickspark.functions.times import JSON_TIME_OPTIONS, utc_date
from tickspark.schemas import (
    BOOLEAN,
    INCOMING_TICKS_SCHEMA,
    TIMESTAMP,
    LONG,
    STRING,
    create_empty_df,
    build_schema,
)
from tickspark.settings import FORMAT_VERSION, PROCESSED_PREFIX, RAW_PREFIX

EXPORT_MANIFEST = "_manifest.json"
PROCESSED_RECORD_SCHEMA = build_schema(
    INCOMING_TICKS_SCHEMA,
    source_folder=STRING,
    source_key=STRING,
    processing_timestamp=TIMESTAMP,
    stage=STRING,
)

_LISTING_SCHEMA = build_schema(
    object_key=STRING, size_bytes=LONG, last_modified=TIMESTAMP
)
_ENTRY_SCHEMA = build_schema(path=STRING, size=LONG, modified=LONG, is_folder=BOOLEAN)
# Number of directory levels at which the listing is repartitioned. In a lake, each task then lists whole days.
_PARALLEL_LISTING_DEPTH = 3


def list_objects(bucket: Location, prefix: str = "") -> DataFrame:
    """List the key, size and modification time of all files matching `prefix`, including empty and hidden files.

    Executors traverse only the prefix's directory, without opening any files. Spark's built-in readers
    skip some files, so the listing uses Arrow's local, HDFS, S3, GCS and Azure clients instead.
    """
    spark = bucket.spark
    parent_prefix = "".join(prefix.rpartition("/")[:2])
    if not (bucket / parent_prefix).exists():
        return create_empty_df(spark, _LISTING_SCHEMA)
    uri = quote(
        re.sub("^s3[an]:", "s3:", (bucket / parent_prefix).resolved()), safe=":/@"
    )
    entries_df = _expand_directories(
        spark.sql("SELECT '' AS path, 0L AS size, 0L AS modified, true AS is_folder"),
        uri,
        False,
    )
    for level in range(1, _PARALLEL_LISTING_DEPTH + 1):
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries_df = _expand_directories(
            repartitioned_df, uri, recursive=level == _PARALLEL_LISTING_DEPTH
        )
    object_key = F.concat(F.lit(parent_prefix), "path")
    files_df = entries_df.where(~F.col("is_folder") & object_key.startswith(prefix))
    return files_df.select(object_key, "size", F.timestamp_micros("modified")).toDF(
        *_LISTING_SCHEMA.names
    )


def _expand_directories(entries_df: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each directory in `entries_df` with its contents. Paths are relative to `uri`."""
    arrow_schema = to_arrow_schema(_ENTRY_SCHEMA)

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            is_directory = batch["is_folder"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_directory).cast(arrow_schema)
            for path in batch["path"].filter(is_directory).to_pylist():
                selector = FileSelector(
                    f"{root}/{path}", allow_not_found=True, recursive=recursive
                )
                rows = [
                    {
                        "path": info.path.removeprefix(root).lstrip("/"),
                        "size": info.size,
                        "modified": info.mtime_ns and info.mtime_ns // 1000,
                        "is_folder": info.type == FileType.Directory,
                    }
                    for info in filesystem.get_file_info(selector)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return entries_df.mapInArrow(list_directories, _ENTRY_SCHEMA)


def export_json(df: DataFrame, output_dir: Location, now: datetime) -> int:
    """Export `df` as JSON Lines, overwriting any previous export, and return the row count.

    The old manifest is removed first and the new one is published last, so a manifest marks a complete export.
    """
    row_count = df.count()
    if not row_count:
        raise EmptyBatchError(f"no rows to export to {output_dir}")
    staging_dir = (output_dir / "_staging").new_folder("export")
    df.write.options(**JSON_TIME_OPTIONS).json(str(staging_dir))
    manifest = {
        "record_count": row_count,
        "upload_timestamp": now.isoformat(),
        "data_format": "json",
        "version": FORMAT_VERSION,
    }
    (staging_dir / EXPORT_MANIFEST).write_text(json.dumps(manifest, indent=2))
    old_part_files = [
        name
        for name in output_dir.names()
        if name.startswith("part-") and name.endswith(".json")
    ]
    file_names = [*staging_dir.names(), EXPORT_MANIFEST]
    publish(
        staging_dir,
        output_dir,
        dict(zip(file_names, file_names)),
        [EXPORT_MANIFEST, *old_part_files],
    )
    return row_count


def read_json(directories: Sequence[Location], schema: StructType) -> DataFrame:
    """Read JSON Lines written by this module, failing on malformed records to avoid silent data loss."""
    reader = (
        directories[0]
        .spark.read.schema(schema)
        .options(mode="FAILFAST", **JSON_TIME_OPTIONS)
    )
    return reader.json([str(directory) for directory in directories])


class LandingZone:
    """Incoming records as JSON under `raw-data/<day>/`, and their copies under `processed-data/<day>/`."""

    def __init__(self, bucket: Location):
        self.raw = bucket / RAW_PREFIX
        self.processed = bucket / PROCESSED_PREFIX

    def land(self, records_df: DataFrame) -> None:
        """Append records to the raw zone, partitioned by processing date, skipping those already stored."""
        dated_df = records_df.withColumn(
            "day", utc_date("batch_timestamp").cast("string")
        )
        if existing_days := set(self.raw.names()):
            overlapping_days = existing_days.intersection(
                day for (day,) in dated_df.select("day").distinct().collect()
            )
            dated_df = dated_df.join(
                _read_days(self.raw, sorted(overlapping_days), INCOMING_TICKS_SCHEMA),
                "record_id",
                "left_anti",
            )
        staging_dir = _stage_by_day(dated_df.hint("rebalance", "day"), self.raw)
        for partition_dir in staging_dir.names():
            source = staging_dir / partition_dir
            target = self.raw / partition_dir.removeprefix("day=")
            if not target.exists():
                source.move_to(target)
            for name in source.names():
                (source / name).move_to(target / name)
        staging_dir.remove_if_own()

    def promote(self, now: datetime, days: Sequence[str] | None = None) -> None:
        """Copy `days` (default: all) to the processed zone with lineage columns, overwriting previous copies."""
        days = self.raw.names() if days is None else days
        if not days:
            return
        day = F.element_at(F.split("_metadata.file_path", "/"), -2)
        source_folder = F.concat(F.lit(RAW_PREFIX), day, F.lit("/"))
        processed_df = _read_days(self.raw, days, INCOMING_TICKS_SCHEMA).select(
            "*",
            source_folder.alias("source_folder"),
            F.concat(source_folder, "_metadata.file_name").alias("source_key"),
            F.lit(now).alias("processing_timestamp"),
            F.lit("processed").alias("stage"),
            day.alias("day"),
        )
        staging_dir = _stage_by_day(processed_df, self.processed)
        publish(
            staging_dir,
            self.processed,
            {name: name.removeprefix("day=") for name in staging_dir.names()},
        )

    def read_processed(self) -> DataFrame:
        return _read_days(
            self.processed, self.processed.names(), PROCESSED_RECORD_SCHEMA
        )


def _stage_by_day(df: DataFrame, zone: Location) -> Location:
    staging_dir = (zone / "_staging").new_folder("days")
    df.write.options(**JSON_TIME_OPTIONS).partitionBy("day").json(str(staging_dir))
    return staging_dir


def _read_days(zone: Location, days: Sequence[str], schema: StructType) -> DataFrame:
    return (
        read_json([zone / day for day in days], schema)
        if days
        else create_empty_df(zone.spark, schema)
    )
