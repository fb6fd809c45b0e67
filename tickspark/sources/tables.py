"""Readers that load input tables from a data directory using their declared schemas."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickspark.files import Location
from tickspark.schemas import TABLE_SCHEMAS
from tickspark.settings import JobSettings
from tickspark.sources.hot_store import TickTable
from tickspark.sources.lake import Lake
from tickspark.sources.versioned import VersionedTable

# Limits the micro-batch size when a stream processes a backlog.
MAX_FILES_PER_BATCH = 4096


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the hot store at `data_dir`, falling back to `<data_dir>/<table_name>.parquet`."""
    versioned_table = VersionedTable(
        Location(spark, data_dir) / table_name, TABLE_SCHEMAS[table_name]
    )
    if versioned_table.exists():
        return versioned_table.read()
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unexpired ticks if `data_dir` is a lake or hot store, otherwise read the `price_ticks` table."""
    location = Location(spark, data_dir)
    if any(name.startswith("year=") for name in location.names()):
        return Lake(location).read_files()
    if (location / "price_ticks").exists():
        return TickTable(location).rows.read()
    return read_table(spark, data_dir, "price_ticks")


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` as a stream, picking up new files if it is a directory."""
    path = Location(spark, data_dir) / f"{table_name}.parquet"
    if not path.exists():
        raise FileNotFoundError(str(path))
    # The streaming file source accepts a single file only through a glob pattern.
    return stream_files(
        spark, f"{data_dir}/{{{table_name}.parquet}}", TABLE_SCHEMAS[table_name]
    )


def stream_files(spark: SparkSession, path_glob: str, schema: StructType) -> DataFrame:
    # Override maxFileAge: by default, files over a week older than the newest file seen are skipped.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge="36500d"
    )
    return reader.parquet(path_glob)


def read_settings_row(
    spark: SparkSession, data_dir: str, settings_id: str
) -> DataFrame:
    return read_table(spark, data_dir, "job_settings").filter(
        F.col("settings_id") == settings_id
    )


def read_settings(spark: SparkSession, data_dir: str, settings_id: str) -> JobSettings:
    """Collect one `job_settings` row so its values can be used as literals for predicate pushdown."""
    row = (
        read_settings_row(spark, data_dir, settings_id)
        .select(*(f.name for f in fields(JobSettings)))
        .first()
    )
    if row is None:
        raise LookupError(f"job_settings has no row {settings_id!r}")
    return JobSettings(**row.asDict())
