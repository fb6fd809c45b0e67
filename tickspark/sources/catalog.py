"""Catalog registration and schema evolution for external Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickspark.files import Location
from tickspark.schemas import build_schema


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(location: Location, database: str) -> None:
    """Create `database` if missing. It holds only external tables, so its own directory stays empty."""
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_sql_literal(location / '_database')}"
    )


def create_table(
    location: Location, table: str, schema: StructType, partition_columns: Sequence[str]
) -> None:
    """Create an external table at `location` and register its partitions, unless the table already exists."""
    if location.spark.catalog.tableExists(table):
        return
    location.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_build_column_ddl(schema.fields)}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(quoted, partition_columns))}) LOCATION {_sql_literal(location)}"
    )
    register_partitions(location, table)


def register_partitions(location: Location, table: str) -> None:
    if location.names():
        location.spark.catalog.recoverPartitions(table)


def crawl(location: Location, database: str, name: str = "ticks") -> DataFrame:
    """Sync a table definition with the Parquet files under `location` and return a summary of each column.

    Top-level partitions, such as `year=2025`, are treated as schema versions in numeric order. All file
    footers are read in parallel. A column is `added` if only the latest partition has it, `deprecated`
    if that partition lacks it, and `kept` otherwise. No files are rewritten and no columns are dropped:
    deprecated columns remain readable and are listed in the `deprecated_columns` table property.
    """
    spark = location.spark
    table = f"{quoted(database)}.{quoted(name)}"
    partition_dirs = sorted(
        location.names(), key=lambda folder: int(folder.rpartition("=")[2])
    )
    if not partition_dirs:
        raise FileNotFoundError(f"{location} has no folders to crawl")
    latest_schema = _infer_file_schema(location, partition_dirs[-1:])
    previous_schema = (
        _infer_file_schema(location, partition_dirs[:-1])
        if partition_dirs[:-1]
        else latest_schema
    )
    merged_schema = build_schema(previous_schema, latest_schema)

    schema_with_partitions = (
        spark.read.schema(merged_schema).parquet(str(location)).schema
    )
    partition_schema = StructType(
        [
            field
            for field in schema_with_partitions
            if field.name not in merged_schema.names
        ]
    )
    create_database(location, database)
    create_table(
        location,
        table,
        build_schema(previous_schema, partition_schema),
        partition_schema.names,
    )
    register_partitions(location, table)
    table_schema = spark.table(table).schema
    type_conflicts = [
        f.name
        for f in (*previous_schema, *latest_schema)
        if f.name in table_schema.names
        and _sql_type(f) != _sql_type(table_schema[f.name])
    ]
    if type_conflicts:
        raise ValueError(
            f"the files under {location} disagree with {table} on the type of {', '.join(type_conflicts)}"
        )
    if new_fields := [
        field for field in merged_schema if field.name not in table_schema.names
    ]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_build_column_ddl(new_fields)})")
    deprecated = [
        column for column in merged_schema.names if column not in latest_schema.names
    ]
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES (deprecated_columns = {_sql_literal(','.join(deprecated))})"
    )

    def describe_column(field: StructField):
        status = (
            "deprecated"
            if field.name in deprecated
            else "kept" if field.name in previous_schema.names else "added"
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(_sql_type(field)).alias("data_type"),
            F.lit(status).alias("status"),
            F.count("*").alias("row_count"),
            F.count(quoted(field.name)).alias("non_null_count"),
        )

    return (
        spark.table(table)
        .agg(F.array(*map(describe_column, merged_schema)).alias("found"))
        .select(F.inline("found"))
    )


def _infer_file_schema(location: Location, folders: list[str]) -> StructType:
    reader = location.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    return reader.parquet(*(str(location / folder) for folder in folders)).schema


def _sql_type(field: StructField) -> str:
    return field.dataType.simpleString()


def _build_column_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(f"{quoted(field.name)} {_sql_type(field)}" for field in fields)


def _sql_literal(value: Location | str) -> str:
    text = value.qualified() if isinstance(value, Location) else value
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
