"""Helpers for building small test tables and comparing job results with their reference SQL."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import tickspark
from tickspark.files import Location
from tickspark.jobs import JOBS
from tickspark.schemas import TABLE_SCHEMAS
from tickspark.settings import DEFAULT_NOW, RAW_TOPIC

NOW = DEFAULT_NOW
SQL_FILES = {
    file.stem: file
    for package in ("plans", "streaming")
    for file in sorted(Path(tickspark.__file__).parent.glob(f"{package}/sql/*.sql"))
}
# Job options matching the values hardcoded in the reference SQL.
SAMPLE_OPTIONS = {
    "latest_prices_for_symbols": {
        "symbols": ("zorq", "Vexl", "QUIB", "narv", "bruq", "zorq", "nosuch")
    },
    "price_history": {"symbol": "zorq"},
}


def run_job(spark: SparkSession, job_name: str, data_dir: Path | str) -> DataFrame:
    return JOBS[job_name](spark, str(data_dir), **SAMPLE_OPTIONS.get(job_name, {}))


def time_ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_tick(
    tick_id: int,
    symbol: str | None = "AAA",
    at: datetime | None = NOW,
    price: float | None = 1.0,
    **more,
) -> dict:
    return {
        "tick_id": tick_id,
        "symbol": symbol,
        "fetch_timestamp": at,
        "batch_timestamp": at or NOW,
        "current_price_usd": price,
        "data_source": "main_detail",
        **more,
    }


def incoming(
    record_id: int, symbol: str | None = "AAA", at: str | None = NOW.isoformat(), **more
) -> dict:
    return {
        **make_tick(record_id, symbol),
        "record_id": record_id,
        "run_id": 1,
        "fetch_timestamp": at,
        **more,
    }


def make_response(
    response_id: int, body: str | None, endpoint: str | None = None, **more
) -> dict:
    return {
        "response_id": response_id,
        "run_id": 1,
        "coin_id": "aaa-coin",
        "endpoint": endpoint,
        "fetch_timestamp": NOW,
        "data_source": "main_detail",
        "http_status": 200,
        "body": body,
        **more,
    }


def make_message(
    offset: int, value: str | None, topic: str = RAW_TOPIC, **more
) -> dict:
    return {
        "topic": topic,
        "partition_id": 0,
        "message_offset": offset,
        "message_key": "AAA",
        "message_value": value,
        "message_timestamp": NOW,
        **more,
    }


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of `table_name`, filling missing columns with null."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def land(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each of the given tables in `data_dir`."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        staging_path = table_dir / "_draft"
        pq.write_table(create_arrow_table(table_name, rows), staging_path)
        staging_path.rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def keyed(df: DataFrame, key_column: str, value_column: str) -> dict:
    records = collect_records(df.select(key_column, value_column))
    mapping = {row[key_column]: row[value_column] for row in records}
    assert len(mapping) == len(records), f"{key_column} is not unique"
    return mapping


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, job_name: str, data_dir: Path | str, ordered: bool = False
) -> None:
    assert_same_table(
        result_df.toArrow(), run_sql(SQL_FILES[job_name].read_text(), data_dir), ordered
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), ordered)


def assert_same_rows(
    actual: list[dict], expected: list[dict], ordered: bool = False
) -> None:
    if not ordered:
        actual = sorted(actual, key=_exact_values)
        expected = sorted(expected, key=_exact_values)
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(list(actual_row.values()), list(expected_row.values())):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject and expect a crash at the first `owner.method` call whose positional arguments satisfy `when`."""
    original = getattr(owner, method)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, maybe_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def crash_before_write_to(dir_name: str) -> AbstractContextManager[None]:
    """Inject and expect a crash just before a write is committed to the output directory `dir_name`."""
    return stopping_at(
        Location, "move_to", lambda _, target: f"/{dir_name}/" in str(target)
    )


def simulate_previous_run() -> AbstractContextManager[object]:
    """Treat anything written inside the block as output of a previous run once the block exits."""
    return mock.patch("tickspark.files._made_in_this_run", set())


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows read by its Parquet scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    jvm_leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = (jvm_leaves.apply(index) for index in range(jvm_leaves.size()))
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in leaves
        if "parquet" in leaf.nodeName()
    )


def get_file_mtimes(directory: Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each file under `directory` that matches `pattern`."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob(pattern)
        if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _exact_values(row: dict) -> list[str]:
    exact = (value for value in row.values() if not isinstance(value, (float, list)))
    return [
        str(value.astimezone(UTC) if isinstance(value, datetime) else value)
        for value in exact
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return got == wanted
