"""Helpers for running this package's Python code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickspark.files import create_application_folder

_ARCHIVE_NAME = "tickspark-tasks.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to the executors, and cap the Arrow batch size unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, and text batches fill whatever limit is set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed, once per application."""
    package_dir = Path(__file__).parents[1]
    is_shipped = any(
        name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    )
    # If the library is running from an archive, it was already distributed with --py-files.
    if is_shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = create_application_folder(spark, "library") / _ARCHIVE_NAME
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.qualified())


def sanitize_text(text: Column | str) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_text_batches(
    function: Callable[[Iterator[str]], Iterable], text: Column | str, return_type: str
) -> Column:
    """Apply `function` to batches of sanitized texts. It must yield one value of `return_type` per text."""
    prepare_tasks(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(function(value.as_py() for value in texts)), arrow_type)

    return F.arrow_udf(process_batch, spark_type)(sanitize_text(text))


def map_texts(
    function: Callable[[str], object], text: Column | str, return_type: str
) -> Column:
    """Apply `function` to each sanitized text."""
    return map_text_batches(lambda texts: map(function, texts), text, return_type)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `function` to the batches of each partition of `rows`."""
    prepare_tasks(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise idle at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by the numeric `key_cols` into one batch per key."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[name].to_numpy() for name in key_cols])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            key = key_values[start].tolist()
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]], rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate small `batches`, each a sequence of equal-length columns, into batches of about `rows` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch[0])
        if buffered_rows >= rows:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield [np.concatenate(column) for column in zip(*buffer)]
