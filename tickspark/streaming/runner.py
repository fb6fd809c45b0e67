"""Helpers for running streaming queries that write micro-batches with `foreachBatch`."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickspark.files import Location, read_parquet, write_atomically
from tickspark.schemas import conform_to_schema

# Takes a micro-batch and its ID. After a restart, Spark replays the uncommitted batch with the same ID.
BatchWriter = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.05


class BatchLog:
    """An append-only Parquet sink that writes each micro-batch exactly once to its own folder."""

    def __init__(self, root: Location, schema: StructType):
        self.root = root
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_folder = self.root / f"batch_id={batch_id}"
        if not batch_folder.exists():
            write_atomically(
                conform_to_schema(df, self.schema), batch_folder, self.root
            )

    def read(self) -> DataFrame:
        return read_parquet(
            self.root.spark, [self.root] if self.root.exists() else [], self.schema
        ).drop("batch_id")


def start_stream(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    folder: Location,
    every_seconds: float | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in `folder` if one exists.

    If `every_seconds` is None, the query processes all available data and ends; otherwise it runs until stopped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream has its own session, so set this here to let AQE coalesce small cached batches into fewer tasks and files.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        batch_writer(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    stream_writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return stream_writer.option(
        "checkpointLocation", str(folder / "_checkpoint")
    ).start()


def wait_for(*queries: StreamingQuery) -> None:
    """Block until one of the queries ends or fails, or the caller is interrupted; then stop them all."""
    try:
        while all(query.isActive for query in queries):
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if error := query.exception():
            raise error
