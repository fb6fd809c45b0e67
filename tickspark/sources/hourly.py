"""Incrementally updated hourly statistics table, with update cost proportional to the batch size."""

from pyspark.sql import DataFrame

from tickspark.files import Location
from tickspark.operators.rollup import (
    HOUR_KEY,
    HOURLY_SCHEMA,
    compute_hourly_statistics,
    merge_hours,
)
from tickspark.sources.versioned import VersionedTable, daily_partition


class HourlyTable:
    """Per-batch partial aggregates, merged on read and compacted once a daily partition accumulates many."""

    def __init__(self, root: Location):
        self.parts = VersionedTable(
            root, HOURLY_SCHEMA, daily_partition("hour_start"), ["hour_start"]
        )

    def rebuild(self, ticks: DataFrame) -> None:
        self.parts.replace(compute_hourly_statistics(ticks))

    def add(self, statistics: DataFrame, batch_id: int) -> None:
        """Upsert the output of `compute_hourly_statistics` for new ticks, once per `batch_id`."""
        self.parts.append(statistics, batch_id)
        self.parts.compact(combine=merge_hours)

    def read(self) -> DataFrame:
        """Return the merged statistics, with one row per symbol and hour."""
        return merge_hours(self.parts.read())

    def read_hours(self, hour_keys: DataFrame) -> DataFrame:
        """Return the merged statistics for the (symbol, hour) pairs in `hour_keys`."""
        return merge_hours(
            self.parts.read_around(hour_keys).join(
                hour_keys, list(HOUR_KEY), "left_semi"
            )
        )
