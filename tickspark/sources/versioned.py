"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are committed, so a failure in
between loses data. Here each write goes to a new directory and is committed by a numbered manifest
listing the table's directories. Readers see the previous version until that manifest exists.
Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickspark.files import Location, read_parquet
from tickspark.functions.ordering import Keys
from tickspark.functions.times import to_utc_day, utc_date
from tickspark.operators.bounds import Bounds, compute_bounds
from tickspark.operators.keyed import union_by_name, exclude_existing_keys
from tickspark.schemas import MESSAGE_POSITION_SCHEMA, conform_to_schema
from tickspark.session import cached

_DEFAULT_PARTITION = "all"
_MERGED = "merged"
_OFFSET_BLOCK_BITS = 24


def daily_partition(timestamp_col: str) -> Column:
    return _partition_name(utc_date(timestamp_col))


def weekly_partition(timestamp_col: str) -> Column:
    return _partition_name(F.trunc(utc_date(timestamp_col), "week"))


def month_partition(timestamp_col: str) -> Column:
    return _partition_name(F.trunc(utc_date(timestamp_col), "month"))


@dataclass(frozen=True)
class _Version:
    number: int = 0
    last_batch: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)
    # Version number of the last full table overwrite.
    generation: int = 0
    # Maps each partially expired directory to its timestamp column and the earliest timestamp to retain.
    cutoffs: dict[str, list[str]] = field(default_factory=dict)


class VersionedTable:
    """A table with a declared schema, optionally partitioned by the `partition` expression.

    Files are sorted by the `sorted_by` key columns, so a batch is checked only against the key ranges
    it covers. Writes with a `batch_id` are idempotent: replaying the last batch is a no-op.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        partition: Column | None = None,
        sorted_by: Sequence[str] = (),
        after_commit: Callable[[], None] = lambda: None,
    ):
        self.root = root
        self.schema = schema
        self._partition = partition
        self._sorted_by = sorted_by
        self._after_commit = after_commit
        self._known = _Version()

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._head().number

    def generation(self) -> int:
        """Return the version number of the last full table overwrite."""
        return self._head().generation

    def exists(self) -> bool:
        return self.version() > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit({}, set())

    def partitions(self) -> list[str]:
        return sorted(self._head().folders)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._head().last_batch

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this batch is already committed. Only the last batch may be replayed."""
        if batch_id is None:
            return False
        last_batch_id = self.last_batch()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.root} is past batch {batch_id}; it belongs to another checkpoint"
            )
        return batch_id == last_batch_id

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self._read(self._folders(partitions))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self.replace(df, [], batch_id)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        if self.has_batch(batch_id):
            return
        removed_paths = set(self._folders(partitions))
        base_version = self._known
        self._commit(
            self._write(df),
            removed_paths,
            last_batch=base_version.last_batch if batch_id is None else batch_id,
            generation=(
                base_version.number + 1
                if partitions is None
                else base_version.generation
            ),
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert `df` by applying `combine` to the existing and new rows, rewriting only affected partitions."""
        if self.has_batch(batch_id):
            return
        df = conform_to_schema(df, self.schema)
        if self._partition is None or not self.partitions():
            self.replace(combine(self.read().unionByName(df)), None, batch_id)
            return
        with cached(df):
            affected_partitions = self.partition_sizes(df)
            self.replace(
                combine(self.read(affected_partitions).unionByName(df)),
                affected_partitions,
                batch_id,
            )

    def insert_new(self, df: DataFrame, key_columns: Keys) -> None:
        """Insert rows whose key is not already in the table. `df` must be unique on `key_columns`."""
        if not self.partitions():
            self.append(df)
            return
        with cached(df):
            self.append(self.not_stored(df, key_columns))

    def not_stored(self, df: DataFrame, key_columns: Keys) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Equal keys must map to the same partition.

        Reads only the key columns, and only from the partitions and key ranges covered by `df`.
        """
        if not self.partitions():
            return df
        partition_counts, range_filter = self._bounds(df)
        return exclude_existing_keys(
            df,
            self.read(partition_counts).filter(range_filter),
            key_columns,
            sum(partition_counts.values()),
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions and key ranges covered by `df`."""
        partition_counts, range_filter = self._bounds(df)
        return self.read(partition_counts).filter(range_filter)

    def expire(self, timestamp_col: str, cutoff: datetime) -> int:
        """Delete rows older than `cutoff` from a table partitioned by `timestamp_col` and return their count.

        Later partitions are pruned, and only the partition containing the cutoff has rows to rewrite.
        """
        candidate_partitions = self._due(cutoff)
        candidates_df = self.read(candidate_partitions)
        expired_count = (
            candidates_df.filter(F.col(timestamp_col) < cutoff).count()
            if candidate_partitions
            else 0
        )
        if expired_count:
            self.replace(
                candidates_df.filter(F.col(timestamp_col) >= cutoff),
                candidate_partitions,
            )
        return expired_count

    def expire_lazily(self, timestamp_col: str, cutoff: datetime) -> int:
        """Expire rows like `expire`, but without rewriting data files. Intended for frequent runs.

        The partition containing the cutoff is filtered on read until a later cutoff expires it entirely.
        """
        candidate_partitions = self._due(cutoff)
        is_expired = F.col(timestamp_col) < cutoff
        counts = (
            self.read(candidate_partitions)
            .groupBy(self._partition)
            .agg(F.count_if(is_expired), F.count_if(~is_expired))
            .collect()
        )
        expired_count = sum(count for _, count, _ in counts)
        if expired_count:
            retained_paths = self._folders(
                name for name, _, retained_count in counts if retained_count
            )
            new_cutoff = [timestamp_col, cutoff.astimezone(UTC).isoformat()]
            previous_cutoffs = self._known.cutoffs
            cutoffs = previous_cutoffs | {
                path: max(new_cutoff, previous_cutoffs.get(path, new_cutoff))
                for path in retained_paths
            }
            self._commit(
                {},
                set(self._folders(candidate_partitions)).difference(retained_paths),
                cutoffs=cutoffs,
            )
        return expired_count

    def compact(
        self,
        max_writes: int = 32,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact partitions with over `max_writes` appends using `combine`, skipping already compacted data."""
        uncompacted_paths = (
            [path for path in paths if not path.startswith(_MERGED)]
            for paths in self._head().folders.values()
        )
        paths_to_compact = [
            path
            for paths in uncompacted_paths
            if len(paths) > max_writes
            for path in paths
        ]
        if paths_to_compact:
            self._commit(
                self._write(combine(self._read(paths_to_compact)), _MERGED),
                set(paths_to_compact),
            )

    def vacuum(self) -> list[str]:
        """Delete unreferenced directories written by this run, and return those left by previous runs."""
        active_paths = _paths(self._head())
        listed_paths = self.root.names()
        if self._partition is not None:
            listed_paths = [
                f"{write_dir}/{partition_dir}"
                for write_dir in listed_paths
                for partition_dir in (self.root / write_dir).names()
            ]
        unreferenced_dirs = (
            self.root / path for path in listed_paths if path not in active_paths
        )
        return [
            str(directory)
            for directory in unreferenced_dirs
            if not directory.remove_if_own()
        ]

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of `df` per table partition. Collects one count per time period or offset block."""
        return self._bounds(df).sizes

    def _bounds(self, df: DataFrame) -> Bounds:
        return compute_bounds(
            df,
            F.lit(_DEFAULT_PARTITION) if self._partition is None else self._partition,
            self._sorted_by,
        )

    def _folders(self, partitions: Iterable[str] | None) -> list[str]:
        paths_by_partition = self._head().folders
        return [
            path
            for name in (paths_by_partition if partitions is None else partitions)
            for path in paths_by_partition.get(name, [])
        ]

    def _due(self, cutoff: datetime) -> list[str]:
        return [
            name for name in self.partitions() if name <= to_utc_day(cutoff).isoformat()
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        dirs_by_cutoff: dict[tuple[str, ...], list[Location]] = {(): []}
        for path in paths:
            dirs_by_cutoff.setdefault(
                tuple(self._known.cutoffs.get(path, ())), []
            ).append(self.root / path)
        unfiltered_df = read_parquet(
            self.root.spark, dirs_by_cutoff.pop(()), self.schema
        )
        filtered_dfs = (
            read_parquet(self.root.spark, directories, self.schema).filter(
                F.col(timestamp_col) >= datetime.fromisoformat(cutoff)
            )
            for (timestamp_col, cutoff), directories in dirs_by_cutoff.items()
        )
        return union_by_name(unfiltered_df, *filtered_dfs)

    def _write(self, df: DataFrame, dir_prefix: str = "write") -> dict[str, str]:
        """Write `df` to a new directory and return the relative path of each partition."""
        output_dir = self.root.new_folder(dir_prefix)
        dir_name = str(output_dir).rpartition("/")[2]
        df = conform_to_schema(df, self.schema)
        if self._partition is None:
            df.write.parquet(str(output_dir))
            return {_DEFAULT_PARTITION: dir_name}
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = df.withColumn("part", self._partition).hint("rebalance", "part")
        rebalanced_df.sortWithinPartitions("part", *self._sorted_by).write.partitionBy(
            "part"
        ).parquet(str(output_dir))
        return {
            partition_dir.removeprefix("part="): f"{dir_name}/{partition_dir}"
            for partition_dir in output_dir.names()
        }

    def _version_file(self, version_number: int) -> Location:
        return self.root / "_versions" / f"{version_number:012d}.json"

    def _load(self, version_number: int) -> _Version:
        return _Version(
            **json.loads(self._version_file(version_number).read_text())["version"]
        )

    def _head(self) -> _Version:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        version_number, step = self._known.number, 1
        while step:
            if self._version_file(version_number + step).exists():
                version_number = version_number + step
                step = 2 * step
            else:
                step //= 2
        if version_number != self._known.number:
            self._known = self._load(version_number)
        return self._known

    def _commit(
        self, added_paths: dict[str, str], removed_paths: set[str], **changes: object
    ) -> None:
        """Commit the version following the last known one. Fails if another writer has already committed it."""
        base_version = self._known
        paths_by_partition: dict[str, list[str]] = {}
        retained_entries = [
            (name, path)
            for name, paths in base_version.folders.items()
            for path in paths
            if path not in removed_paths
        ]
        for name, path in (*retained_entries, *added_paths.items()):
            paths_by_partition.setdefault(name, []).append(path)
        pending_version = replace(base_version, **changes)
        cutoffs = {
            path: cutoff
            for path, cutoff in pending_version.cutoffs.items()
            if path not in removed_paths
        }
        new_version = replace(
            pending_version,
            number=base_version.number + 1,
            folders=paths_by_partition,
            cutoffs=cutoffs,
        )
        manifest = {
            "schema": self.schema.simpleString(),
            "version": asdict(new_version),
        }
        self._version_file(new_version.number).write_text(json.dumps(manifest))
        self._known = new_version
        self._after_commit()
        # Retain replaced directories for one more version so that in-flight reads can finish.
        if base_version.number > 1:
            self._remove_replaced(self._load(base_version.number - 1), base_version)

    def _remove_replaced(self, old_version: _Version, new_version: _Version) -> None:
        active_write_dirs = {path.partition("/")[0] for path in _paths(new_version)}
        for path in _paths(old_version) - _paths(new_version):
            write_dir = path.partition("/")[0]
            (
                self.root / (path if write_dir in active_write_dirs else write_dir)
            ).remove_if_own()


def create_message_table(root: Location, schema: StructType) -> VersionedTable:
    """Return a versioned table keyed by topic, partition and offset.

    Offsets diverge across topic partitions, so each partition gets its own files with narrow offset ranges.
    """
    offset_block = F.concat_ws(
        "-",
        F.crc32("topic"),
        "partition_id",
        F.shiftright("message_offset", _OFFSET_BLOCK_BITS),
    )
    return VersionedTable(root, schema, offset_block, MESSAGE_POSITION_SCHEMA.names)


def _partition_name(period_start: Column) -> Column:
    """Build a partition name that sorts chronologically. Null dates sort last, so they never expire."""
    return F.coalesce(period_start.cast("string"), F.lit("undated"))


def _paths(version: _Version) -> set[str]:
    return {path for paths in version.folders.values() for path in paths}
