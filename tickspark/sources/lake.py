"""Data lake of all collected ticks, stored as hourly Parquet partitions in an external table.

Data is partitioned by processing time, so late-arriving ticks never modify a closed partition. No
validation is applied here; the lake stores ticks as they were received.
"""

from __future__ import annotations

import hashlib
import json
import random
import uuid
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.files import EmptyBatchError, Location, publish, read_parquet
from tickspark.functions.market import (
    MARKET_CAP_COL,
    PRICE_CHANGE_COL,
    FIVE_CAP_TIERS,
    PRICE_COL,
    VOLUME_COL,
)
from tickspark.functions.times import HOUR, calendar_parts, utc_date
from tickspark.operators.keyed import join_dimension, exclude_existing_keys
from tickspark.operators.ticks import TICK_KEY, parse_timestamps
from tickspark.schemas import (
    DOUBLE,
    TIMESTAMP,
    INT,
    PRICE_TICKS_SCHEMA,
    STRING,
    conform_to_schema,
    select_fields,
    build_schema,
)
from tickspark.sources.catalog import (
    create_database,
    create_table,
    quoted,
    register_partitions,
)

HOUR_COLUMNS = ("year", "month", "day", "hour")
DAY_COLUMNS = HOUR_COLUMNS[:3]

LAKE_TICK_SCHEMA = build_schema(
    PRICE_TICKS_SCHEMA,
    ath_change_percentage=DOUBLE,
    atl_change_percentage=DOUBLE,
    distance_from_ath_percent=DOUBLE,
    producer_timestamp=TIMESTAMP,
    producer_version=STRING,
    fetch_method=STRING,
    feed=STRING,
    stage=STRING,
    data_type=STRING,
    partition_date=STRING,
    partition_hour=STRING,
    **dict.fromkeys(HOUR_COLUMNS, INT),
)

_IDENTITY_COLUMNS = ("feed", "tick_id")
_SMALL_HOUR_ROWS = 20_000
# Each expiry run writes a record named after the timestamp up to which data has expired.
_EXPIRY_RECORDS = "_expired"
_EXPIRY_NAME = "%Y-%m-%dT%H.json"
# Stored in each compacted daily partition; holds the digest of its hourly source files.
_SOURCE_DIGEST_FILE = "_made_from"

_LATEST_TODAY_SQL = f"""
    SELECT symbol, tick.* FROM (
        SELECT symbol,
            max_by(struct(name, {PRICE_COL}, {PRICE_CHANGE_COL}, {MARKET_CAP_COL}, {VOLUME_COL}), struct(fetch_timestamp, -tick_id)) AS tick
        FROM {{table}} WHERE make_date(year, month, day) = {{today}} GROUP BY symbol
    )"""

_VIEWS = {
    "daily_price_summary": f"""
        SELECT symbol, year, month, day, avg({PRICE_COL}) AS avg_price, min({PRICE_COL}) AS min_price,
            max({PRICE_COL}) AS max_price, avg({VOLUME_COL}) AS avg_volume, count(*) AS data_points
        FROM {{table}} GROUP BY ALL""",
    "top_movers_24h": f"""
        {_LATEST_TODAY_SQL} WHERE tick.{PRICE_CHANGE_COL} IS NOT NULL ORDER BY abs({PRICE_CHANGE_COL}) DESC, symbol NULLS LAST""",
    "market_cap_distribution": f"""
        SELECT {FIVE_CAP_TIERS.sql(MARKET_CAP_COL)} AS market_cap_category, count(*) AS coin_count,
            sum({MARKET_CAP_COL}) AS total_market_cap, avg({MARKET_CAP_COL}) AS avg_market_cap
        FROM ({_LATEST_TODAY_SQL}) WHERE {MARKET_CAP_COL} IS NOT NULL GROUP BY ALL ORDER BY total_market_cap DESC""",
}


class HourPartition(NamedTuple):
    """An hourly partition of the lake."""

    year: int
    month: int
    day: int
    hour: int

    @classmethod
    def from_path(cls, path: str) -> HourPartition:
        return cls(*(int(segment.partition("=")[2]) for segment in path.split("/")))

    @property
    def path(self) -> str:
        return "/".join(f"{name}={value}" for name, value in self._asdict().items())

    @property
    def clause(self) -> str:
        return f"PARTITION ({self.path.replace('/', ', ')})"

    @property
    def end(self) -> datetime:
        return datetime(*self, tzinfo=UTC) + HOUR


class Upload(NamedTuple):
    """Result of an append. `record_count` is the batch size, including rows written by a previous attempt."""

    status: str
    record_count: int
    partitions: list[str]


class Lake:
    """The `<database>.ticks` table and its files at `location`. Defaults to one database per location."""

    def __init__(self, location: Location, database: str | None = None):
        self.spark = location.spark
        self.location = location
        self.database = (
            database
            or f"tick_lake_{uuid.uuid5(uuid.NAMESPACE_URL, location.qualified()).hex}"
        )
        self.table = f"{quoted(self.database)}.ticks"

    def create(self) -> None:
        """Create the database and the external table if they do not exist."""
        create_database(self.location, self.database)
        create_table(self.location, self.table, LAKE_TICK_SCHEMA, HOUR_COLUMNS)
        self._unregister_expired()

    def register_all_partitions(self) -> None:
        """Register all unexpired partitions in the catalog, including those added by other writers."""
        register_partitions(self.location, self.table)
        self._unregister_expired()

    def create_views(self, today: date | None = None) -> None:
        """Create or replace the three views. If `today` is omitted, they use the UTC date at query time."""
        date_sql = (
            f"DATE '{today}'"
            if today
            else "to_date(convert_timezone('UTC', localtimestamp()))"
        )
        for name, template in _VIEWS.items():
            query = template.format(table=self.table, today=date_sql)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(self.database)}.{name} AS {query}"
            )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def read_files(self) -> DataFrame:
        """Read unexpired ticks directly from storage, bypassing the catalog."""
        ticks_df = self.spark.read.schema(LAKE_TICK_SCHEMA).parquet(str(self.location))
        if expiry_cutoff := self.expired_until():
            partition_start = F.make_timestamp(
                *HOUR_COLUMNS, F.lit(0), F.lit(0), F.lit("UTC")
            )
            return ticks_df.filter(partition_start >= expiry_cutoff)
        return ticks_df

    def expired_until(self) -> datetime | None:
        """Return the end time of the latest expired partition, or None if none has expired."""
        expiry_files = (self.location / _EXPIRY_RECORDS).names()
        return (
            datetime.strptime(expiry_files[-1], _EXPIRY_NAME).replace(tzinfo=UTC)
            if expiry_files
            else None
        )

    def partitions(self) -> list[HourPartition]:
        return sorted(
            HourPartition.from_path(path)
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        )

    def append(self, ticks_df: DataFrame, feed: str) -> Upload:
        """Append a batch of ticks and register its partitions.

        Skips ticks that were already written for `feed` or that belong to expired partitions.
        """
        batch_df = _to_lake_rows(ticks_df, feed)
        row_counts = _count_rows_by_hour(batch_df)
        if not row_counts:
            raise EmptyBatchError(f"no ticks to append to {self.location}")
        record_count = sum(row_counts.values())
        if expiry_cutoff := self.expired_until():
            batch_df = batch_df.filter(F.col("batch_timestamp") >= expiry_cutoff)
            row_counts = {
                hour: count
                for hour, count in row_counts.items()
                if hour.end > expiry_cutoff
            }
            if not row_counts:
                return Upload("success", record_count, [])

        # Check storage, not the catalog: a previous attempt may have written files without registering them.
        new_paths = self.location.claim_missing(hour.path for hour in row_counts)
        if existing_dirs := self._folders(
            hour for hour in row_counts if hour.path not in new_paths
        ):
            existing_keys_df = read_parquet(
                self.spark,
                existing_dirs,
                select_fields(LAKE_TICK_SCHEMA, *_IDENTITY_COLUMNS),
            )
            batch_df = exclude_existing_keys(
                batch_df, existing_keys_df, _IDENTITY_COLUMNS, record_count
            )
        writer = (
            _repartition_by_hour(batch_df, list(row_counts.values()))
            .write.mode("append")
            .partitionBy(*HOUR_COLUMNS)
        )
        # A random attempt ID prevents this job from committing files left behind by a killed job.
        writer.option(
            "mapreduce.job.application.attempt.id", random.randrange(2**31)
        ).parquet(str(self.location))

        self.spark.sql(
            f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(hour.clause for hour in row_counts)}"
        )
        self.spark.catalog.refreshTable(self.table)
        return Upload(
            "success", record_count, [hour.path for hour in sorted(row_counts)]
        )

    def sizes_before(self, cutoff: datetime) -> dict[HourPartition, int]:
        """Return the row count of each partition that `expire` would drop."""
        expiring_dirs = self._folders(self._ending_by(cutoff))
        reader = self.spark.read.schema(LAKE_TICK_SCHEMA).option(
            "basePath", str(self.location)
        )
        return (
            _count_rows_by_hour(reader.parquet(*map(str, expiring_dirs)))
            if expiring_dirs
            else {}
        )

    def expire(self, cutoff: datetime) -> dict[HourPartition, bool]:
        """Permanently drop partitions ending at or before `cutoff`; return whether each directory was deleted.

        Only directories created by this run are deleted. The rest are left for a storage lifecycle
        rule or their owner to remove. An expiry record under `_expired` lists both groups and
        excludes them from all later partition registration and reads.
        """
        expired_hours = self._ending_by(cutoff)
        if not expired_hours:
            return {}
        expired_dirs = self._folders(expired_hours)
        expiry_file = (
            self.location
            / _EXPIRY_RECORDS
            / expired_hours[-1].end.strftime(_EXPIRY_NAME)
        )
        if not expiry_file.exists():
            paths_by_status = {"deleted": [], "left_on_storage": []}
            for directory in expired_dirs:
                paths_by_status[
                    "deleted" if directory.is_own() else "left_on_storage"
                ].append(str(directory))
            expiry_file.write_text(json.dumps(paths_by_status, indent=2))
        self._unregister(expired_hours)
        return {
            hour: directory.remove_if_own()
            for hour, directory in zip(expired_hours, expired_dirs)
        }

    def _ending_by(self, cutoff: datetime) -> list[HourPartition]:
        return [hour for hour in self.partitions() if hour.end <= cutoff]

    def _unregister_expired(self) -> None:
        if expiry_cutoff := self.expired_until():
            self._unregister(self._ending_by(expiry_cutoff))

    def _unregister(self, hours: list[HourPartition]) -> None:
        if hours:
            self.spark.sql(
                f"ALTER TABLE {self.table} DROP IF EXISTS {', '.join(hour.clause for hour in hours)}"
            )

    def _folders(self, hours: Iterable[HourPartition]) -> list[Location]:
        return [self.location / hour.path for hour in hours]


def compact_by_day(lake: Lake, target: Location) -> DataFrame:
    """Compact the lake into deduplicated daily partitions at `target` and return all rows in `target`.

    Only days whose hourly files have changed since their last compaction are read. The hourly files
    are not modified, and each daily partition is published only after it is fully written.
    """
    hourly_df = lake.read_files()
    digests = _compute_day_digests(hourly_df.inputFiles(), lake.expired_until())
    changed_days = [
        day
        for day, digest in digests.items()
        if not _file_content_equals(target / day / _SOURCE_DIGEST_FILE, digest)
    ]
    staging_dir = (target / "_staging").new_folder("days")
    day_path = F.format_string(
        "/".join(f"{name}=%d" for name in DAY_COLUMNS), *DAY_COLUMNS
    )
    deduplicated_df = _deduplicate_ticks(hourly_df.filter(day_path.isin(changed_days)))
    deduplicated_df.hint("rebalance", *DAY_COLUMNS).write.partitionBy(
        *DAY_COLUMNS
    ).parquet(str(staging_dir))
    written_days = [day for day in changed_days if (staging_dir / day).exists()]
    for day in written_days:
        (staging_dir / day / _SOURCE_DIGEST_FILE).write_text(digests[day])
    publish(staging_dir, target, dict(zip(written_days, written_days)))
    return target.spark.read.schema(hourly_df.schema).parquet(str(target))


def _compute_day_digests(
    file_paths: Iterable[str], expiry_cutoff: datetime | None
) -> dict[str, str]:
    """Hash the unexpired file names per day path. Names suffice because files are immutable and uniquely named."""
    digests = defaultdict(hashlib.sha256)
    for file_path in sorted(file_paths):
        *partition_dirs, file_name = file_path.split("/")[-len(HOUR_COLUMNS) - 1 :]
        hour = HourPartition.from_path("/".join(partition_dirs))
        if not expiry_cutoff or hour.end > expiry_cutoff:
            digests["/".join(partition_dirs[:-1])].update(
                f"{hour.path}/{file_name}".encode()
            )
    return {day: digest.hexdigest() for day, digest in digests.items()}


def _file_content_equals(file: Location, text: str) -> bool:
    return file.exists() and file.read_text() == text


def _deduplicate_ticks(ticks_df: DataFrame) -> DataFrame:
    """Keep the first tick per day and key. Duplicates are rare, so find them by key to avoid shuffling full rows."""
    key_columns = [*DAY_COLUMNS, *TICK_KEY]
    arrival_order = F.struct("tick_id", "feed")
    key_stats_df = (
        ticks_df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.min(arrival_order).alias("first"), F.count("*").alias("copies"))
    )
    joined_df = join_dimension(ticks_df, key_stats_df.filter("copies > 1"), key_columns)
    return joined_df.filter(
        F.col("first").isNull() | (F.col("first") == arrival_order)
    ).select(ticks_df.columns)


def _count_rows_by_hour(df: DataFrame) -> dict[HourPartition, int]:
    return {
        HourPartition(*hour): count
        for *hour, count in df.groupBy(*HOUR_COLUMNS).count().collect()
    }


def _repartition_by_hour(df: DataFrame, row_counts: list[int]) -> DataFrame:
    """Repartition by hour to limit the number of output files, splitting large hours across tasks."""
    if max(row_counts) > _SMALL_HOUR_ROWS:
        return df.hint("rebalance", *HOUR_COLUMNS)
    # Rebalancing coalesces by byte size, so a single task would write hundreds of small files sequentially.
    return df.repartition(
        min(len(row_counts), df.sparkSession.sparkContext.defaultParallelism),
        *HOUR_COLUMNS,
    )


def _to_lake_rows(ticks_df: DataFrame, feed: str) -> DataFrame:
    partition_columns = calendar_parts("batch_timestamp")
    metadata_columns = {
        "feed": F.lit(feed),
        "stage": F.lit("lake"),
        "data_type": F.lit("batch"),
        "partition_date": utc_date("batch_timestamp").cast("string"),
        "partition_hour": F.lpad(partition_columns["hour"].cast("string"), 2, "0"),
    }
    return conform_to_schema(
        parse_timestamps(ticks_df).withColumns(
            {**metadata_columns, **partition_columns}
        ),
        LAKE_TICK_SCHEMA,
    )
