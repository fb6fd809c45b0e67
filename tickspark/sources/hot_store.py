"""The hot store: recent, validated ticks, market overviews and run metrics.

The store is insert-only. Rows are keyed by their source `feed` and their ID within that feed,
so loads are idempotent.
"""

import json
from dataclasses import asdict
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickspark import schemas
from tickspark.files import Location
from tickspark.functions.market import run_success_rate
from tickspark.operators import market_reports
from tickspark.operators.ticks import deduplicate, build_dedup_key
from tickspark.operators.validation import (
    METRICS_RULES,
    OVERVIEW_RULES,
    TICK_RULES,
    Rules,
    with_validation_result,
)
from tickspark.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from tickspark.session import run_in_parallel
from tickspark.settings import DEFAULT_SETTINGS, METRICS_RETENTION_DAYS, JobSettings
from tickspark.sources.versioned import VersionedTable, daily_partition, month_partition

LATEST_PRICES_VIEW = "latest_prices"
TOP_MOVERS_VIEW = "top_movers_24h"
# Session config key that identifies the source table of both views.
_VIEW_SOURCE_PROPERTY = "tickspark.viewedTable"

_STORED_TICK_SCHEMA = build_schema(
    schemas.PRICE_TICKS_SCHEMA,
    distance_from_ath_percent=DOUBLE,
    processed_timestamp=TIMESTAMP,
    data_type=STRING,
    stage=STRING,
    load_number=LONG,
)
_STORED_METRICS_SCHEMA = build_schema(schemas.RUN_METRICS_SCHEMA, success_rate=DOUBLE)


class ValidatedTable:
    """A table that stores rows passing its validation `rules` and quarantines the rest."""

    def __init__(
        self,
        root: Location,
        name: str,
        schema: StructType,
        rules: Rules,
        time_col: str,
        partition: Column,
    ):
        self.rules = rules
        self.time = time_col
        self.row_id = schema.names[0]
        self.identity = ["feed", self.row_id]
        stored_schema = build_schema(
            schema, feed=STRING, inserted_at=TIMESTAMP, document_version=INT
        )
        self.rows = VersionedTable(
            root / name, stored_schema, partition, [time_col], self._after_commit
        )
        self.quarantine = VersionedTable(
            root / f"{name}_quarantine",
            build_schema(stored_schema, reasons=ArrayType(STRING)),
            month_partition(time_col),
            [time_col],
        )

    def insert(self, df: DataFrame, feed: str, now: datetime | Column) -> None:
        """Insert valid rows and quarantine invalid ones, skipping rows that already exist."""
        self.insert_judged(with_validation_result(df, self.rules), feed, now)

    def insert_judged(self, df: DataFrame, feed: str, now: datetime | Column) -> None:
        """Like `insert`, for rows that already have the `is_valid` and `reasons` validation columns."""
        with_metadata = df.withColumns(
            {
                "feed": F.lit(feed),
                "inserted_at": F.lit(now),
                "document_version": F.lit(1),
            }
        )
        run_in_parallel(
            df.sparkSession,
            lambda: self._insert_valid(
                with_metadata.filter("is_valid").drop("is_valid", "reasons")
            ),
            lambda: self.quarantine.insert_new(
                with_metadata.filter("NOT is_valid"), self.identity
            ),
        )

    def with_presence(self, df: DataFrame, feed: str) -> DataFrame:
        """Add an `is_present` flag for rows stored with the same `feed` and ID; stored duplicates do not count."""
        stored = self.rows.read_around(df).filter(F.col("feed") == feed)
        joined = df.join(
            stored.select(self.row_id, F.lit(True).alias("is_present")),
            self.row_id,
            "left",
        )
        return joined.fillna({"is_present": False})

    def clean_up(self, cutoff: datetime) -> int:
        """Expire rows older than `cutoff` and compact small files; return the number of rows expired."""
        expired_count = self.rows.expire_lazily(self.time, cutoff)
        self.compact()
        return expired_count

    def compact(self) -> None:
        self.rows.compact()
        self.quarantine.compact()

    def _insert_valid(self, df: DataFrame) -> None:
        self.rows.insert_new(df, self.identity)

    def _after_commit(self) -> None:
        """Hook called after every change to the stored rows."""


class TickTable(ValidatedTable):
    """Ticks deduplicated by symbol, fetch time and source. The first write wins, however late a duplicate arrives."""

    def __init__(self, root: Location, rules: Rules = TICK_RULES):
        super().__init__(
            root,
            "price_ticks",
            _STORED_TICK_SCHEMA,
            rules,
            "fetch_timestamp",
            daily_partition("fetch_timestamp"),
        )

    def create_views(self) -> None:
        """Register both temp views. They are refreshed after each load or cleanup of this table in the session."""
        self.rows.root.spark.conf.set(_VIEW_SOURCE_PROPERTY, self.rows.root.qualified())
        ticks = self.rows.read()
        market_reports.latest_prices(ticks).createOrReplaceTempView(LATEST_PRICES_VIEW)
        # Both views share the same aggregation, so a query that uses both scans and shuffles the ticks only once.
        market_reports.top_movers(
            market_reports.get_latest_quotes(ticks)
        ).createOrReplaceTempView(TOP_MOVERS_VIEW)

    def _after_commit(self) -> None:
        if (
            self.rows.root.spark.conf.get(_VIEW_SOURCE_PROPERTY, None)
            == self.rows.root.qualified()
        ):
            self.create_views()

    def _insert_valid(self, df: DataFrame) -> None:
        metadata_columns = {
            "processed_timestamp": F.col("inserted_at"),
            "data_type": F.lit("realtime"),
            "stage": F.lit("hot_store"),
            "load_number": F.lit(self.rows.version()),
        }
        self.rows.insert_new(
            deduplicate(df).withColumns(metadata_columns),
            build_dedup_key(*self.identity),
        )


class HotStore:
    """The tick, overview and metrics tables under one root, which reports can use as their data directory."""

    def __init__(self, root: Location):
        self.root = root
        self.prices = TickTable(root)
        fetch_time_col = "fetch_timestamp"
        self.overviews = ValidatedTable(
            root,
            "market_overviews",
            schemas.MARKET_OVERVIEWS_SCHEMA,
            OVERVIEW_RULES,
            fetch_time_col,
            month_partition(fetch_time_col),
        )
        self.metrics = ValidatedTable(
            root,
            "run_metrics",
            _STORED_METRICS_SCHEMA,
            METRICS_RULES,
            "run_timestamp",
            month_partition("run_timestamp"),
        )
        self._settings_file = root / "settings.json"

    def create(self, settings: JobSettings = DEFAULT_SETTINGS) -> None:
        """Create the tables and save `settings`, leaving existing tables and settings unchanged."""
        for table in (self.prices, self.overviews, self.metrics):
            table.rows.create()
        if not self._settings_file.exists():
            self._settings_file.write_text(json.dumps(asdict(settings), indent=2))

    def settings(self) -> JobSettings:
        return JobSettings(**json.loads(self._settings_file.read_text()))

    def insert_metrics(self, metrics: DataFrame, feed: str, now: datetime) -> None:
        self.metrics.insert(
            metrics.withColumn("success_rate", run_success_rate()), feed, now
        )

    def clean_up(self, now: datetime, retention_days: int) -> int:
        """Retain ticks and overviews for `retention_days` and metrics for 90 days; return the expired row count."""
        policies = (
            (self.prices, retention_days),
            (self.overviews, retention_days),
            (self.metrics, METRICS_RETENTION_DAYS),
        )
        steps = (
            partial(table.clean_up, now - timedelta(days=days))
            for table, days in policies
        )
        return sum(run_in_parallel(self.root.spark, *steps))
