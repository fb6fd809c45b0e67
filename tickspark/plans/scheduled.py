"""Scheduled ingestion: parse responses into ticks, write them to a topic, hot store and lake, and apply retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.files import (
    Location,
    materialize,
    materialize_with_metrics,
    resolve_work_folder,
)
from tickspark.functions.market import run_success_rate
from tickspark.functions.times import HOUR
from tickspark.operators import messages, normalize
from tickspark.operators.keyed import first_per_key, join_dimension, union_by_name
from tickspark.operators.validation import with_validation_result
from tickspark.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    conform_to_schema,
    build_schema,
)
from tickspark.session import run_in_parallel
from tickspark.settings import DEFAULT_NOW, RAW_TOPIC, SCHEDULED_FEED
from tickspark.sources.hot_store import HotStore
from tickspark.sources.lake import HourPartition, Lake
from tickspark.sources.tables import read_table
from tickspark.sources.topics import Topics, open_topics
from tickspark.sources.versioned import VersionedTable

_RUN_SCHEMA = build_schema(
    run_id=LONG,
    run_timestamp=TIMESTAMP,
    status=STRING,
    **dict.fromkeys(
        ("messages_sent", "records_stored", "records_inserted", "records_uploaded"),
        LONG,
    ),
    success_rate=DOUBLE,
    responses=LONG,
)
_START_SUMMARY_SCHEMA = build_schema(
    clock=TIMESTAMP,
    **dict.fromkeys(
        (
            "runs_loaded",
            "ticks_loaded",
            "partitions_dropped",
            "ticks_dropped",
            "lake_ticks",
        ),
        LONG,
    ),
    oldest_hour=TIMESTAMP,
)


class IngestionPipeline:
    """Manages the sinks under one folder and tracks which runs have been written to all of them."""

    def __init__(self, folder: Location, topics: Topics, database: str | None = None):
        self.topics = topics
        self.store = HotStore(folder / "hot_store")
        self.lake = Lake(folder / "lake", database)
        self._finished = VersionedTable(folder / "finished_runs", _RUN_SCHEMA)
        self.store.create()
        self.lake.create()

    def load(
        self, responses: DataFrame, now: datetime, until: datetime | None = None
    ) -> tuple[int, int]:
        """Load pending runs that started at or before `until`, and return the run and tick counts.

        Response bodies from a completed run are parsed again only if new responses have arrived for it.
        """
        available_runs = responses.groupBy("run_id").agg(
            F.min("fetch_timestamp").alias("batch_timestamp"),
            F.count("*").alias("responses"),
        )
        if until:
            available_runs = available_runs.filter(F.col("batch_timestamp") <= until)
        pending_runs = available_runs.join(
            self._finished.read(), ["run_id", "responses"], "left_anti"
        )
        runs, n_runs, min_run_id, max_run_id = materialize_with_metrics(
            pending_runs, F.count("*"), F.min("run_id"), F.max("run_id")
        )
        if not n_runs:
            return 0, 0

        pending_responses = join_dimension(
            responses.filter(F.col("run_id").between(min_run_id, max_run_id)),
            runs,
            ["run_id"],
            "inner",
        )
        parsed = normalize.coin_ticks(
            pending_responses, "run_id", "batch_timestamp"
        ).withColumnRenamed("response_id", "tick_id")
        validated = normalize.truncate_amounts(
            with_validation_result(parsed, self.store.prices.rules)
        )
        ticks, n_ticks = materialize_with_metrics(validated, F.count("*"))
        if n_ticks:
            self._deliver(ticks, now)

        run_counts = materialize(
            _count_per_run(runs, self.store.prices.with_presence(ticks, SCHEDULED_FEED))
        )
        successful_runs = run_counts.filter(F.col("status") == "success")
        metrics = successful_runs.withColumnsRenamed(
            {"run_id": "metric_id", "status": "upload_status"}
        )
        self.store.insert_metrics(metrics, SCHEDULED_FEED, now)
        self._finished.append(run_counts)
        self._finished.compact()
        return n_runs, n_ticks

    def clean_up(
        self, now: datetime, retention_days: int | None
    ) -> dict[HourPartition, int]:
        """Apply one retention cutoff to the hot store and lake, and return dropped tick counts per lake partition.

        `retention_days` defaults to the hot store's configured retention.
        """
        days = (
            self.store.settings().data_retention_days
            if retention_days is None
            else retention_days
        )
        cutoff = now - timedelta(days=days)
        self.store.clean_up(now, days)
        dropped_counts = self.lake.sizes_before(cutoff)
        self.lake.expire(cutoff)
        return dropped_counts

    def runs(self) -> DataFrame:
        """Return the latest metrics for each completed run."""
        return first_per_key(
            self._finished.read(), ["run_id"], [-F.col("responses")]
        ).drop("responses")

    def _deliver(self, ticks: DataFrame, now: datetime) -> None:
        messages_df = messages.build_scheduled_messages(
            ticks.drop("is_valid", "reasons"), "tick_id"
        )
        run_in_parallel(
            ticks.sparkSession,
            lambda: self.topics.publish(RAW_TOPIC, SCHEDULED_FEED, messages_df),
            lambda: self.store.prices.insert_judged(ticks, SCHEDULED_FEED, now),
            lambda: self.lake.append(ticks, SCHEDULED_FEED),
        )


def scheduled_ingest_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention_days: int | None = None,
    database: str | None = None,
    brokers: str | None = None,
    keep_key_order: bool = True,
    run_id: int | None = None,
) -> DataFrame:
    """Ingest each new five-minute run in `coin_responses`, or only `run_id`, and return metrics per run.

    Usable responses are parsed into ticks and written to the raw topic, the hot store and the lake under
    `output`. Run metrics are then stored and retention is applied. A run with no ticks is marked as
    failed and writes nothing to the sinks. An interrupted job can be rerun without storing duplicates.
    For a Kafka backfill, disable `keep_key_order` to spread high-volume symbols across all tasks.
    """
    folder = resolve_work_folder(spark, "ingest", output)
    pipeline = IngestionPipeline(
        folder, open_topics(folder, brokers, keep_key_order), database
    )
    run_filter = F.lit(True) if run_id is None else F.col("run_id") == run_id
    pipeline.load(read_table(spark, data_dir, "coin_responses").filter(run_filter), now)
    pipeline.clean_up(now, retention_days)
    return pipeline.runs().filter(run_filter)


def scheduled_start(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention_days: int | None = None,
    database: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Load new runs started by `now`, apply retention, and return one row of load, retention and lake statistics."""
    folder = resolve_work_folder(spark, "ingest", output)
    pipeline = IngestionPipeline(folder, open_topics(folder, brokers), database)
    loaded_counts = pipeline.load(
        read_table(spark, data_dir, "coin_responses"), now, until=now
    )
    dropped_counts = pipeline.clean_up(now, retention_days)
    oldest_hour = min(
        (partition.end - HOUR for partition in pipeline.lake.partitions()), default=None
    )
    summary = (
        now,
        *loaded_counts,
        len(dropped_counts),
        sum(dropped_counts.values()),
        pipeline.lake.read().count(),
        oldest_hour,
    )
    return conform_to_schema(
        spark.range(1, numPartitions=1)
        .select(*map(F.lit, summary))
        .toDF(*_START_SUMMARY_SCHEMA.names),
        _START_SUMMARY_SCHEMA,
    )


def scheduled_lake_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention_days: int | None = None,
    starts: int = 3,
    days_apart: int = 2,
) -> DataFrame:
    """Backfill missed executions by running `scheduled_start` at intervals of `days_apart` days, ending at `now`."""
    folder = str(resolve_work_folder(spark, "ingest", output))
    execution_times = (
        now - timedelta(days=days_apart * i) for i in reversed(range(starts))
    )
    return union_by_name(
        *(
            scheduled_start(
                spark,
                data_dir,
                output=folder,
                now=execution_time,
                retention_days=retention_days,
            )
            for execution_time in execution_times
        )
    )


def _count_per_run(runs: DataFrame, tick_statuses: DataFrame) -> DataFrame:
    tick_count = F.count("tick_id")
    run_counts = (
        union_by_name(runs, tick_statuses)
        .groupBy("run_id")
        .agg(
            F.min("batch_timestamp").alias("run_timestamp"),
            F.when(tick_count > 0, "success").otherwise("failed").alias("status"),
            tick_count.alias("messages_sent"),
            F.count_if("is_valid").alias("records_stored"),
            F.count_if("is_present").alias("records_inserted"),
            tick_count.alias("records_uploaded"),
            F.max("responses").alias("responses"),
        )
    )
    return run_counts.withColumn("success_rate", run_success_rate())
