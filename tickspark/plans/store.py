"""Jobs that set up, load, roll up and clean the hot store."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.files import Location, materialize, resolve_work_folder
from tickspark.functions.market import PRICE_CHANGE_COL, PRICE_COL, VOLUME_COL
from tickspark.operators import inventory, normalize, run_health
from tickspark.operators.bounds import compute_bounds
from tickspark.operators.keyed import union_by_name, exclude_existing_keys
from tickspark.operators.rollup import (
    HOUR_KEY,
    STATISTIC_COLUMNS,
    compute_hourly_statistics,
)
from tickspark.operators.ticks import (
    TICK_KEY,
    deduplicate,
    normalize_incoming,
    filter_series_ticks,
    build_dedup_key,
)
from tickspark.operators.validation import passes_rules
from tickspark.schemas import (
    BUCKET_OBJECTS_SCHEMA,
    DOUBLE,
    TIMESTAMP,
    LONG,
    TABLE_SCHEMAS,
    STRING,
    build_schema,
)
from tickspark.session import run_in_parallel
from tickspark.settings import (
    DEFAULT_NOW,
    DEFAULT_SETTINGS,
    HISTORY_FEED,
    INCOMING_FEED,
    METRICS_RETENTION_DAYS,
)
from tickspark.sources.hot_store import (
    LATEST_PRICES_VIEW,
    TOP_MOVERS_VIEW,
    HotStore,
    ValidatedTable,
)
from tickspark.sources.hourly import HourlyTable
from tickspark.sources.tables import read_table
from tickspark.sources.versioned import VersionedTable, daily_partition, month_partition

STORE_TABLES = ("price_ticks", "market_overviews", "run_metrics")

_MERGED_TICK_SCHEMA = build_schema(
    tick_id=LONG,
    symbol=STRING,
    fetch_timestamp=TIMESTAMP,
    data_source=STRING,
    current_price_usd=DOUBLE,
    total_volume_usd=LONG,
    merge_id=LONG,
)


def hot_store_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Create the hot store with its settings and views, load historical data, and return row counts.

    For each table, the stored, rejected and duplicate counts sum to the input row count. The job
    is idempotent for a given `output`.
    """
    ticks, overviews, metrics = (
        read_table(spark, data_dir, name) for name in STORE_TABLES
    )
    store = _open_store(spark, output)
    run_in_parallel(
        spark,
        lambda: store.prices.insert(ticks, HISTORY_FEED, now),
        lambda: store.overviews.insert(overviews, HISTORY_FEED, now),
        lambda: store.insert_metrics(metrics, HISTORY_FEED, now),
    )
    store.prices.create_views()
    view_counts = (
        spark.table(view).agg(
            F.lit(view).alias("object_name"), F.count("*").alias("row_count")
        )
        for view in (LATEST_PRICES_VIEW, TOP_MOVERS_VIEW)
    )
    return union_by_name(
        _compute_load_counts("prices", store.prices, ticks),
        _compute_load_counts("overviews", store.overviews, overviews),
        _compute_load_counts("metrics", store.metrics, metrics),
        *view_counts,
    ).fillna(0)


def hot_store_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Merge incoming ticks into the hot store and return the outcome for each record.

    A record is `rejected` if invalid, a `duplicate` if an earlier tick has its key, else `inserted`.
    If the store has no ticks, it is first backfilled from historical data.
    """
    store = _open_store(spark, output)
    if not store.prices.rows.partitions():
        store.prices.insert(
            read_table(spark, data_dir, "price_ticks"), HISTORY_FEED, now
        )
    incoming = normalize_incoming(read_table(spark, data_dir, "incoming_ticks"))
    store.prices.insert(incoming, INCOMING_FEED, now)

    is_valid = passes_rules(store.prices.rules)
    outcome = (
        F.when(~is_valid, "rejected")
        .when(F.col("is_present"), "inserted")
        .otherwise("duplicate")
    )
    records = store.prices.with_presence(incoming, INCOMING_FEED).withColumnRenamed(
        "tick_id", "record_id"
    )
    return records.select(
        "record_id",
        "run_id",
        *TICK_KEY,
        outcome.alias("outcome"),
        is_valid.alias("counts_as_stored"),
    )


def hot_store_live_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run the historical load, incremental load and cleanup, and return a snapshot of both views after each stage.

    The views are created once, before any load. Each row is a symbol's latest tick, with its rank
    among the top movers, if any.
    """
    store = _open_store(spark, output)
    store.prices.create_views()
    history, incoming = (
        read_table(spark, data_dir, name) for name in ("price_ticks", "incoming_ticks")
    )
    stages = {
        "history": lambda: store.prices.insert(history, HISTORY_FEED, now),
        "arrivals": lambda: store.prices.insert(
            normalize_incoming(incoming), INCOMING_FEED, now
        ),
        "cleanup": lambda: store.clean_up(now, store.settings().data_retention_days),
    }
    snapshots = []
    for stage, run_stage in stages.items():
        run_stage()
        movers = spark.table(TOP_MOVERS_VIEW).select(
            "symbol", F.col("place").alias("mover_place")
        )
        latest = spark.table(LATEST_PRICES_VIEW).select(
            "symbol", "fetch_timestamp", "data_source", PRICE_COL, PRICE_CHANGE_COL
        )
        joined = latest.join(F.broadcast(movers), "symbol", "left")
        snapshots.append(materialize(joined.select(F.lit(stage).alias("stage"), "*")))
    return union_by_name(*snapshots)


def market_overview_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Normalize global market responses, store the valid ones, and return all with a `stored` flag."""
    store = _open_store(spark, output)
    overviews = materialize(
        normalize.market_overviews(read_table(spark, data_dir, "feed_responses"))
    )
    store.overviews.insert(
        overviews.withColumnRenamed("response_id", "overview_id"), "feed_responses", now
    )
    return overviews.withColumn("stored", passes_rules(store.overviews.rules))


def run_metrics_record(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Compute run metrics from task attempts, store the valid ones, and return all with a `stored` flag."""
    store = _open_store(spark, output)
    metrics = materialize(
        run_health.run_metrics(read_table(spark, data_dir, "task_attempts"))
    )
    store.insert_metrics(
        metrics.withColumnRenamed("run_id", "metric_id"), "task_attempts", now
    )
    return metrics.withColumn("stored", passes_rules(store.metrics.rules))


def store_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and storage sizes for the tick, overview and metrics tables."""
    return inventory.compute_table_statistics(
        {name: read_table(spark, data_dir, name) for name in STORE_TABLES}
    )


def hourly_rollup_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the per-symbol hourly statistics table; readers see the previous version until the commit."""
    hourly = HourlyTable(resolve_work_folder(spark, "rollup", output) / "hourly")
    hourly.rebuild(read_table(spark, data_dir, "price_ticks"))
    return hourly.read().select(*HOUR_KEY, *STATISTIC_COLUMNS)


def hourly_rollup_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally merge new incoming ticks into the hourly table and return the changed hours.

    Existing data is not rewritten, and the history scan is pruned to the time ranges of the incoming ticks.
    New ticks are first logged under a merge ID that the hourly table applies exactly once, so neither
    an interruption nor a rerun double-counts a tick. A full refresh starts a new merge log.
    """
    folder = resolve_work_folder(spark, "rollup", output)
    hourly = HourlyTable(folder / "hourly")
    history = read_table(spark, data_dir, "price_ticks")
    if not hourly.parts.exists():
        hourly.rebuild(history)
    merge_log_path = folder / "merged_ticks" / f"generation-{hourly.parts.generation()}"
    merge_log = VersionedTable(
        merge_log_path,
        _MERGED_TICK_SCHEMA,
        month_partition("fetch_timestamp"),
        ["fetch_timestamp"],
    )

    merge_id = hourly.parts.last_batch() + 1
    incoming = filter_series_ticks(
        normalize_incoming(read_table(spark, data_dir, "incoming_ticks"))
    )
    partition_sizes, bounds_filter = compute_bounds(
        incoming, daily_partition("fetch_timestamp"), ["fetch_timestamp"]
    )
    candidates = deduplicate(
        incoming.select("tick_id", *TICK_KEY, PRICE_COL, VOLUME_COL)
    )
    existing_ticks = history.filter(bounds_filter).dropna(subset=list(TICK_KEY))
    new_ticks = exclude_existing_keys(
        candidates, existing_ticks, TICK_KEY, sum(partition_sizes.values())
    )
    merge_log.insert_new(
        new_ticks.withColumn("merge_id", F.lit(merge_id)), build_dedup_key("tick_id")
    )
    batch_stats = materialize(
        compute_hourly_statistics(
            merge_log.read().filter(F.col("merge_id") == merge_id)
        )
    )
    hourly.add(batch_stats, merge_id)

    added_counts = batch_stats.select(
        *HOUR_KEY, F.col("data_points").alias("ticks_added")
    )
    changed_hours = hourly.read_hours(batch_stats).join(added_counts, list(HOUR_KEY))
    action = F.when(F.col("data_points") > F.col("ticks_added"), "updated").otherwise(
        "inserted"
    )
    return changed_hours.select(
        *HOUR_KEY, action.alias("merge_action"), "ticks_added", *STATISTIC_COLUMNS
    )


def retention_cleanup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
    retention_days: int = DEFAULT_SETTINGS.data_retention_days,
) -> DataFrame:
    """Expire old ticks, overviews, run metrics and bucket object records, and return counts per table.

    The job operates on copies created under `output` on the first run; the input is never modified.
    Metrics are retained for 90 days, other tables for `retention_days`, and rows with a null timestamp
    indefinitely. Expired objects are recorded in the `deleted_objects` table.
    """
    folder = resolve_work_folder(spark, "retention", output)
    policies = (
        ("price_ticks", "fetch_timestamp", retention_days),
        ("market_overviews", "fetch_timestamp", retention_days),
        ("run_metrics", "run_timestamp", METRICS_RETENTION_DAYS),
        ("bucket_objects", "last_modified", retention_days),
    )
    steps = (
        partial(
            _apply_retention_to_copy,
            data_dir,
            folder,
            name,
            time_col,
            now - timedelta(days=days),
        )
        for name, time_col, days in policies
    )
    return union_by_name(*run_in_parallel(spark, *steps))


def _apply_retention_to_copy(
    data_dir: str, folder: Location, name: str, time: str, cutoff: datetime
) -> DataFrame:
    table = VersionedTable(
        folder / name,
        TABLE_SCHEMAS[name],
        daily_partition(time) if name == "price_ticks" else month_partition(time),
    )
    if not table.exists():
        table.append(read_table(folder.spark, data_dir, name))
    if name == "bucket_objects":
        # Record expired objects before deleting them, so a failure between the two steps cannot lose their keys.
        deleted_objects = VersionedTable(
            folder / "deleted_objects", BUCKET_OBJECTS_SCHEMA
        )
        deleted_objects.insert_new(
            table.read().filter(F.col(time) < cutoff), ["object_key"]
        )
    deleted_count = table.expire(time, cutoff)
    table.vacuum()
    return table.read().agg(
        F.lit(name).alias("table_name"),
        F.lit(cutoff).alias("cutoff"),
        (F.count("*") + deleted_count).alias("rows_before"),
        F.lit(deleted_count).cast("long").alias("rows_deleted"),
        F.count("*").alias("rows_kept"),
        F.min(time).alias("oldest_kept"),
    )


def _open_store(spark: SparkSession, output: str | None) -> HotStore:
    store = HotStore(resolve_work_folder(spark, "hot-store", output))
    store.create()
    return store


def _compute_load_counts(
    name: str, table: ValidatedTable, input_df: DataFrame
) -> DataFrame:
    is_history_feed = F.col("feed") == HISTORY_FEED
    flags = union_by_name(
        input_df.select(F.lit(True).alias("offered")),
        table.rows.read().select(is_history_feed.alias("stored")),
        table.quarantine.read().select(is_history_feed.alias("rejected")),
    )
    stored_count = F.count_if("stored")
    rejected_count = F.count_if("rejected")
    return flags.agg(
        F.lit(name).alias("object_name"),
        stored_count.alias("row_count"),
        rejected_count.alias("rows_rejected"),
        (F.count_if("offered") - stored_count - rejected_count).alias("rows_duplicate"),
    )
