"""Jobs that monitor feeds, pipeline runs, producers, topics and storage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickspark.files import Location
from tickspark.operators import (
    feed_health,
    inventory,
    messages,
    run_health,
    sketches,
    topic_health,
)
from tickspark.settings import DEFAULT_NOW, RAW_TOPIC
from tickspark.sources.objects import list_objects
from tickspark.sources.tables import read_table, read_ticks, read_settings_row


def data_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Compute the age of each symbol's latest tick, and flag those more than an hour old."""
    return feed_health.compute_freshness(read_ticks(spark, data_dir), now)


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than an hour in each symbol's time series, with the fetch cycles to backfill."""
    return feed_health.fetch_gaps(read_ticks(spark, data_dir))


def coin_fetch_coverage(
    spark: SparkSession, data_dir: str, *, settings_id: str = "default"
) -> DataFrame:
    """Compare the configured coins with the API calls made: fetched, throttled, failing or never requested."""
    return feed_health.compute_fetch_coverage(
        read_table(spark, data_dir, "coin_responses"),
        read_settings_row(spark, data_dir, settings_id),
    )


def api_call_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    calls_per_minute: int = feed_health.CALLS_PER_MINUTE
) -> DataFrame:
    """Compute API rate limit utilization and the number of throttled calls per hour."""
    responses = (
        read_table(spark, data_dir, name)
        for name in ("coin_responses", "feed_responses")
    )
    return feed_health.compute_call_rates(*responses, calls_per_minute=calls_per_minute)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency per source, and count ticks that reach the lake after their event date."""
    return feed_health.arrival_delays(read_ticks(spark, data_dir))


def source_disagreements(
    spark: SparkSession, data_dir: str, *, tolerance_percent: float = 0.0
) -> DataFrame:
    """Find timestamps where a symbol's price differs across sources, which would cause a price jump on failover."""
    return feed_health.source_disagreements(
        read_ticks(spark, data_dir), tolerance_percent
    )


def run_metrics_history(
    spark: SparkSession, data_dir: str, *, hours: int = 24, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return run metrics and success rates since `hours` hours before `now`, newest first."""
    return run_health.get_metrics_history(
        read_table(spark, data_dir, "run_metrics"), now - timedelta(hours=hours)
    )


def run_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one alert for each task whose last attempt in a run failed."""
    return run_health.build_failure_alerts(read_table(spark, data_dir, "task_attempts"))


def task_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily success rate, retries and duration of each scheduled task."""
    return run_health.task_success_rates(read_table(spark, data_dir, "task_attempts"))


def producer_cycle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetched, sent and failed record counts and the success rate for each producer cycle."""
    return run_health.summarize_producer_cycles(read_table(spark, data_dir, "send_log"))


def send_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent and failed records per topic, with failures broken down by cause."""
    return run_health.send_summary(read_table(spark, data_dir, "send_log"))


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first offset, next offset and message count for each partition of the subscribed topics."""
    return topic_health.compute_offset_ranges(
        messages.filter_by_topics(read_table(spark, data_dir, "topic_messages"))
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group on each partition."""
    return topic_health.consumer_lag(
        read_table(spark, data_dir, "consumer_commits"),
        read_table(spark, data_dir, "topic_messages"),
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each reset or rewind of a consumer group's committed offset, with its size in offsets."""
    return topic_health.commit_rewinds(read_table(spark, data_dir, "consumer_commits"))


def key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that messages with the same key stay on one partition and arrive in timestamp order."""
    return topic_health.key_order_audit(read_table(spark, data_dir, "topic_messages"))


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages the consumer cannot process, with the failure reason and original payload."""
    return messages.get_dead_letters(read_table(spark, data_dir, "topic_messages"))


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each tick published by a scheduled run was also stored with the same price."""
    return topic_health.reconcile_ticks(
        read_table(spark, data_dir, "topic_messages"), read_ticks(spark, data_dir)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share_percent: float = 1.0
) -> DataFrame:
    """Find the hot keys that cause partition skew in the raw topic."""
    return sketches.find_hot_keys(
        messages.filter_by_topics(
            read_table(spark, data_dir, "topic_messages"), [RAW_TOPIC]
        ),
        share_percent,
    )


def approx_tracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols per partition date and over the full history."""
    return sketches.estimate_distinct_symbols(read_ticks(spark, data_dir))


def bucket_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str | None = None,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return total size and object counts, with a raw/processed breakdown, for `bucket` or the inventory table."""
    return inventory.compute_bucket_totals(
        _load_object_listing(spark, data_dir, bucket), now
    )


def bucket_file_types(
    spark: SparkSession, data_dir: str, *, bucket: str | None = None
) -> DataFrame:
    """Return object counts and bytes by file extension for `bucket` or the inventory table."""
    return inventory.summarize_file_types(_load_object_listing(spark, data_dir, bucket))


def bucket_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: str | None = None,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Summarize what the lifecycle rule retains, transitions and expires in `bucket` or the inventory table."""
    return inventory.summarize_storage_classes(
        _load_object_listing(spark, data_dir, bucket), now
    )


def promotion_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw objects awaiting promotion to the processed zone."""
    return inventory.promotion_backlog(read_table(spark, data_dir, "bucket_objects"))


def _load_object_listing(
    spark: SparkSession, data_dir: str, bucket: str | None
) -> DataFrame:
    return (
        list_objects(Location(spark, bucket))
        if bucket
        else read_table(spark, data_dir, "bucket_objects")
    )
