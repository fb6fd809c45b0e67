"""Topic monitoring: offsets, consumer lag and message audits."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickspark.files import materialize
from tickspark.functions.market import PRICE_COL
from tickspark.functions.times import seconds_between
from tickspark.operators.keyed import first_per_key, join_dimension, union_by_name
from tickspark.operators.messages import POSITION_COLUMNS, decode, filter_by_topics
from tickspark.operators.series import (
    RunningAggregate,
    with_bounded_window,
    with_running_aggregates,
)
from tickspark.operators.ticks import TICK_KEY
from tickspark.settings import RAW_TOPIC

PARTITION_KEY = ("topic", "partition_id")


def compute_offset_ranges(messages: DataFrame) -> DataFrame:
    """Compute the earliest offset, log end offset and distinct message count per partition."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("message_offset").alias("first_offset"),
        (F.max("message_offset") + 1).alias("next_offset"),
        F.count_distinct("message_offset").alias("message_count"),
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewound the offset."""
    return first_per_key(
        commits, ["consumer_group", *PARTITION_KEY], [-F.col("commit_id")]
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute lag per consumer group and partition, as both an offset difference and an unread message count."""
    committed_offsets = (
        get_committed_offsets(commits)
        .drop("commit_id")
        .withColumnRenamed("next_offset", "committed_offset")
    )
    message_log = messages.select(*POSITION_COLUMNS, "message_timestamp")
    end_offsets = message_log.groupBy(*PARTITION_KEY).agg(
        (F.max("message_offset") + 1).alias("end_offset")
    )
    # Redeliveries only need deduplicating in the backlog, which is usually a small fraction of the log.
    backlog = (
        join_dimension(message_log, committed_offsets, PARTITION_KEY, "inner")
        .filter("message_offset >= committed_offset")
        .distinct()
    )
    return (
        union_by_name(
            committed_offsets.join(end_offsets, list(PARTITION_KEY), "left"), backlog
        )
        .groupBy("consumer_group", *PARTITION_KEY, "committed_offset", "committed_at")
        .agg(
            F.max("end_offset").alias("end_offset"),
            F.greatest(F.max("end_offset") - F.col("committed_offset"), F.lit(0)).alias(
                "offset_lag"
            ),
            F.count("message_offset").alias("unread_messages"),
            F.min("message_timestamp").alias("oldest_unread_at"),
        )
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset, causing messages to be reprocessed."""

    def build_previous_offset(window: WindowSpec) -> dict[str, Column]:
        return {"previous_offset": F.lag("next_offset").over(window)}

    offset_changes = with_bounded_window(
        commits,
        ["consumer_group", *PARTITION_KEY],
        ["commit_id"],
        build_previous_offset,
        before=1,
    )
    return offset_changes.withColumn(
        "offsets_rewound", F.expr("previous_offset - next_offset")
    ).filter("offsets_rewound > 0")


def key_order_audit(messages: DataFrame) -> DataFrame:
    """Check whether each key used a single partition, and count its out-of-order messages within partitions."""
    series_cols = ["topic", "message_key", "partition_id"]
    keyed_messages = messages.filter(F.col("message_key").isNotNull()).select(
        *series_cols, "message_offset", "message_timestamp"
    )
    max_timestamp = RunningAggregate(F.max, F.col("message_timestamp"))
    with_max_timestamp = with_running_aggregates(
        keyed_messages.distinct(), series_cols, ["message_offset"], clock=max_timestamp
    )
    delay_seconds = F.zeroifnull(seconds_between("message_timestamp", "clock"))
    key_stats = with_max_timestamp.groupBy("topic", "message_key").agg(
        F.count("*").alias("message_count"),
        F.count_distinct("partition_id").cast("int").alias("partitions_used"),
        F.count_if(delay_seconds > 0).alias("out_of_order"),
        F.max(delay_seconds).alias("worst_delay_seconds"),
    )
    return key_stats.withColumn(
        "is_ordered", F.expr("partitions_used = 1 AND out_of_order = 0")
    )


def reconcile_ticks(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """Join each published tick to the first stored tick with the same key and compare their prices."""
    published_ticks = materialize(
        decode(filter_by_topics(messages, [RAW_TOPIC]), *TICK_KEY)
        .select(
            "partition_id",
            "message_offset",
            *TICK_KEY,
            F.col(PRICE_COL).alias("message_price")
        )
        .dropna(subset=list(TICK_KEY))
        .distinct()
    )
    published_keys = published_ticks.select(*TICK_KEY).distinct()
    matching_ticks = join_dimension(
        ticks.select(*TICK_KEY, "tick_id", PRICE_COL), published_keys, TICK_KEY, "inner"
    )
    first_stored_ticks = matching_ticks.groupBy(*TICK_KEY).agg(
        F.min("tick_id").alias("tick_id"),
        F.min_by(PRICE_COL, "tick_id").alias("stored_price"),
    )
    status = (
        F.when(F.col("tick_id").isNull(), "missing")
        .when(F.col("message_price").eqNullSafe(F.col("stored_price")), "matched")
        .otherwise("price_differs")
    )
    joined = join_dimension(published_ticks, first_stored_ticks, TICK_KEY)
    return joined.select(
        *published_ticks.columns, "tick_id", "stored_price", status.alias("status")
    )
