"""Batch jobs that read the message log from committed offsets or after an offset reset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.files import materialize, resolve_work_folder
from tickspark.operators import messages
from tickspark.operators.keyed import join_dimension
from tickspark.operators.messages import POSITION_COLUMNS, PROCESSED
from tickspark.operators.topic_health import PARTITION_KEY, get_committed_offsets
from tickspark.schemas import (
    CONSUMER_COMMITS_SCHEMA,
    STRING,
    TOPIC_MESSAGES_SCHEMA,
    create_empty_df,
    build_schema,
)
from tickspark.session import run_in_parallel
from tickspark.settings import DEFAULT_NOW, RAW_TOPIC
from tickspark.sources.tables import read_table
from tickspark.sources.topics import KafkaTopics, validate_offset_reset
from tickspark.sources.versioned import VersionedTable, create_message_table

CONSUMED_MESSAGE_SCHEMA = build_schema(TOPIC_MESSAGES_SCHEMA, status=STRING)


def consumer_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "archiver",
    output: str | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Process a consumer group's backlog from its committed offsets, and return the consumed messages.

    Messages are written to the `processed` and `failed` tables under `output` before the new offsets
    are appended to `commits`. If the job stops in between, the next run rereads the backlog without
    writing duplicates. Partitions with no committed offset start at the end offset.
    """
    folder = resolve_work_folder(spark, "consumer", output)
    processed_table, failed_table = (
        create_message_table(folder / name, CONSUMED_MESSAGE_SCHEMA)
        for name in ("processed", "failed")
    )
    commits_table = VersionedTable(folder / "commits", CONSUMER_COMMITS_SCHEMA)

    commits = read_table(spark, data_dir, "consumer_commits").unionByName(
        commits_table.read()
    )
    message_log = messages.filter_by_topics(
        read_table(spark, data_dir, "topic_messages")
    )
    committed_offsets = materialize(
        get_committed_offsets(
            messages.filter_by_topics(commits).filter(F.col("consumer_group") == group)
        )
    )
    min_offset, last_commit_id = committed_offsets.agg(
        F.min("next_offset"), F.zeroifnull(F.max("commit_id"))
    ).first()
    start_offsets = committed_offsets.select(
        *PARTITION_KEY, F.col("next_offset").alias("start")
    )
    # Filter on the minimum offset as a literal so predicate pushdown can skip already consumed messages.
    candidates = message_log.filter(F.col("message_offset") >= F.lit(min_offset))
    unread = join_dimension(candidates, start_offsets, PARTITION_KEY, "inner").filter(
        "message_offset >= start"
    )
    backlog = materialize(
        messages.decode(messages.deduplicate_messages(unread)).select(
            *CONSUMED_MESSAGE_SCHEMA.names
        )
    )

    run_in_parallel(
        spark,
        lambda: processed_table.insert_new(
            backlog.filter(F.col("status") == PROCESSED), POSITION_COLUMNS
        ),
        lambda: failed_table.insert_new(
            backlog.filter(F.col("status") != PROCESSED), POSITION_COLUMNS
        ),
    )
    end_offsets = message_log.groupBy(*PARTITION_KEY).agg(
        (F.max("message_offset") + 1).alias("next_offset")
    )
    offsets_to_commit = end_offsets.join(
        start_offsets, list(PARTITION_KEY), "left"
    ).filter("start IS NULL OR start < next_offset")
    commit_columns = {
        "commit_id": F.lit(last_commit_id + 1),
        "consumer_group": F.lit(group),
        "committed_at": F.lit(now),
    }
    commits_table.append(offsets_to_commit.withColumns(commit_columns))
    return backlog.select(*POSITION_COLUMNS, "message_key", "status")


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    reset: str = "earliest",
    output: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Overwrite the table at `output` with ticks parsed from the raw topic, ignoring committed offsets.

    Set `reset` to `earliest` to replay the whole topic, or to `latest` to skip to its end and empty the
    table. Other values are rejected. If `brokers` is set, the topic is read from Kafka.
    """
    if validate_offset_reset(reset) == "latest":
        message_log = create_empty_df(spark, TOPIC_MESSAGES_SCHEMA)
    elif brokers:
        message_log = KafkaTopics(spark, brokers).read(RAW_TOPIC)
    else:
        message_log = read_table(spark, data_dir, "topic_messages")
    ticks = messages.parse_replayed_ticks(message_log)
    table = VersionedTable(resolve_work_folder(spark, "replay", output), ticks.schema)
    table.replace(ticks)
    return table.read()
