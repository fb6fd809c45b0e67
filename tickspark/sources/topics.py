"""Message topics backed by Kafka, or by files when no broker is available.

Outgoing messages have the columns produced by `operators.messages.encode`; incoming messages
follow `schemas.TOPIC_MESSAGES_SCHEMA`.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickspark.files import Location, read_parquet, write_atomically
from tickspark.operators.keyed import with_global_rank, exclude_existing_keys
from tickspark.schemas import (
    INT,
    LONG,
    TOPIC_MESSAGES_SCHEMA,
    conform_to_schema,
    build_schema,
)
from tickspark.session import cached
from tickspark.settings import METRICS_TOPIC, PROCESSED_TOPIC, RAW_TOPIC
from tickspark.sources.tables import stream_files

logger = logging.getLogger(__name__)

RESET_POSITIONS = ("earliest", "latest")
PARTITION_COUNTS = {RAW_TOPIC: 3, PROCESSED_TOPIC: 3, METRICS_TOPIC: 1}

# Kafka producer settings: durable, idempotent writes, compressed in batches of 16 KB or 100 ms.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "100",
}
# Kafka's default 1 MiB request size limit, minus headroom for the key and headers.
MAX_KAFKA_MESSAGE_BYTES = 1_000_000

_MESSAGE_ID_COLUMNS = ("record_id", "entry_index")
_PUBLISHED_SCHEMA = build_schema(TOPIC_MESSAGES_SCHEMA, record_id=LONG, entry_index=INT)


def validate_offset_reset(reset: str) -> str:
    if reset not in RESET_POSITIONS:
        raise ValueError(f"reset must be one of {RESET_POSITIONS}, not {reset!r}")
    return reset


class _PublishedBatch(NamedTuple):
    """Metadata for a published batch, parsed from its directory name."""

    name: str
    next_offset: int
    first_id: int
    last_id: int
    producer: str

    def overlaps(self, producer: str, first_id: int, last_id: int) -> bool:
        return (
            self.producer == producer
            and self.first_id <= last_id
            and first_id <= self.last_id
        )


class FolderTopics:
    """Topics backed by Parquet directories. Publishing is atomic and idempotent.

    Offsets are assigned in record order and are global to the topic rather than per partition.
    """

    def __init__(self, root: Location, max_message_bytes: int | None = None):
        self.root = root
        self.spark = root.spark
        self.accepts = _is_within_size_limit(max_message_bytes)

    def publish(self, topic: str, producer: str, messages_df: DataFrame) -> int:
        """Append messages within the size limit that `producer` has not already sent, and return their count."""
        # Assigning offsets takes several passes, so cache to avoid re-reading and re-encoding the records.
        # Use DISK_ONLY because a backlog may not fit in executor memory.
        with cached(messages_df, StorageLevel.DISK_ONLY):
            count = self._append(topic, producer, messages_df.filter(self.accepts))
        return _report_sent(count, producer, topic)

    def read(self, topic: str, producer: str | None = None) -> DataFrame:
        """Read a topic's messages with their original `record_id` and `entry_index`, optionally for one producer."""
        return self._read(
            topic,
            [
                batch
                for batch in self._publishes(topic)
                if producer in (None, batch.producer)
            ],
        )

    def stream(self, topics: Sequence[str]) -> DataFrame:
        return stream_files(
            self.spark, f"{self.root}/{{{','.join(topics)}}}/*", TOPIC_MESSAGES_SCHEMA
        )

    def _append(self, topic: str, producer: str, messages_df: DataFrame) -> int:
        count, first_id, last_id = _compute_count_and_id_range(messages_df)
        published_batches = self._publishes(topic)
        overlapping_batches = [
            batch
            for batch in published_batches
            if count and batch.overlaps(producer, first_id, last_id)
        ]
        if overlapping_batches:
            messages_df = exclude_existing_keys(
                messages_df,
                self._read(topic, overlapping_batches),
                _MESSAGE_ID_COLUMNS,
                count,
            )
            count = messages_df.count()
        if count:
            start_offset = published_batches[-1].next_offset if published_batches else 0
            ranked_df = with_global_rank(messages_df, _MESSAGE_ID_COLUMNS)
            partition_key = F.coalesce(
                "message_key", F.concat_ws("/", *_MESSAGE_ID_COLUMNS)
            )
            position_columns = {
                "topic": F.lit(topic),
                "partition_id": F.pmod(
                    F.hash(partition_key), F.lit(PARTITION_COUNTS.get(topic, 1))
                ),
                "message_offset": F.col("place") + start_offset - 1,
            }
            batch_dir = (
                self.root
                / topic
                / f"{start_offset + count:020d}_{first_id}_{last_id}_{producer}"
            )
            write_atomically(
                conform_to_schema(
                    ranked_df.withColumns(position_columns), _PUBLISHED_SCHEMA
                ),
                batch_dir,
                self.root,
            )
        return count

    def _publishes(self, topic: str) -> list[_PublishedBatch]:
        parsed_names = (
            (name, name.split("_", 3)) for name in (self.root / topic).names()
        )
        return [
            _PublishedBatch(name, *map(int, parts[:3]), parts[3])
            for name, parts in parsed_names
        ]

    def _read(self, topic: str, batches: list[_PublishedBatch]) -> DataFrame:
        return read_parquet(
            self.spark,
            [self.root / topic / batch.name for batch in batches],
            _PUBLISHED_SCHEMA,
        )


class KafkaTopics:
    """Topics backed by Kafka. Requires the spark-sql-kafka connector on the classpath.

    Kafka only guarantees ordering per producer, so `keep_key_order` sends each key from a single
    task. Disable it for backfills to avoid the shuffle and spread hot keys across all tasks.
    Oversized messages are rejected individually so they cannot block their batch indefinitely.
    """

    def __init__(self, spark: SparkSession, brokers: str, keep_key_order: bool = True):
        self.spark = spark
        self.keep_key_order = keep_key_order
        self.accepts = _is_within_size_limit(MAX_KAFKA_MESSAGE_BYTES)
        self._connection = {"kafka.bootstrap.servers": brokers}

    def publish(self, topic: str, producer: str, messages_df: DataFrame) -> int:
        """Send messages within the size limit with at-least-once delivery, and return their count."""
        messages_df = messages_df.filter(self.accepts)
        records_df = to_kafka_records(messages_df, producer, self.keep_key_order)
        records_df.write.format("kafka").options(
            topic=topic, **self._connection, **PRODUCER_OPTIONS
        ).save()
        return _report_sent(messages_df.count(), producer, topic)

    def read(self, topic: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            subscribe=topic, **self._reader_options()
        )
        return from_kafka_records(reader.load())

    def stream(
        self,
        topics: Sequence[str],
        reset: str = "latest",
        max_batch_size: int = 10_000_000,
    ) -> DataFrame:
        """Stream `topics` in micro-batches of up to `max_batch_size`; `reset` applies only without a checkpoint."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=",".join(topics),
            startingOffsets=validate_offset_reset(reset),
            maxOffsetsPerTrigger=max_batch_size,
            **self._reader_options(),
        )
        return from_kafka_records(reader.load())

    def _reader_options(self) -> dict[str, str]:
        # minPartitions splits the offset range of a hot partition across multiple tasks.
        return {
            **self._connection,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }


Topics = FolderTopics | KafkaTopics


def open_topics(
    job_dir: Location, brokers: str | None = None, keep_key_order: bool = True
) -> Topics:
    """Return Kafka topics if `brokers` is set, otherwise file-backed topics under `job_dir`."""
    return (
        KafkaTopics(job_dir.spark, brokers, keep_key_order)
        if brokers
        else FolderTopics(job_dir / "topics")
    )


def to_kafka_records(
    messages_df: DataFrame, producer: str, keep_key_order: bool
) -> DataFrame:
    """Convert messages to the Kafka sink schema, adding a `message_id` header so consumers can deduplicate."""
    message_id = F.concat_ws("/", F.lit(producer), *_MESSAGE_ID_COLUMNS)
    header = F.struct(
        F.lit("message_id").alias("key"), message_id.cast("binary").alias("value")
    )
    if keep_key_order:
        messages_df = messages_df.repartition(
            F.coalesce("message_key", message_id)
        ).sortWithinPartitions(*_MESSAGE_ID_COLUMNS)
    return messages_df.select(
        F.col("message_key").alias("key"),
        F.col("message_value").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    column_mapping = {
        name: f"message_{name}" for name in ("offset", "key", "value", "timestamp")
    }
    return conform_to_schema(
        records_df.withColumnsRenamed({**column_mapping, "partition": "partition_id"}),
        TOPIC_MESSAGES_SCHEMA,
    )


def _compute_count_and_id_range(
    messages_df: DataFrame,
) -> tuple[int, int | None, int | None]:
    """Observe the row count and min/max `record_id` while populating the cache; aggregating would add a scan."""
    observation = Observation()
    metrics = (
        F.count("*").alias("count"),
        F.min("record_id").alias("first"),
        F.max("record_id").alias("last"),
    )
    messages_df.observe(observation, *metrics).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["count"], observation.get["first"], observation.get["last"]


def _is_within_size_limit(max_bytes: int | None) -> Column:
    return (
        F.lit(True)
        if max_bytes is None
        else F.octet_length("message_value") <= max_bytes
    )


def _report_sent(count: int, producer: str, topic: str) -> int:
    logger.info("%s sent %d messages to %s", producer, count, topic)
    return count
