"""Consume tick messages and write enriched ticks, alerts, quarantined messages and counters.

A message can be redelivered arbitrarily late, so a watermark cannot bound Spark's built-in
deduplication state. Processed offsets are stored in a table instead, and each micro-batch
reads only the offset ranges it overlaps.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickspark.files import Location, resolve_work_folder
from tickspark.functions.market import (
    PRICE_CHANGE_COL,
    PRICE_COL,
    VOLUME_COL,
    display_symbol,
    exceeds_change_threshold,
    success_percent,
)
from tickspark.operators import messages
from tickspark.operators.alerts import ALERT_LINE_SCHEMA, build_alert_lines
from tickspark.operators.messages import (
    EVENT_TIME_COLUMNS,
    INVALID_FORMAT,
    MISSING_PRICE,
    POSITION_COLUMNS,
    PROCESSED,
    UNKNOWN_TOPIC,
)
from tickspark.operators.rollup import (
    HOUR_KEY,
    STATISTIC_COLUMNS,
    compute_hourly_statistics,
)
from tickspark.operators.ticks import enrich
from tickspark.schemas import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    LONG,
    MESSAGE_POSITION_SCHEMA,
    STRING,
    TICK_VALUE_SCHEMA,
    build_schema,
)
from tickspark.session import cached, run_in_parallel
from tickspark.settings import (
    CONSUMED_TOPICS,
    DEFAULT_SETTINGS,
    PROCESSED_TOPIC,
    RAW_TOPIC,
)
from tickspark.sources.hourly import HourlyTable
from tickspark.sources.tables import stream_table
from tickspark.sources.topics import KafkaTopics, open_topics
from tickspark.sources.versioned import VersionedTable, create_message_table
from tickspark.streaming.runner import BatchLog, BatchWriter, start_stream, wait_for

DEFAULT_GROUP = "enricher"
ALERT_PERCENT = DEFAULT_SETTINGS.price_change_24h_percent

_MESSAGE_METADATA_SCHEMA = build_schema(
    MESSAGE_POSITION_SCHEMA,
    message_key=STRING,
    message_timestamp=TIMESTAMP,
    consumer_group=STRING,
    processing_timestamp=TIMESTAMP,
)
_ENRICHED_SCHEMA = build_schema(
    _MESSAGE_METADATA_SCHEMA,
    TICK_VALUE_SCHEMA,
    price_category=STRING,
    market_cap_category=STRING,
    volatility_24h=STRING,
    volume_market_cap_ratio=DOUBLE,
    enrichment_timestamp=TIMESTAMP,
    is_alert=BOOLEAN,
)
_COUNTERS_SCHEMA = build_schema(
    messages_processed=LONG,
    messages_failed=LONG,
    invalid_format=LONG,
    success_rate=DOUBLE,
    last_message_time=TIMESTAMP,
)


def start_deduplicated_stream(
    stream_df: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame],
    writers: Sequence[BatchWriter],
    folder: Location,
    every_seconds: float | None,
) -> StreamingQuery:
    """Start a stream that deduplicates messages across micro-batches and passes them to all `writers`.

    `preprocess` decodes and prunes the messages before the shuffle. Offsets are committed last,
    so a batch that is replayed after a restart sees the same rows.
    """
    processed_offsets = create_message_table(
        folder / "handled_positions", MESSAGE_POSITION_SCHEMA
    )
    first_writer, *other_writers = writers

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if processed_offsets.has_batch(batch_id):
            return
        with cached(
            messages.deduplicate_messages(preprocess(batch_df))
        ) as deduplicated_df:
            with cached(
                processed_offsets.not_stored(deduplicated_df, POSITION_COLUMNS)
            ) as new_df:
                # Run the first writer alone to materialize the cache; concurrent writers would each run a stage to do so.
                first_writer(new_df, batch_id)
                if other_writers:
                    run_in_parallel(
                        batch_df.sparkSession,
                        *(
                            partial(writer, new_df, batch_id)
                            for writer in other_writers
                        ),
                    )
                processed_offsets.append(new_df, batch_id)
        processed_offsets.compact()

    return start_stream(stream_df, write_batch, folder, every_seconds)


class Consumer:
    """Writes the output tables of one consumer group under `folder`."""

    def __init__(
        self,
        folder: Location,
        group: str = DEFAULT_GROUP,
        alert_percent: float = ALERT_PERCENT,
    ):
        self.folder = folder
        self.group = group
        self.alert_percent = alert_percent
        self.enriched = BatchLog(folder / "enriched", _ENRICHED_SCHEMA)
        self.alerts = BatchLog(folder / "alerts", ALERT_LINE_SCHEMA)
        self.passed_through = BatchLog(
            folder / "passed_through",
            build_schema(_MESSAGE_METADATA_SCHEMA, message_value=STRING),
        )
        self.quarantine = BatchLog(
            folder / "quarantine",
            build_schema(_MESSAGE_METADATA_SCHEMA, message_value=STRING, reason=STRING),
        )
        self.counters = VersionedTable(folder / "counters", _COUNTERS_SCHEMA)

    def start(
        self,
        stream_df: DataFrame,
        every_seconds: float | None,
        *extra_writers: BatchWriter,
    ) -> StreamingQuery:
        writers = (
            self._enrich,
            self._alert,
            self._pass_through,
            self._set_aside,
            self.count,
            *extra_writers,
        )
        return start_deduplicated_stream(
            stream_df, self._receive, writers, self.folder, every_seconds
        )

    def count(self, messages_df: DataFrame, batch_id: int) -> None:
        """Add a batch to the counters. Malformed messages are counted separately and excluded from the success rate."""
        status = F.col("status")
        increments_df = messages_df.select(
            (status == PROCESSED).alias("messages_processed"),
            status.isin(UNKNOWN_TOPIC, MISSING_PRICE).alias("messages_failed"),
            (status == INVALID_FORMAT).alias("invalid_format"),
            F.when(status == PROCESSED, F.col("message_timestamp")).alias(
                "last_message_time"
            ),
        )
        self.counters.merge(increments_df, _aggregate_counters, batch_id)

    def _receive(self, batch_df: DataFrame) -> DataFrame:
        metadata_columns = {
            "consumer_group": F.lit(self.group),
            "processing_timestamp": F.current_timestamp(),
        }
        is_tick = (F.col("topic") == RAW_TOPIC) & (F.col("status") == PROCESSED)
        # Valid ticks are already parsed into typed columns, so null out their raw payload to reduce shuffle size.
        payload = F.when(~is_tick, F.col("message_value"))
        return messages.decode(batch_df, *TICK_VALUE_SCHEMA.names).withColumns(
            {**metadata_columns, "is_tick": is_tick, "message_value": payload}
        )

    def _enrich(self, messages_df: DataFrame, batch_id: int) -> None:
        ticks_df = enrich(messages_df.filter("is_tick"), F.col("processing_timestamp"))
        flagged_df = ticks_df.withColumns(
            {
                "symbol": display_symbol(),
                "is_alert": exceeds_change_threshold(
                    PRICE_CHANGE_COL, self.alert_percent
                ),
            }
        )
        self.enriched.append(flagged_df, batch_id)

    def _alert(self, messages_df: DataFrame, batch_id: int) -> None:
        self.alerts.append(
            build_alert_lines(messages_df.filter("is_tick"), self.alert_percent),
            batch_id,
        )

    def _pass_through(self, messages_df: DataFrame, batch_id: int) -> None:
        self.passed_through.append(
            messages_df.filter(
                (F.col("topic") == PROCESSED_TOPIC) & F.col("is_object")
            ),
            batch_id,
        )

    def _set_aside(self, messages_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(
            messages_df.filter(F.col("status") != PROCESSED).withColumnRenamed(
                "status", "reason"
            ),
            batch_id,
        )


def run_consumer(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    brokers: str | None = None,
    producer_output: str | None = None,
    group: str = DEFAULT_GROUP,
    reset: str = "latest",
    every_seconds: float = 1,
) -> None:
    """Consume the raw and processed topics until stopped.

    Sources, in order of precedence: Kafka `brokers` (`reset` sets the starting offsets),
    `producer_output` (the producers' shared `output` folder), then the landed message log.
    """
    if brokers:
        stream_df = KafkaTopics(spark, brokers).stream(CONSUMED_TOPICS, reset)
    elif producer_output:
        stream_df = open_topics(Location(spark, producer_output)).stream(
            CONSUMED_TOPICS
        )
    else:
        stream_df = messages.filter_by_topics(
            stream_table(spark, data_dir, "topic_messages")
        )
    wait_for(Consumer(Location(spark, output), group).start(stream_df, every_seconds))


def consumer_enrich_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Consume all available messages on the raw and processed topics, and return the enriched ticks."""
    consumer = Consumer(resolve_work_folder(spark, "consumer", output), group)
    wait_for(
        consumer.start(
            messages.filter_by_topics(stream_table(spark, data_dir, "topic_messages")),
            None,
        )
    )
    return consumer.enriched.read().select(
        *(
            "partition_id",
            "message_offset",
            "message_key",
            "message_timestamp",
            "symbol",
            PRICE_COL,
        ),
        *(
            "price_category",
            "market_cap_category",
            "volatility_24h",
            "volume_market_cap_ratio",
            "is_alert",
        ),
    )


def stream_consumer_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Count processed, failed and malformed messages on all topics, updating the counters after every batch."""

    def decode_statuses(batch_df: DataFrame) -> DataFrame:
        return messages.decode(batch_df).select(
            *POSITION_COLUMNS, "status", "message_timestamp"
        )

    consumer = Consumer(resolve_work_folder(spark, "stats", output))
    stream_df = stream_table(spark, data_dir, "topic_messages")
    wait_for(
        start_deduplicated_stream(
            stream_df, decode_statuses, [consumer.count], consumer.folder, every_seconds
        )
    )
    return _aggregate_counters(consumer.counters.read())


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_seconds: float | None = None,
    alert_percent: float = ALERT_PERCENT,
) -> DataFrame:
    """Append one alert line for each streamed tick whose price moved by more than `alert_percent` in 24 hours."""
    folder = resolve_work_folder(spark, "alerts", output)
    alerts_table = create_message_table(folder / "alerts", ALERT_LINE_SCHEMA)

    def write_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        alerts_table.insert_new(
            messages.deduplicate_messages(
                build_alert_lines(
                    messages.decode_raw_ticks(batch_df, "symbol", PRICE_CHANGE_COL),
                    alert_percent,
                )
            ),
            POSITION_COLUMNS,
        )
        alerts_table.compact()

    wait_for(
        start_stream(
            stream_table(spark, data_dir, "topic_messages"),
            write_alerts,
            folder,
            every_seconds,
        )
    )
    return alerts_table.read().drop("topic")


def stream_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Incrementally update hourly statistics per symbol from the raw topic, including arbitrarily late messages."""
    folder = resolve_work_folder(spark, "rollup", output)
    hourly_table = HourlyTable(folder / "hourly")

    def decode_ticks(batch_df: DataFrame) -> DataFrame:
        event_time = F.coalesce(*EVENT_TIME_COLUMNS).alias("fetch_timestamp")
        return messages.decode_raw_ticks(
            batch_df, "symbol", VOLUME_COL, *EVENT_TIME_COLUMNS
        ).select(*POSITION_COLUMNS, "symbol", event_time, PRICE_COL, VOLUME_COL)

    def upsert_statistics(ticks_df: DataFrame, batch_id: int) -> None:
        hourly_table.add(compute_hourly_statistics(ticks_df), batch_id)

    wait_for(
        start_deduplicated_stream(
            stream_table(spark, data_dir, "topic_messages"),
            decode_ticks,
            [upsert_statistics],
            folder,
            every_seconds,
        )
    )
    return hourly_table.read().select(*HOUR_KEY, *STATISTIC_COLUMNS)


def _aggregate_counters(parts: DataFrame) -> DataFrame:
    sums = {
        name: F.zeroifnull(F.sum(name))
        for name in ("messages_processed", "messages_failed", "invalid_format")
    }
    return parts.agg(
        *(total.alias(name) for name, total in sums.items()),
        success_percent(sums["messages_processed"], sums["messages_failed"]).alias(
            "success_rate"
        ),
        F.max("last_message_time").alias("last_message_time"),
    )
