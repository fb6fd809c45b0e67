"""Publish keyed tick messages and cycle metrics from bulk markets responses."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickspark.files import Location, resolve_work_folder
from tickspark.functions.market import MARKET_CAP_COL, PRICE_COL
from tickspark.operators import messages
from tickspark.schemas import INTEGRAL_TICK_VALUE_SCHEMA
from tickspark.session import cached
from tickspark.settings import CYCLE_SECONDS, METRICS_TOPIC, RAW_TOPIC
from tickspark.sources.tables import stream_table
from tickspark.sources.topics import Topics, open_topics
from tickspark.streaming.runner import start_stream, wait_for

PRODUCER_ID = "markets_producer"


def start_producer(
    responses: DataFrame, topics: Topics, folder: Location, every_seconds: float | None
) -> StreamingQuery:
    """Start a stream that publishes one message per listed coin and one metrics record per non-empty response.

    Failed and empty responses are skipped, so they never stop the stream.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(messages.build_bulk_messages(batch_df)) as ticks_df:
            start_time = time.monotonic()
            topics.publish(RAW_TOPIC, PRODUCER_ID, ticks_df)
            metrics_df = messages.build_cycle_metrics_messages(
                ticks_df, topics.accepts, time.monotonic() - start_time, PRODUCER_ID
            )
            topics.publish(METRICS_TOPIC, PRODUCER_ID, metrics_df)

    return start_stream(responses, publish_batch, folder / "producer", every_seconds)


def run_producer(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    brokers: str | None = None,
    keep_key_order: bool = True,
    every_seconds: float = CYCLE_SECONDS,
) -> None:
    """Publish newly landed markets responses to `brokers` or to topics under `output` until stopped.

    For a Kafka backfill, disable `keep_key_order` to spread high-volume symbols across all tasks and avoid skew.
    """
    folder = Location(spark, output)
    responses = stream_table(spark, data_dir, "feed_responses")
    wait_for(
        start_producer(
            responses,
            open_topics(folder, brokers, keep_key_order),
            folder,
            every_seconds,
        )
    )


def markets_producer_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish all available landed responses and return the decoded messages."""
    folder = resolve_work_folder(spark, "producer", output)
    topics = open_topics(folder)
    wait_for(
        start_producer(
            stream_table(spark, data_dir, "feed_responses"), topics, folder, None
        )
    )
    payload_fields = (
        *(
            PRICE_COL,
            MARKET_CAP_COL,
            "price_change_percentage_1h",
            "distance_from_ath_percent",
        ),
        *("producer_timestamp", "producer_version", "fetch_method"),
    )
    published_df = messages.decode(
        topics.read(RAW_TOPIC, PRODUCER_ID),
        "id",
        *payload_fields,
        schema=INTEGRAL_TICK_VALUE_SCHEMA,
    )
    return published_df.selectExpr(
        "record_id AS response_id",
        "entry_index",
        "topic",
        "message_key",
        "id AS coin_id",
        *payload_fields,
    )
