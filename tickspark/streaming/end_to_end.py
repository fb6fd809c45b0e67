"""End-to-end producer and consumer pipelines, with per-symbol totals to verify that no messages are lost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickspark.files import resolve_work_folder
from tickspark.functions.market import (
    PRICE_CHANGE_COL,
    PRICE_COL,
    PRICE_CATEGORIES,
    exceeds_change_threshold,
)
from tickspark.functions.ordering import newest_first, composite_key
from tickspark.operators import messages
from tickspark.schemas import DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from tickspark.settings import (
    CONSUMED_TOPICS,
    INCOMING_FEED,
    RAW_TOPIC,
    SINGLE_COIN_FEED,
)
from tickspark.sources.tables import read_table, stream_table
from tickspark.sources.topics import open_topics
from tickspark.sources.versioned import VersionedTable
from tickspark.streaming.consumer import Consumer
from tickspark.streaming.producer import start_producer
from tickspark.streaming.runner import wait_for

_COUNT_COLUMNS = ("published", "processed", "failed", "alerts")
_QUOTE_SCHEMA = build_schema(
    current_price_usd=DOUBLE,
    producer_timestamp=TIMESTAMP,
    response_id=LONG,
    entry_index=INT,
)
_SYMBOL_TOTALS_SCHEMA = build_schema(
    symbol=STRING, **dict.fromkeys(_COUNT_COLUMNS, LONG), quote=_QUOTE_SCHEMA
)
_PRODUCER_TOTALS_SCHEMA = build_schema(
    producer=STRING, symbol=STRING, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


def producer_to_consumer_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Publish the markets responses, consume them, and return message counts and the latest price per symbol.

    The producer and consumer share only the topics under `output`, and each resumes from its own checkpoint.
    """
    folder = resolve_work_folder(spark, "end-to-end", output)
    topics = open_topics(folder)
    consumer = Consumer(folder / "consumer")
    totals_table = VersionedTable(
        consumer.folder / "symbol_totals", _SYMBOL_TOTALS_SCHEMA
    )

    def update_totals(messages_df: DataFrame, batch_id: int) -> None:
        quote = F.when(F.col("is_tick"), F.struct(*_QUOTE_SCHEMA.names)).alias("quote")
        totals_table.merge(
            messages_df.select("symbol", *_build_count_increments(consumer), quote),
            _aggregate_by_symbol,
            batch_id,
        )

    def start_consumer() -> StreamingQuery:
        return consumer.start(
            topics.stream(CONSUMED_TOPICS), every_seconds, update_totals
        )

    producer_query = start_producer(
        stream_table(spark, data_dir, "feed_responses"), topics, folder, every_seconds
    )
    if every_seconds is None:
        wait_for(producer_query)
        wait_for(start_consumer())
    else:
        wait_for(producer_query, start_consumer())
    return totals_table.read().select(
        "symbol",
        *_COUNT_COLUMNS,
        F.col(f"quote.{PRICE_COL}").alias("last_price"),
        PRICE_CATEGORIES.of(f"quote.{PRICE_COL}").alias("last_price_category"),
    )


def all_producers_to_consumer(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish from the scheduled, bulk and single-coin producers to one raw topic, then consume all available messages.

    Returns the consumed, processed, failed and alert counts per producer and symbol. On a rerun with
    the same `output`, the producers and the consumer process only new data.
    """
    folder = resolve_work_folder(spark, "end-to-end", output)
    topics = open_topics(folder)
    consumer = Consumer(folder / "consumer")
    incoming_ticks_df, coin_responses_df = (
        read_table(spark, data_dir, name)
        for name in ("incoming_ticks", "coin_responses")
    )
    topics.publish(
        RAW_TOPIC,
        INCOMING_FEED,
        messages.build_scheduled_messages(incoming_ticks_df, "record_id"),
    )
    topics.publish(
        RAW_TOPIC,
        SINGLE_COIN_FEED,
        messages.build_single_coin_messages(coin_responses_df),
    )
    wait_for(
        start_producer(
            stream_table(spark, data_dir, "feed_responses"), topics, folder, None
        )
    )

    totals_table = VersionedTable(
        consumer.folder / "producer_totals", _PRODUCER_TOTALS_SCHEMA
    )
    fetch_method = F.col("fetch_method")
    producer_type = (
        F.when(fetch_method == "bulk_api", "bulk")
        .when(fetch_method == "single_api", "single")
        .otherwise("scheduled")
    )
    group_keys = (
        producer_type.alias("producer"),
        F.coalesce("symbol", F.lit("")).alias("symbol"),
    )

    def update_totals(messages_df: DataFrame, batch_id: int) -> None:
        increments_df = messages_df.select(
            *group_keys, *_build_count_increments(consumer)
        )
        totals_table.merge(
            increments_df,
            lambda parts: parts.groupBy("producer", "symbol").agg(*_sum_counts()),
            batch_id,
        )

    wait_for(consumer.start(topics.stream(CONSUMED_TOPICS), None, update_totals))
    return totals_table.read().withColumnRenamed("published", "consumed")


def _build_count_increments(consumer: Consumer) -> list[Column]:
    """Return the per-message increment expression for each count column."""
    is_tick = F.col("is_tick")
    increments = (
        F.lit(1),
        is_tick,
        ~is_tick,
        is_tick & exceeds_change_threshold(PRICE_CHANGE_COL, consumer.alert_percent),
    )
    return [
        increment.alias(name) for name, increment in zip(_COUNT_COLUMNS, increments)
    ]


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _aggregate_by_symbol(parts: DataFrame) -> DataFrame:
    sort_keys = newest_first(
        "quote.producer_timestamp", "quote.response_id", "quote.entry_index"
    )
    return parts.groupBy("symbol").agg(
        *_sum_counts(), F.min_by("quote", composite_key(sort_keys)).alias("quote")
    )
