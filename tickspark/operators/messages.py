"""Serialization of ticks to and from keyed JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickspark.functions.market import (
    MARKET_CAP_COL,
    PRICE_CHANGE_COL,
    PRICE_COL,
    VOLUME_COL,
    distance_from_ath,
    is_reported,
    success_percent,
)
from tickspark.functions.ordering import Keys, as_column
from tickspark.functions.times import JSON_TIME_OPTIONS
from tickspark.operators import normalize
from tickspark.operators.json_documents import parse_json_object
from tickspark.schemas import (
    BRIEF_COIN_BODY_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    TICK_VALUE_SCHEMA,
    INTEGRAL_TICK_VALUE_SCHEMA,
    select_fields,
)
from tickspark.settings import CONSUMED_TOPICS, FORMAT_VERSION, RAW_TOPIC

POSITION_COLUMNS = MESSAGE_POSITION_SCHEMA.names

PROCESSED = "processed"
INVALID_FORMAT = "invalid_format"
UNKNOWN_TOPIC = "unknown_topic"
MISSING_PRICE = "missing_price"

# Event time columns used by the different record formats, in order of precedence.
EVENT_TIME_COLUMNS = ("fetch_timestamp", "producer_timestamp")
SINGLE_RECORD_FIELDS = (
    "id",
    "symbol",
    "name",
    PRICE_COL,
    MARKET_CAP_COL,
    "producer_timestamp",
    "data_source",
    "fetch_method",
)


def encode(
    df: DataFrame,
    members: Keys,
    key: Column | str,
    timestamp_col: str,
    record_id_col: str,
) -> DataFrame:
    """Serialize each record as an outgoing JSON message. Empty keys become null.

    Messages are identified and ordered by `record_id_col`, plus `entry_index` for records exploded from an array.
    """
    entry_index = F.col("entry_index") if "entry_index" in df.columns else F.lit(0)
    return df.select(
        F.col(record_id_col).alias("record_id"),
        entry_index.alias("entry_index"),
        F.nullif(as_column(key), F.lit("")).alias("message_key"),
        F.to_json(
            F.struct(*members), {**JSON_TIME_OPTIONS, "ignoreNullFields": "false"}
        ).alias("message_value"),
        F.col(timestamp_col).alias("message_timestamp"),
    )


def build_scheduled_messages(ticks: DataFrame, record_id_col: str) -> DataFrame:
    """Build one message per tick for a scheduled run, adding the publish timestamp, source and version."""
    excluded_cols = (record_id_col, "run_id", "batch_timestamp", "coin_id")
    payload_fields = [
        F.col("coin_id").alias("id"),
        *(name for name in ticks.columns if name not in excluded_cols),
        F.col("batch_timestamp").alias("publish_timestamp"),
        F.lit("scheduled_run").alias("publish_source"),
        F.lit(FORMAT_VERSION).alias("publish_version"),
    ]
    return encode(
        ticks,
        payload_fields,
        F.coalesce("symbol", F.lit("unknown")),
        "batch_timestamp",
        record_id_col,
    )


def build_single_coin_messages(responses: DataFrame) -> DataFrame:
    """Build a message with the reduced field set for each single-coin response containing a valid JSON object."""
    parsed_df = normalize.parse_coin_responses(
        responses.filter(normalize.is_non_error_status()), BRIEF_COIN_BODY_SCHEMA
    )
    records_df = parsed_df.filter("is_object").withColumns(
        {
            PRICE_COL: F.col("market_data.current_price.usd"),
            MARKET_CAP_COL: F.col("market_data.market_cap.usd").try_cast("bigint"),
            "producer_timestamp": F.col("fetch_timestamp"),
            "data_source": F.lit("main_single"),
            "fetch_method": F.lit("single_api"),
        }
    )
    return encode(
        records_df, SINGLE_RECORD_FIELDS, "symbol", "producer_timestamp", "response_id"
    )


def build_bulk_messages(responses: DataFrame) -> DataFrame:
    """Build a message with the full record for each coin in the bulk markets responses."""
    records_df = (
        normalize.parse_market_ticks(responses, normalize.is_non_error_status())
        .withColumnsRenamed({"coin_id": "id", "fetch_timestamp": "producer_timestamp"})
        .withColumns(
            {
                "distance_from_ath_percent": distance_from_ath(),
                "producer_version": F.lit(FORMAT_VERSION),
                "fetch_method": F.lit("bulk_api"),
            }
        )
    )
    return encode(
        records_df, records_df.columns, "symbol", "producer_timestamp", "response_id"
    )


def build_cycle_metrics_messages(
    bulk_messages: DataFrame, was_sent: Column, publish_seconds: float, producer_id: str
) -> DataFrame:
    """Build one metrics message per response in `bulk_messages`. `publish_seconds` covers the whole batch."""
    cycle_counts_df = bulk_messages.groupBy(
        F.col("record_id").alias("iteration"),
        F.col("message_timestamp").alias("timestamp"),
    ).agg(
        F.count("*").alias("records_fetched"),
        F.count_if(was_sent).alias("records_sent"),
        F.count_if(~was_sent).alias("records_failed"),
    )
    metrics_df = cycle_counts_df.withColumns(
        {
            "fetch_time_seconds": F.lit(publish_seconds),
            "success_rate": success_percent("records_sent", "records_failed"),
            "producer_id": F.lit(producer_id),
            "topic": F.lit(RAW_TOPIC),
        }
    )
    return encode(
        metrics_df,
        metrics_df.columns,
        F.lit("producer_metrics"),
        "timestamp",
        "iteration",
    )


def filter_by_topics(
    messages: DataFrame, topics: Sequence[str] = CONSUMED_TOPICS
) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages. They are exact duplicates, so select the required columns first to shuffle less data."""
    return messages.dropDuplicates(POSITION_COLUMNS)


def decode(
    messages: DataFrame, *members: str, schema: StructType = TICK_VALUE_SCHEMA
) -> DataFrame:
    """Parse the price and the fields in `members` from each message value, and add the consumer's `status`.

    A valid message is a JSON object on a known topic. Messages on the raw topic also require a price.
    """
    status = (
        F.when(~F.col("is_object"), INVALID_FORMAT)
        .when(~F.col("topic").isin(*CONSUMED_TOPICS), UNKNOWN_TOPIC)
        .when((F.col("topic") == RAW_TOPIC) & ~is_reported(PRICE_COL), MISSING_PRICE)
        .otherwise(PROCESSED)
    )
    return parse_json_object(
        messages, "message_value", select_fields(schema, PRICE_COL, *members)
    ).withColumn("status", status)


def decode_raw_ticks(
    messages: DataFrame, *members: str, schema: StructType = TICK_VALUE_SCHEMA
) -> DataFrame:
    """Decode messages from the raw topic and return those that pass consumer validation."""
    return decode(
        filter_by_topics(messages, [RAW_TOPIC]), *members, schema=schema
    ).filter(is_reported(PRICE_COL))


def get_dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages the consumer cannot process, with their original payload and the failure `reason`."""
    failed_df = decode(messages).filter(F.col("status") != PROCESSED)
    reason = F.col("status").alias("reason")
    return deduplicate_messages(
        failed_df.select(
            *POSITION_COLUMNS,
            reason,
            "message_key",
            "message_value",
            "message_timestamp"
        )
    )


def parse_replayed_ticks(messages: DataFrame) -> DataFrame:
    """Parse each valid raw message into one typed row, regardless of record format."""
    fields = (
        "symbol",
        PRICE_COL,
        MARKET_CAP_COL,
        VOLUME_COL,
        PRICE_CHANGE_COL,
        "data_source",
        "fetch_method",
    )
    observed_at = F.coalesce(*EVENT_TIME_COLUMNS, "message_timestamp").alias(
        "observed_at"
    )
    ticks = decode_raw_ticks(
        messages, *fields, *EVENT_TIME_COLUMNS, schema=INTEGRAL_TICK_VALUE_SCHEMA
    )
    return deduplicate_messages(
        ticks.select(*POSITION_COLUMNS, *fields, observed_at)
    ).drop("topic")
