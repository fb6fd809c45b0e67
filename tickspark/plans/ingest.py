"""Jobs that normalize raw API responses and publish ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.files import resolve_work_folder
from tickspark.functions.market import PRICE_COL
from tickspark.operators import messages, normalize
from tickspark.schemas import INTEGRAL_TICK_VALUE_SCHEMA
from tickspark.settings import INCOMING_FEED, RAW_TOPIC, SINGLE_COIN_FEED
from tickspark.sources.tables import read_table
from tickspark.sources.topics import FolderTopics, Topics, open_topics


def tick_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    brokers: str | None = None,
    keep_key_order: bool = True,
) -> DataFrame:
    """Publish the incoming ticks as JSON keyed by symbol, to `brokers` or under `output`, and return the messages.

    Messages with the same key go to the same partition in record order, unless `keep_key_order` is disabled
    for a Kafka backfill. The `sent_` columns are decoded from the message values, and the sent count is logged.
    """
    topics = open_topics(
        resolve_work_folder(spark, "publish", output), brokers, keep_key_order
    )
    messages_df = messages.build_scheduled_messages(
        read_table(spark, data_dir, "incoming_ticks"), "record_id"
    )
    return messages.decode(
        _publish(topics, INCOMING_FEED, messages_df), "symbol", "name"
    ).select(
        *("record_id", "topic", "partition_id", "message_key", "message_value"),
        F.col("symbol").alias("sent_symbol"),
        F.col("name").alias("sent_name"),
        F.col(PRICE_COL).alias("sent_price"),
    )


def single_coin_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    brokers: str | None = None,
    keep_key_order: bool = True,
) -> DataFrame:
    """Publish selected fields of each single-coin response, and return its send status and published values."""
    responses = read_table(spark, data_dir, "coin_responses")
    topics = open_topics(
        resolve_work_folder(spark, "publish", output), brokers, keep_key_order
    )
    published = _publish(
        topics, SINGLE_COIN_FEED, messages.build_single_coin_messages(responses)
    )
    fields = messages.SINGLE_RECORD_FIELDS
    decoded = messages.decode(
        published, *fields, schema=INTEGRAL_TICK_VALUE_SCHEMA
    ).select("record_id", "message_key", *fields)
    joined = responses.select("response_id").join(
        decoded, F.col("response_id") == F.col("record_id"), "left"
    )
    was_sent = F.col("record_id").isNotNull().alias("sent")
    return joined.select(
        "response_id", was_sent, *decoded.columns[1:]
    ).withColumnRenamed("id", "coin_id")


def coin_detail_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each usable single-coin response into a typed tick with its distance from the all-time high."""
    return normalize.truncate_amounts(
        normalize.coin_ticks(read_table(spark, data_dir, "coin_responses"))
    )


def markets_list_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the bulk markets responses into one typed tick per listed coin."""
    ticks = normalize.parse_market_ticks(
        read_table(spark, data_dir, "feed_responses"), normalize.is_ok_status()
    )
    return ticks.drop("price_change_percentage_1h")


def trending_coins_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the trending responses into one row per listed coin."""
    return normalize.parse_trending_coins(read_table(spark, data_dir, "feed_responses"))


def fear_greed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current fear and greed reading from each sentiment response."""
    return normalize.parse_fear_greed_readings(
        read_table(spark, data_dir, "feed_responses")
    )


def _publish(topics: Topics, producer: str, messages_df: DataFrame) -> DataFrame:
    """Publish to the raw topic and return the sent messages. The Kafka sink does not report assigned partitions."""
    topics.publish(RAW_TOPIC, producer, messages_df)
    if isinstance(topics, FolderTopics):
        return topics.read(RAW_TOPIC, producer)
    metadata_columns = {
        "topic": F.lit(RAW_TOPIC),
        "partition_id": F.lit(None).cast("int"),
    }
    return messages_df.filter(topics.accepts).withColumns(metadata_columns)
