"""Schemas for the input tables and their JSON payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DECIMAL = DecimalType(38, 18)
VARIANT = VariantType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from `bases` followed by `fields`; for duplicate names, the last type takes precedence."""
    base_fields = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in {**base_fields, **fields}.items()
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of `schema`."""
    return build_schema(**{name: schema[name].dataType for name in names})


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema`, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


PRICE_TICKS_SCHEMA = build_schema(
    tick_id=LONG,
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    current_price_usd=DOUBLE,
    market_cap_usd=LONG,
    total_volume_usd=LONG,
    price_change_24h=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    price_change_percentage_7d=DOUBLE,
    price_change_percentage_30d=DOUBLE,
    market_cap_rank=INT,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    max_supply=DOUBLE,
    ath=DOUBLE,
    ath_date=TIMESTAMP,
    atl=DOUBLE,
    atl_date=TIMESTAMP,
    last_updated=TIMESTAMP,
    fetch_timestamp=TIMESTAMP,
    batch_timestamp=TIMESTAMP,
    data_source=STRING,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    market_cap_change_24h=LONG,
    market_cap_change_percentage_24h=DOUBLE,
    fully_diluted_valuation=LONG,
    sparkline_7d=ArrayType(DOUBLE),
)

INCOMING_TICKS_SCHEMA = build_schema(
    record_id=LONG,
    run_id=LONG,
    batch_timestamp=TIMESTAMP,
    coin_id=STRING,
    symbol=STRING,
    name=STRING,
    current_price_usd=DOUBLE,
    market_cap_usd=LONG,
    total_volume_usd=LONG,
    price_change_percentage_24h=DOUBLE,
    market_cap_rank=INT,
    ath=DOUBLE,
    ath_date=STRING,
    atl=DOUBLE,
    atl_date=STRING,
    last_updated=STRING,
    fetch_timestamp=STRING,
    data_source=STRING,
)

_RESPONSE_SCHEMA = build_schema(
    response_id=LONG,
    fetch_timestamp=TIMESTAMP,
    data_source=STRING,
    http_status=INT,
    body=STRING,
)
COIN_RESPONSES_SCHEMA = build_schema(_RESPONSE_SCHEMA, run_id=LONG, coin_id=STRING)
FEED_RESPONSES_SCHEMA = build_schema(_RESPONSE_SCHEMA, endpoint=STRING)

MESSAGE_POSITION_SCHEMA = build_schema(
    topic=STRING, partition_id=INT, message_offset=LONG
)
TOPIC_MESSAGES_SCHEMA = build_schema(
    MESSAGE_POSITION_SCHEMA,
    message_key=STRING,
    message_value=STRING,
    message_timestamp=TIMESTAMP,
)

CONSUMER_COMMITS_SCHEMA = build_schema(
    commit_id=LONG,
    consumer_group=STRING,
    topic=STRING,
    partition_id=INT,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

SEND_LOG_SCHEMA = build_schema(
    send_id=LONG,
    cycle_id=LONG,
    producer_id=STRING,
    topic=STRING,
    message_key=STRING,
    sent_at=TIMESTAMP,
    outcome=STRING,
)

TASK_ATTEMPTS_SCHEMA = build_schema(
    attempt_id=LONG,
    run_id=LONG,
    run_timestamp=TIMESTAMP,
    task=STRING,
    try_number=INT,
    state=STRING,
    record_count=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)

RUN_METRICS_SCHEMA = build_schema(
    metric_id=LONG,
    run_timestamp=TIMESTAMP,
    messages_sent=LONG,
    records_stored=LONG,
    records_uploaded=LONG,
    upload_status=STRING,
)

MARKET_OVERVIEWS_SCHEMA = build_schema(
    overview_id=LONG,
    fetch_timestamp=TIMESTAMP,
    data_source=STRING,
    total_market_cap_usd=DOUBLE,
    total_volume_24h_usd=DOUBLE,
    bitcoin_dominance_percentage=DOUBLE,
    ethereum_dominance_percentage=DOUBLE,
    active_cryptocurrencies=INT,
    markets=INT,
    market_cap_change_percentage_24h=DOUBLE,
)

BUCKET_OBJECTS_SCHEMA = build_schema(
    object_key=STRING, size_bytes=LONG, last_modified=TIMESTAMP, etag=STRING
)

JOB_SETTINGS_SCHEMA = build_schema(
    settings_id=STRING,
    data_retention_days=INT,
    price_change_24h_percent=DOUBLE,
    volume_spike_multiplier=DOUBLE,
    market_cap_change_percent=DOUBLE,
    supported_coins=ArrayType(STRING),
)

TABLE_SCHEMAS = {
    "price_ticks": PRICE_TICKS_SCHEMA,
    "incoming_ticks": INCOMING_TICKS_SCHEMA,
    "coin_responses": COIN_RESPONSES_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "consumer_commits": CONSUMER_COMMITS_SCHEMA,
    "send_log": SEND_LOG_SCHEMA,
    "task_attempts": TASK_ATTEMPTS_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
    "market_overviews": MARKET_OVERVIEWS_SCHEMA,
    "bucket_objects": BUCKET_OBJECTS_SCHEMA,
    "job_settings": JOB_SETTINGS_SCHEMA,
}

# Market data API response schemas: only the fields that are read, using the API's field names.
_SPARKLINE_SCHEMA = build_schema(price=ArrayType(DOUBLE))

COIN_BODY_SCHEMA = build_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    market_cap_rank=INT,
    last_updated=TIMESTAMP,
    market_data=build_schema(
        current_price=build_schema(usd=DOUBLE),
        market_cap=build_schema(usd=DECIMAL),
        total_volume=build_schema(usd=DECIMAL),
        price_change_24h=DOUBLE,
        price_change_percentage_24h=DOUBLE,
        price_change_percentage_7d=DOUBLE,
        price_change_percentage_30d=DOUBLE,
        circulating_supply=DOUBLE,
        total_supply=DOUBLE,
        max_supply=DOUBLE,
        ath=build_schema(usd=DOUBLE),
        ath_date=build_schema(usd=TIMESTAMP),
        atl=build_schema(usd=DOUBLE),
        atl_date=build_schema(usd=TIMESTAMP),
        sparkline_7d=_SPARKLINE_SCHEMA,
        sparkline_in_7d=_SPARKLINE_SCHEMA,
    ),
)

BRIEF_COIN_BODY_SCHEMA = build_schema(
    select_fields(COIN_BODY_SCHEMA, "id", "symbol", "name"),
    market_data=select_fields(
        COIN_BODY_SCHEMA["market_data"].dataType, "current_price", "market_cap"
    ),
)

MARKETS_ENTRY_SCHEMA = build_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price=DOUBLE,
    market_cap=LONG,
    market_cap_rank=INT,
    fully_diluted_valuation=LONG,
    total_volume=LONG,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_percentage_1h_in_currency=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    price_change_percentage_7d_in_currency=DOUBLE,
    price_change_percentage_30d_in_currency=DOUBLE,
    market_cap_change_24h=LONG,
    market_cap_change_percentage_24h=DOUBLE,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    max_supply=DOUBLE,
    ath=DOUBLE,
    ath_change_percentage=DOUBLE,
    ath_date=TIMESTAMP,
    atl=DOUBLE,
    atl_change_percentage=DOUBLE,
    atl_date=TIMESTAMP,
    last_updated=TIMESTAMP,
    sparkline_in_7d=_SPARKLINE_SCHEMA,
)

GLOBAL_DATA_SCHEMA = build_schema(
    total_market_cap=build_schema(usd=DOUBLE),
    total_volume=build_schema(usd=DOUBLE),
    market_cap_percentage=build_schema(btc=DOUBLE, eth=DOUBLE),
    active_cryptocurrencies=INT,
    markets=INT,
    market_cap_change_percentage_24h_usd=DOUBLE,
)

TRENDING_ENTRY_SCHEMA = build_schema(
    item=build_schema(
        id=STRING, name=STRING, symbol=STRING, market_cap_rank=INT, score=INT
    )
)

FEAR_GREED_ENTRY_SCHEMA = build_schema(
    value=VARIANT, value_classification=STRING, timestamp=STRING
)

# Union of the fields in the single, bulk and scheduled tick message formats.
TICK_VALUE_SCHEMA = build_schema(
    id=STRING,
    symbol=STRING,
    name=STRING,
    current_price_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    total_volume_usd=DOUBLE,
    market_cap_rank=INT,
    fully_diluted_valuation=LONG,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_percentage_1h=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    price_change_percentage_7d=DOUBLE,
    price_change_percentage_30d=DOUBLE,
    market_cap_change_24h=LONG,
    market_cap_change_percentage_24h=DOUBLE,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    max_supply=DOUBLE,
    ath=DOUBLE,
    ath_change_percentage=DOUBLE,
    ath_date=TIMESTAMP,
    atl=DOUBLE,
    atl_change_percentage=DOUBLE,
    atl_date=TIMESTAMP,
    distance_from_ath_percent=DOUBLE,
    last_updated=TIMESTAMP,
    sparkline_7d=ArrayType(DOUBLE),
    data_source=STRING,
    fetch_method=STRING,
    producer_version=STRING,
    fetch_timestamp=TIMESTAMP,
    producer_timestamp=TIMESTAMP,
    response_id=LONG,
    entry_index=INT,
)

# For consumers that store market caps and volumes as integers.
INTEGRAL_TICK_VALUE_SCHEMA = build_schema(
    TICK_VALUE_SCHEMA, market_cap_usd=LONG, total_volume_usd=LONG
)
