"""Parse raw API responses into flat, typed rows.

Failed requests and malformed bodies produce no rows. Fields in a parsable body are not validated;
missing fields and fields of the wrong type become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickspark import schemas
from tickspark.functions.market import (
    MARKET_CAP_COL,
    PRICE_COL,
    VOLUME_COL,
    distance_from_ath,
)
from tickspark.operators.json_documents import (
    explode_json_array,
    extract_json_path,
    parse_json_object,
)

_PROVENANCE_COLUMNS = ("data_source", "fetch_timestamp")


def is_ok_status() -> Column:
    """Match HTTP 200, the only status the scheduled jobs accept."""
    return F.col("http_status") == 200


def is_non_error_status() -> Column:
    """Match HTTP statuses below 400, all of which the producer accepts."""
    return F.col("http_status") < 400


def parse_coin_responses(
    responses: DataFrame, schema: StructType = schemas.COIN_BODY_SCHEMA
) -> DataFrame:
    """Parse each single-coin response and add an `is_usable` flag for whether it can produce a tick."""
    parsed = parse_json_object(responses, "body", schema)
    is_usable = (
        is_ok_status() & F.col("is_object") & ~F.col("body").rlike(r"^\s*\{\s*\}")
    )
    return parsed.withColumns(
        {
            "symbol": _normalize_symbol(),
            "is_usable": F.coalesce(is_usable, F.lit(False)),
        }
    )


def coin_ticks(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one tick per usable single-coin response, including the response's `passthrough_cols`.

    Market cap and volume are not truncated yet, so validation can catch values between -1 and 0.
    """
    usable_responses = parse_coin_responses(responses.filter(is_ok_status())).filter(
        "is_usable"
    )
    ticks = usable_responses.select(
        "response_id",
        *passthrough_cols,
        F.col("id").alias("coin_id"),
        "symbol",
        "name",
        F.col("market_data.current_price.usd").alias(PRICE_COL),
        F.col("market_data.market_cap.usd").alias(MARKET_CAP_COL),
        F.col("market_data.total_volume.usd").alias(VOLUME_COL),
        "market_data.price_change_24h",
        *(
            f"market_data.price_change_percentage_{period}"
            for period in ("24h", "7d", "30d")
        ),
        "market_cap_rank",
        *(
            f"market_data.{supply_type}_supply"
            for supply_type in ("circulating", "total", "max")
        ),
        *(
            F.col(f"market_data.{name}.usd").alias(name)
            for name in ("ath", "ath_date", "atl", "atl_date")
        ),
        "last_updated",
        *_PROVENANCE_COLUMNS,
        _sparkline(
            "market_data.sparkline_7d.price", "market_data.sparkline_in_7d.price"
        ).alias("sparkline_7d"),
    )
    return ticks.withColumn("distance_from_ath_percent", distance_from_ath())


def truncate_amounts(ticks: DataFrame) -> DataFrame:
    """Truncate market cap and volume, which are stored and published as whole dollars."""
    return ticks.withColumns(
        {name: F.col(name).try_cast("bigint") for name in (MARKET_CAP_COL, VOLUME_COL)}
    )


def parse_market_ticks(responses: DataFrame, status_filter: Column) -> DataFrame:
    """Return one tick per coin in each bulk markets response that matches `status_filter`."""
    market_responses = _filter_responses(responses, "markets", status_filter)
    field_names = schemas.MARKETS_ENTRY_SCHEMA.names
    column_mapping = {
        "id": "coin_id",
        "current_price": PRICE_COL,
        "market_cap": MARKET_CAP_COL,
        "total_volume": VOLUME_COL,
        "sparkline_in_7d": "sparkline_7d",
        **{
            name: name.removesuffix("_in_currency")
            for name in field_names
            if name.endswith("_in_currency")
        },
    }
    return (
        explode_json_array(market_responses, "body", schemas.MARKETS_ENTRY_SCHEMA)
        .withColumns(
            {
                "symbol": _normalize_symbol(),
                "sparkline_in_7d": _sparkline("sparkline_in_7d.price"),
            }
        )
        .select("response_id", "entry_index", *field_names, *_PROVENANCE_COLUMNS)
        .withColumnsRenamed(column_mapping)
    )


def market_overviews(responses: DataFrame) -> DataFrame:
    """Return one global market snapshot per response that has a `data` object."""
    payloads = extract_json_path(
        _filter_responses(responses, "global", is_ok_status()), "body", "data"
    )
    return (
        parse_json_object(payloads, "body", schemas.GLOBAL_DATA_SCHEMA)
        .filter("is_object")
        .select(
            "response_id",
            "fetch_timestamp",
            "data_source",
            F.col("total_market_cap.usd").alias("total_market_cap_usd"),
            F.col("total_volume.usd").alias("total_volume_24h_usd"),
            F.col("market_cap_percentage.btc").alias("bitcoin_dominance_percentage"),
            F.col("market_cap_percentage.eth").alias("ethereum_dominance_percentage"),
            "active_cryptocurrencies",
            "markets",
            F.col("market_cap_change_percentage_24h_usd").alias(
                "market_cap_change_percentage_24h"
            ),
        )
    )


def parse_trending_coins(responses: DataFrame) -> DataFrame:
    """Return one row per trending list entry, preserving symbol case and defaulting missing scores to 0."""
    trending_responses = _filter_responses(responses, "trending", is_ok_status())
    return explode_json_array(
        trending_responses, "body", schemas.TRENDING_ENTRY_SCHEMA, "coins"
    ).select(
        "response_id",
        "entry_index",
        F.col("item.id").alias("coin_id"),
        "item.name",
        "item.symbol",
        "item.market_cap_rank",
        F.zeroifnull("item.score").alias("trending_score"),
        *_PROVENANCE_COLUMNS,
    )


def extract_trending_mentions(responses: DataFrame) -> DataFrame:
    """Extract the coin IDs from each trending response, even if other entries in its list are malformed."""
    parsed = parse_json_object(
        _filter_responses(responses, "trending", is_ok_status()),
        "body",
        schemas.build_schema(coins=schemas.VARIANT),
    )
    entries = parsed.withColumn(
        "entry", F.explode(F.col("coins").try_cast("array<variant>"))
    )
    coin_id = F.try_variant_get("entry", "$.item.id", "variant")
    valid_entries = entries.filter(F.schema_of_variant(coin_id) == "STRING")
    return valid_entries.select(
        "response_id", "fetch_timestamp", coin_id.cast("string").alias("coin_id")
    )


def parse_fear_greed_readings(
    responses: DataFrame, text_only: bool = False
) -> DataFrame:
    """Return the latest reading from each fear and greed response.

    The API returns the index as an integer string. Unless `text_only` is set, a JSON integer is also
    accepted and a missing index defaults to 0. Readings with any other value are dropped.
    """
    entries = extract_json_path(
        _filter_responses(responses, "fear_greed", is_ok_status()),
        "body",
        "data",
        "$[0]",
    )
    latest_entries = parse_json_object(
        entries, "body", schemas.FEAR_GREED_ENTRY_SCHEMA
    ).filter("is_object")
    value_str = F.col("value").cast("string")
    value = F.when(value_str.isNull(), 0).when(
        value_str.rlike(r"^[+-]?\d+\z"), value_str.try_cast("int")
    )
    if text_only:
        latest_entries = latest_entries.filter(F.schema_of_variant("value") == "STRING")
    readings = latest_entries.select(
        "response_id",
        value.alias("fear_greed_value"),
        F.col("value_classification").alias("fear_greed_classification"),
        F.col("timestamp").alias("index_timestamp"),
        *_PROVENANCE_COLUMNS,
    )
    return readings.filter(F.col("fear_greed_value").isNotNull())


def _filter_responses(
    responses: DataFrame, endpoint: str, status_filter: Column
) -> DataFrame:
    return responses.filter((F.col("endpoint") == endpoint) & status_filter)


def _normalize_symbol() -> Column:
    return F.upper(F.coalesce("symbol", F.lit("")))


def _sparkline(*candidate_cols: str) -> Column:
    return F.coalesce(*candidate_cols, F.array().cast("array<double>"))
