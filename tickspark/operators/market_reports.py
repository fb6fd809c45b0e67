"""Reports on the current market state: latest prices, top movers, market summary and dashboard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.market import (
    MARKET_CAP_COL,
    PRICE_CHANGE_COL,
    PRICE_COL,
    VOLUME_COL,
    LabeledBins,
    run_success_rate,
)
from tickspark.functions.ordering import newest_first
from tickspark.operators.keyed import (
    first_per_key,
    union_by_name,
    rank_top_n,
    with_global_rank,
)
from tickspark.operators.ticks import filter_series_ticks

RANK = "market_cap_rank"

# Gauge colours with their exclusive upper bounds, in percent.
DOMINANCE_BANDS = LabeledBins({"red": 40, "yellow": 50}, "green")
SUCCESS_BANDS = LabeledBins({"red": 80, "yellow": 95}, "green")

_QUOTE_COLUMNS = (
    "tick_id",
    "name",
    PRICE_COL,
    MARKET_CAP_COL,
    VOLUME_COL,
    PRICE_CHANGE_COL,
    RANK,
    "fetch_timestamp",
    "data_source",
)


def get_latest_ticks(ticks: DataFrame, *columns: str) -> DataFrame:
    """Return `symbol` and `columns` from each symbol's latest tick. Nulls are not forward-filled.

    Ties are broken by earliest ingestion: lowest `load_number` (if present), then lowest `tick_id`.
    """
    tiebreaker_cols = [
        name for name in ("load_number", "tick_id") if name in ticks.columns
    ]
    projected_df = ticks.select(
        *dict.fromkeys(("symbol", "fetch_timestamp", *tiebreaker_cols, *columns))
    )
    return first_per_key(
        projected_df, ["symbol"], newest_first("fetch_timestamp", *tiebreaker_cols)
    ).select("symbol", *columns)


def get_latest_quotes(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each symbol, unsorted."""
    return get_latest_ticks(filter_series_ticks(ticks), *_QUOTE_COLUMNS)


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each symbol, sorted by market cap rank."""
    return get_latest_quotes(ticks).orderBy(RANK, "symbol")


def get_latest_prices_for_symbols(
    ticks: DataFrame, symbols: Sequence[str] | None, limit: int
) -> DataFrame:
    """Return the latest tick for up to `limit` of the requested symbols.

    `symbols` are uppercased before matching. If empty or None, no symbol filter is applied.
    """
    if symbols:
        ticks = ticks.filter(
            F.col("symbol").isin(sorted({symbol.upper() for symbol in symbols}))
        )
    return (
        get_latest_ticks(filter_series_ticks(ticks), *_QUOTE_COLUMNS)
        .orderBy("symbol")
        .limit(limit)
    )


def price_history(ticks: DataFrame, symbol: str, since: datetime) -> DataFrame:
    """Return all ticks for `symbol` at or after `since`, numbered in chronological order."""
    columns = (
        "symbol",
        "fetch_timestamp",
        "data_source",
        PRICE_COL,
        MARKET_CAP_COL,
        VOLUME_COL,
        PRICE_CHANGE_COL,
    )
    history_df = ticks.filter(
        (F.col("symbol") == symbol.upper()) & (F.col("fetch_timestamp") >= since)
    )
    ranked_df = with_global_rank(
        history_df.select("tick_id", *columns), ["fetch_timestamp", "tick_id"]
    )
    return ranked_df.select("tick_id", "place", *columns)


def top_movers(ticks: DataFrame, limit: int = 20) -> DataFrame:
    """Return the symbols whose latest tick has the largest absolute 24-hour price change."""
    return _rank_largest_moves(
        get_latest_ticks(
            filter_series_ticks(ticks),
            "name",
            PRICE_COL,
            PRICE_CHANGE_COL,
            MARKET_CAP_COL,
            RANK,
            "fetch_timestamp",
        ),
        limit,
    )


def get_gainers_and_losers(ticks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top gainers and losers among the latest ticks, excluding unchanged symbols."""
    latest_df = get_latest_ticks(
        filter_series_ticks(ticks),
        "name",
        PRICE_COL,
        PRICE_CHANGE_COL,
        "fetch_timestamp",
    )
    gainers_df, losers_df = (
        _rank_largest_moves(latest_df.filter(condition), limit).select(
            F.lit(side).alias("side"), "*"
        )
        for side, condition in (
            ("gainer", F.col(PRICE_CHANGE_COL) > 0),
            ("loser", F.col(PRICE_CHANGE_COL) < 0),
        )
    )
    return gainers_df.unionByName(losers_df)


def get_latest_overview(overviews: DataFrame) -> DataFrame:
    timestamped_df = overviews.filter(F.col("fetch_timestamp").isNotNull())
    return timestamped_df.orderBy(
        *newest_first("fetch_timestamp", "overview_id")
    ).limit(1)


def market_summary(ticks: DataFrame, overviews: DataFrame, now: datetime) -> DataFrame:
    """Build a single-row market summary.

    Includes the distinct symbol count, the latest overview, and aggregates over the latest ticks
    that have a non-null price change.
    """
    latest_df = get_latest_ticks(
        ticks.filter(F.col("symbol").isNotNull()),
        "fetch_timestamp",
        PRICE_CHANGE_COL,
        MARKET_CAP_COL,
        VOLUME_COL,
    )
    is_included = (
        F.col("fetch_timestamp").isNotNull() & F.col(PRICE_CHANGE_COL).isNotNull()
    )
    # Union the overview as an extra row so that either input can be empty.
    return union_by_name(latest_df, get_latest_overview(overviews)).agg(
        F.count("symbol").alias("symbols_tracked"),
        F.max("total_market_cap_usd").alias("global_market_cap_usd"),
        F.max("total_volume_24h_usd").alias("global_volume_24h_usd"),
        F.max("bitcoin_dominance_percentage").alias("bitcoin_dominance"),
        F.max("market_cap_change_percentage_24h").alias("market_cap_change_24h"),
        F.avg(F.when(is_included, F.col(PRICE_CHANGE_COL))).alias(
            "average_price_change_24h"
        ),
        F.sum(F.when(is_included, F.zeroifnull(MARKET_CAP_COL))).alias(
            "tracked_total_market_cap"
        ),
        F.sum(F.when(is_included, F.zeroifnull(VOLUME_COL))).alias(
            "tracked_total_volume"
        ),
        F.lit(now).alias("last_updated"),
    )


def build_dashboard_panels(
    ticks: DataFrame, overviews: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Build the rows for all six dashboard panels in a single pass over the ticks.

    Each row holds its primary metric in `panel_value`. Coin panels also include name, price, change
    and rank; run panels include three record counts; and the two gauges include a colour `band`.
    """
    latest_df = get_latest_ticks(
        filter_series_ticks(ticks),
        "fetch_timestamp",
        "name",
        PRICE_COL,
        PRICE_CHANGE_COL,
        RANK,
    )
    top_ranked_df = rank_top_n(latest_df, [RANK, "symbol"], 10).selectExpr(
        "*", "'top_ranked' AS panel", f"{PRICE_COL} AS panel_value"
    )
    top_movers_df = _rank_largest_moves(latest_df, 5).selectExpr(
        "*", "'top_movers' AS panel", f"{PRICE_CHANGE_COL} AS panel_value"
    )
    market_panels_df = get_latest_overview(overviews).selectExpr(
        "1 AS place",
        "fetch_timestamp",
        "stack(2, 'total_market_cap', total_market_cap_usd, 'dominance', bitcoin_dominance_percentage)"
        " AS (panel, panel_value)",
    )
    timestamped_runs_df = metrics.filter(F.col("run_timestamp").isNotNull())
    run_panels_df = rank_top_n(
        timestamped_runs_df, newest_first("run_timestamp", "metric_id"), 10
    ).select(
        "*",
        F.expr(
            "explode(IF(place = 1, array('timeline', 'success_rate'), array('timeline'))) AS panel"
        ),
        run_success_rate().alias("panel_value"),
    )
    band = F.when(
        F.col("panel") == "dominance", DOMINANCE_BANDS.of("panel_value")
    ).when(F.col("panel") == "success_rate", SUCCESS_BANDS.of("panel_value"))
    return union_by_name(
        top_ranked_df, top_movers_df, market_panels_df, run_panels_df
    ).select(
        *("panel", "place", "symbol"),
        F.coalesce("fetch_timestamp", "run_timestamp").alias("observed_at"),
        "panel_value",
        band.alias("band"),
        *("name", PRICE_COL, PRICE_CHANGE_COL, RANK),
        *("messages_sent", "records_stored", "records_uploaded"),
    )


def _rank_largest_moves(latest_df: DataFrame, limit: int) -> DataFrame:
    return rank_top_n(
        latest_df.filter(F.col(PRICE_CHANGE_COL).isNotNull()),
        [-F.abs(PRICE_CHANGE_COL), "symbol"],
        limit,
    )
