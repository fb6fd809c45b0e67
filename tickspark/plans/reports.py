"""Reporting jobs for the dashboard and common analyst queries."""

import calendar
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickspark.files import resolve_work_folder
from tickspark.functions.times import DAY, to_utc_day
from tickspark.operators import lake_reports, market_reports
from tickspark.settings import DEFAULT_NOW
from tickspark.sources.tables import read_table, read_ticks
from tickspark.sources.versioned import VersionedTable


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each symbol, ordered by market cap rank."""
    return market_reports.latest_prices(read_ticks(spark, data_dir))


def latest_prices_for_symbols(
    spark: SparkSession, data_dir: str, *, symbols: Sequence[str] = (), limit: int = 100
) -> DataFrame:
    """Return the latest tick for each of `symbols` (case-insensitive; all if empty), ordered by symbol."""
    return market_reports.get_latest_prices_for_symbols(
        read_ticks(spark, data_dir), symbols, limit
    )


def price_history(
    spark: SparkSession,
    data_dir: str,
    *,
    symbol: str,
    hours: int = 24,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return all ticks for `symbol` since `hours` hours before `now`, oldest first."""
    return market_reports.price_history(
        read_ticks(spark, data_dir), symbol, now - timedelta(hours=hours)
    )


def top_gainers_losers(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return the top gainers and losers by each symbol's latest 24-hour price change."""
    return market_reports.get_gainers_and_losers(read_ticks(spark, data_dir), limit)


def top_movers_latest(
    spark: SparkSession, data_dir: str, *, limit: int = 20
) -> DataFrame:
    """Return the symbols with the largest absolute price change in their latest tick."""
    return market_reports.top_movers(read_ticks(spark, data_dir), limit)


def market_summary(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Summarize the tracked symbols, latest market overview and totals over the latest ticks in one row."""
    return market_reports.market_summary(
        read_ticks(spark, data_dir),
        read_table(spark, data_dir, "market_overviews"),
        now,
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Overwrite the table that feeds the dashboard's six panels, and return each row's primary metric."""
    overviews, metrics = (
        read_table(spark, data_dir, name)
        for name in ("market_overviews", "run_metrics")
    )
    panels = market_reports.build_dashboard_panels(
        read_ticks(spark, data_dir), overviews, metrics
    )
    table = VersionedTable(
        resolve_work_folder(spark, "dashboard", output), panels.schema
    )
    table.replace(panels.hint("rebalance"))
    return table.read().select(
        "panel", "place", "symbol", "observed_at", "panel_value", "band"
    )


def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range, averages and tick count per symbol and partition date."""
    return lake_reports.daily_price_summary(read_ticks(spark, data_dir))


def top_movers_today(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each symbol's latest tick for the current partition date, ordered by absolute price change."""
    return lake_reports.rank_daily_movers(read_ticks(spark, data_dir), to_utc_day(now))


def cap_distribution_today(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Group the current partition date's coins into five market cap tiers, with count, total and average cap."""
    return lake_reports.summarize_coins_by_cap_tier(
        read_ticks(spark, data_dir), to_utc_day(now)
    )


def largest_moves_of_day(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW, limit: int = 10
) -> DataFrame:
    """Return the ticks with the largest 24-hour price change for the partition date of `now`."""
    return lake_reports.largest_moves_of_day(
        read_ticks(spark, data_dir), to_utc_day(now), limit
    )


def cap_distribution_of_day(
    spark: SparkSession, data_dir: str, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Group all ticks for the partition date of `now` into three market cap tiers, with counts and totals."""
    return lake_reports.summarize_ticks_by_cap_tier(
        read_ticks(spark, data_dir), to_utc_day(now)
    )


def price_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = DEFAULT_NOW,
    days_back: int = 1
) -> DataFrame:
    """Rank symbols by price dispersion relative to the mean.

    Covers partition dates from `days_back` days before `now` through the end of the current month.
    """
    today = to_utc_day(now)
    month_end = today.replace(day=calendar.monthrange(today.year, today.month)[1])
    return lake_reports.price_volatility(
        read_ticks(spark, data_dir), today - days_back * DAY, month_end
    )
