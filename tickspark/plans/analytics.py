"""Jobs that analyse the tick history: alerts, indicators, cross-feed analyses and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators import (
    alerts,
    correlation,
    feed_health,
    history,
    indicators,
    market_context,
    models,
    normalize,
    sketches,
)
from tickspark.sources.tables import read_settings, read_table, read_ticks

DEFAULT_FIRST_FORECAST_DAY = date(2025, 1, 6)


def threshold_alerts(
    spark: SparkSession, data_dir: str, *, settings_id: str = "default"
) -> DataFrame:
    """Alert on ticks whose price or market cap change exceeds the configured thresholds."""
    return alerts.threshold_alerts(
        read_ticks(spark, data_dir), read_settings(spark, data_dir, settings_id)
    )


def volume_spike_alerts(
    spark: SparkSession, data_dir: str, *, settings_id: str = "default"
) -> DataFrame:
    """Alert on ticks whose volume exceeds the configured multiple of the baseline from the previous 12 ticks."""
    multiplier = read_settings(spark, data_dir, settings_id).volume_spike_multiplier
    return alerts.detect_volume_spikes(read_ticks(spark, data_dir), multiplier)


def approx_move_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of absolute 24-hour price changes per market cap category, to help tune alert thresholds."""
    return sketches.estimate_move_percentiles(read_ticks(spark, data_dir))


def source_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one price per symbol and five-minute cycle, using a fallback source when the preferred one has none."""
    return feed_health.build_failover_series(read_ticks(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-tick and 24-hour moving average price at each tick."""
    return indicators.moving_averages(read_ticks(spark, data_dir))


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period exponential moving averages of each symbol's hourly close."""
    return indicators.compute_exponential_moving_averages(read_ticks(spark, data_dir))


def relative_strength_index(
    spark: SparkSession, data_dir: str, *, periods: int = 14
) -> DataFrame:
    """Compute the relative strength index (RSI) of each symbol's hourly close."""
    return indicators.relative_strength_index(read_ticks(spark, data_dir), periods)


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC prices and the daily return for each symbol."""
    return indicators.daily_candles(read_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown (largest peak-to-trough decline)."""
    return indicators.compute_max_drawdowns(read_ticks(spark, data_dir))


def sparkline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range, overall change and largest single-step change of each tick's seven-day sparkline."""
    return indicators.summarize_sparklines(read_ticks(spark, data_dir))


def cap_tier_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol changed market cap category."""
    return indicators.cap_tier_migrations(read_ticks(spark, data_dir))


def market_share_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's share of total market cap, using the latest market overview as of its fetch time."""
    return market_context.compute_market_shares(
        read_ticks(spark, data_dir), read_table(spark, data_dir, "market_overviews")
    )


def market_cap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily cap-weighted price index of all tracked coins, unaffected by listings and delistings."""
    return history.compute_cap_weighted_index(read_ticks(spark, data_dir))


def sentiment_and_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts of advancing and declining coins with the fear and greed index."""
    readings = normalize.parse_fear_greed_readings(
        read_table(spark, data_dir, "feed_responses"), text_only=True
    )
    return market_context.sentiment_and_moves(read_ticks(spark, data_dir), readings)


def trending_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's price change in the 24 hours after it appeared on the trending list."""
    mentions = normalize.extract_trending_mentions(
        read_table(spark, data_dir, "feed_responses")
    )
    return market_context.trending_follow_through(mentions, read_ticks(spark, data_dir))


def return_correlations(
    spark: SparkSession, data_dir: str, *, coins: int = 100
) -> DataFrame:
    """Compute the correlation matrix of daily returns for the largest coins."""
    return correlation.return_correlations(read_ticks(spark, data_dir), coins)


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins whose histories are linked by shared, renamed or reassigned tickers."""
    return market_context.build_identity_groups(read_ticks(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, *, first_day: date = DEFAULT_FIRST_FORECAST_DAY
) -> DataFrame:
    """Train on data before `first_day` and forecast each symbol's daily volatility from then on."""
    return models.forecast_moves(read_ticks(spark, data_dir), first_day)


def coin_behaviour_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster symbols by size, volatility and trading activity."""
    return models.cluster_by_behaviour(read_ticks(spark, data_dir), clusters)


def price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each coin's typical price and volume changes, and assign every tick an anomaly score."""
    return models.score_tick_anomalies(read_ticks(spark, data_dir))
