"""Price, market cap and volume alerts, and sessionization of price alerts into episodes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickspark.functions.market import (
    PRICE_CHANGE_COL,
    VOLUME_COL,
    alert_text,
    display_symbol,
    exceeds_change_threshold,
)
from tickspark.functions.times import to_micros, period_number
from tickspark.operators.series import with_bounded_window
from tickspark.operators.ticks import select_positive_series, filter_series_ticks
from tickspark.schemas import (
    DOUBLE,
    TIMESTAMP,
    LONG,
    MESSAGE_POSITION_SCHEMA,
    STRING,
    build_schema,
)
from tickspark.settings import JobSettings

EPISODE_GAP = timedelta(hours=6)
EPISODE_SCHEMA = build_schema(
    symbol=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    alert_count=LONG,
    peak_percent=DOUBLE,
)
ALERT_LINE_SCHEMA = build_schema(
    MESSAGE_POSITION_SCHEMA,
    symbol=STRING,
    price_change_percentage_24h=DOUBLE,
    alert_text=STRING,
    message_timestamp=TIMESTAMP,
)


def threshold_alerts(ticks: DataFrame, settings: JobSettings) -> DataFrame:
    """Return one row per priced tick and alert type whose 24-hour change exceeds its threshold."""
    alert_rules = {
        "price_move": (PRICE_CHANGE_COL, settings.price_change_24h_percent),
        "market_cap_move": (
            "market_cap_change_percentage_24h",
            settings.market_cap_change_percent,
        ),
    }
    has_alert, alert_exprs = F.lit(False), []
    for alert_type, (change_col, threshold) in alert_rules.items():
        is_triggered = exceeds_change_threshold(change_col, threshold)
        alert = F.struct(
            F.lit(alert_type).alias("alert_type"),
            F.col(change_col).alias("change_percent"),
            F.lit(float(threshold)).alias("threshold_percent"),
        )
        has_alert |= is_triggered
        alert_exprs.append(F.when(is_triggered, alert))
    alerts = ticks.filter(has_alert).select(
        "*", F.inline(F.array_compact(F.array(*alert_exprs)))
    )
    return alerts.select(
        "tick_id",
        "alert_type",
        display_symbol().alias("symbol"),
        "fetch_timestamp",
        "change_percent",
        "threshold_percent",
    )


def build_alert_lines(decoded_ticks: DataFrame, threshold: float) -> DataFrame:
    """Return an `ALERT_LINE_SCHEMA` row for each consumed tick whose price change exceeds `threshold` percent."""
    alert_ticks = decoded_ticks.filter(
        exceeds_change_threshold(PRICE_CHANGE_COL, threshold)
    )
    return alert_ticks.withColumns(
        {"symbol": display_symbol(), "alert_text": alert_text()}
    ).select(*ALERT_LINE_SCHEMA.names)


def detect_volume_spikes(
    ticks: DataFrame, multiplier: float, baseline_ticks: int = 12
) -> DataFrame:
    """Return ticks whose volume exceeds `multiplier` times the mean of the symbol's preceding `baseline_ticks`."""

    def build_baseline(window: WindowSpec) -> dict[str, Column]:
        is_complete = F.lag(VOLUME_COL, baseline_ticks).over(window).isNotNull()
        return {
            "baseline_volume": F.when(
                is_complete,
                F.avg(VOLUME_COL).over(window.rowsBetween(-baseline_ticks, -1)),
            )
        }

    volumes = select_positive_series(ticks, VOLUME_COL)
    with_baseline = with_bounded_window(
        volumes,
        ["symbol"],
        ["fetch_timestamp", "tick_id"],
        build_baseline,
        before=baseline_ticks,
    )
    spikes = with_baseline.filter(
        F.col(VOLUME_COL) > multiplier * F.col("baseline_volume")
    )
    return spikes.withColumn(
        "spike_ratio", F.col(VOLUME_COL) / F.col("baseline_volume")
    )


def build_partial_episodes(ticks: DataFrame, threshold: float) -> DataFrame:
    """Pre-aggregate price alerts into one `EPISODE_SCHEMA` row per symbol and `EPISODE_GAP` time bucket.

    Ticks in the same bucket always belong to the same episode, so a symbol yields at most four rows a day.
    """
    alert_ticks = filter_series_ticks(ticks).filter(
        exceeds_change_threshold(PRICE_CHANGE_COL, threshold)
    )
    buckets = alert_ticks.groupBy(
        "symbol", period_number("fetch_timestamp", EPISODE_GAP)
    ).agg(
        F.min("fetch_timestamp").alias("started_at"),
        F.max("fetch_timestamp").alias("ended_at"),
        F.count("*").alias("alert_count"),
        F.max(F.abs(PRICE_CHANGE_COL)).alias("peak_percent"),
    )
    return buckets.select(*EPISODE_SCHEMA.names)


def merge_episodes(partial_episodes: DataFrame) -> DataFrame:
    """Merge each symbol's `EPISODE_SCHEMA` rows that overlap or are less than `EPISODE_GAP` apart."""
    window = Window.partitionBy("symbol").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = F.unix_micros("started_at") - F.unix_micros(
        max_previous_end
    ) >= to_micros(EPISODE_GAP)
    with_episode_ids = partial_episodes.withColumn(
        "starts_anew", is_new_episode
    ).withColumn("episode", F.count_if("starts_anew").over(window))
    episodes = with_episode_ids.groupBy("symbol", "episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("alert_count").alias("alert_count"),
        F.max("peak_percent").alias("peak_percent"),
    )
    return episodes.drop("episode")
