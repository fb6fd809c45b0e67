"""Tables updated incrementally from a stream of ticks that may arrive out of order and arbitrarily late.

Each job processes all available data and returns its table; with `every_seconds` it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.files import resolve_work_folder
from tickspark.functions.market import PRICE_CHANGE_COL, PRICE_COL
from tickspark.functions.ordering import newest_tick_first
from tickspark.functions.times import to_micros
from tickspark.operators.alerts import (
    EPISODE_SCHEMA,
    EPISODE_GAP,
    build_partial_episodes,
    merge_episodes,
)
from tickspark.operators.keyed import first_per_key
from tickspark.operators.ticks import TICK_KEY, filter_series_ticks
from tickspark.operators.validation import TICK_KEY_RULES
from tickspark.session import cached
from tickspark.settings import DEFAULT_SETTINGS, HISTORY_FEED
from tickspark.sources.hot_store import TickTable
from tickspark.sources.tables import stream_table
from tickspark.sources.versioned import VersionedTable, weekly_partition
from tickspark.streaming.runner import start_stream, wait_for


def stream_tick_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Deduplicate a tick stream into an insert-only table with one row per fetch, however late duplicates arrive.

    The table serves as the deduplication state: each batch is checked against the stored keys in its
    time range. Ticks without a symbol or a fetch timestamp are quarantined.
    """
    folder = resolve_work_folder(spark, "tick-store", output)
    tick_table = TickTable(folder, TICK_KEY_RULES)

    def insert_ticks(batch_df: DataFrame, _batch_id: int) -> None:
        tick_table.insert(batch_df, HISTORY_FEED, F.current_timestamp())
        tick_table.compact()

    wait_for(
        start_stream(
            stream_table(spark, data_dir, "price_ticks"),
            insert_ticks,
            folder,
            every_seconds,
        )
    )
    return tick_table.rows.read().select(*TICK_KEY, "tick_id", PRICE_COL)


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain a table of each symbol's latest tick and tick count, using one state row per symbol."""
    ticks_df = filter_series_ticks(stream_table(spark, data_dir, "price_ticks"))
    quotes_df = ticks_df.select(
        "symbol",
        "tick_id",
        "fetch_timestamp",
        PRICE_COL,
        PRICE_CHANGE_COL,
        "market_cap_rank",
    )
    latest_df = first_per_key(
        quotes_df, ["symbol"], newest_tick_first(), ticks_seen=F.count("*")
    )
    folder = resolve_work_folder(spark, "latest-prices", output)
    prices_table = VersionedTable(folder / "latest_prices", latest_df.schema)

    def upsert_prices(updates_df: DataFrame, _batch_id: int) -> None:
        # Keep the row with the highest tick count so that replaying a batch is idempotent.
        prices_table.merge(
            updates_df, lambda df: first_per_key(df, ["symbol"], [-F.col("ticks_seen")])
        )

    wait_for(
        start_stream(
            latest_df, upsert_prices, folder, every_seconds, output_mode="update"
        )
    )
    return prices_table.read()


def stream_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every_seconds: float | None = None,
    alert_percent: float = DEFAULT_SETTINGS.price_change_24h_percent,
) -> DataFrame:
    """Sessionize price alerts less than six hours apart into episodes, so a sustained move triggers one notification.

    A late tick may extend an existing episode or merge two. Episodes are partitioned by end week, and a
    batch rewrites only the partitions from one `EPISODE_GAP` before its earliest alert onward.
    """
    folder = resolve_work_folder(spark, "episodes", output)
    episodes_table = VersionedTable(
        folder / "episodes", EPISODE_SCHEMA, weekly_partition("ended_at")
    )

    def upsert_episodes(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_partial_episodes(batch_df, alert_percent)
        ) as partial_episodes_df:
            lookback_start = F.timestamp_micros(
                F.unix_micros(F.min("started_at")) - to_micros(EPISODE_GAP)
            )
            (first_week,) = (
                partial_episodes_df.agg(lookback_start.alias("reach"))
                .select(weekly_partition("reach"))
                .first()
            )
            affected_weeks = [
                week for week in episodes_table.partitions() if week >= first_week
            ]
            episodes_table.replace(
                merge_episodes(
                    episodes_table.read(affected_weeks).unionByName(partial_episodes_df)
                ),
                affected_weeks,
                batch_id,
            )

    ticks_df = stream_table(spark, data_dir, "price_ticks").select(
        "symbol", "fetch_timestamp", PRICE_COL, PRICE_CHANGE_COL
    )
    wait_for(start_stream(ticks_df, upsert_episodes, folder, every_seconds))
    return episodes_table.read()
