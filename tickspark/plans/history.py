"""Jobs that maintain lookup tables derived from the tick history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.files import materialize_with_metrics, resolve_work_folder
from tickspark.operators import history
from tickspark.operators.history import (
    COIN_VERSION_SCHEMA,
    OBSERVATION_SCHEMA,
    OBSERVATION_KEY,
)
from tickspark.operators.keyed import join_dimension
from tickspark.operators.ticks import normalize_incoming
from tickspark.sources.tables import read_table, read_ticks
from tickspark.sources.versioned import VersionedTable, month_partition


def sparkline_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each symbol's hourly prices, backfilling gaps from its ticks' seven-day sparklines.

    `origin` distinguishes observed prices from backfilled ones. Prices are not interpolated, and
    observed prices are never overwritten.
    """
    hourly_prices = history.backfill_hourly_prices(read_ticks(spark, data_dir))
    table = VersionedTable(
        resolve_work_folder(spark, "hourly-prices", output), hourly_prices.schema
    )
    table.replace(hourly_prices)
    return table.read()


def coin_master_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 table of each coin's symbol and name.

    The table is initialized from the tick history, then incoming ticks are merged in. The first
    observation per coin and timestamp is kept. Late-arriving data may split or backdate a version,
    so observations are stored too, and versions are rebuilt only for coins with new observations.
    """
    output_dir = resolve_work_folder(spark, "coin-master", output)
    observations_table = VersionedTable(
        output_dir / "observations",
        OBSERVATION_SCHEMA,
        month_partition("fetch_timestamp"),
        ["fetch_timestamp"],
    )
    master_table = VersionedTable(output_dir / "versions", COIN_VERSION_SCHEMA)
    if not master_table.exists():
        observations_table.replace(
            history.extract_coin_observations(read_ticks(spark, data_dir))
        )
        master_table.replace(history.build_coin_versions(observations_table.read()))

    incoming_observations = history.extract_coin_observations(
        normalize_incoming(read_table(spark, data_dir, "incoming_ticks"))
    )
    new_observations, new_count = materialize_with_metrics(
        observations_table.not_stored(incoming_observations, OBSERVATION_KEY),
        F.count("*"),
    )
    if new_count:
        affected_coins = new_observations.select(
            "coin_id", F.lit(True).alias("is_touched")
        ).distinct()
        existing_observations = join_dimension(
            observations_table.read(), affected_coins, ["coin_id"], "inner"
        ).drop("is_touched")
        unaffected_versions = (
            join_dimension(master_table.read(), affected_coins, ["coin_id"])
            .filter("is_touched IS NULL")
            .drop("is_touched")
        )
        # Append the observations last, so a failure between the two writes only repeats the merge on retry.
        master_table.replace(
            unaffected_versions.unionByName(
                history.build_coin_versions(
                    existing_observations.unionByName(new_observations)
                )
            )
        )
        observations_table.append(new_observations)
        observations_table.compact()
    return master_table.read()
