"""Deduplication, ranking and join operators that tolerate key skew."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tickspark.files import checkpoint_df, materialize_with_metrics
from tickspark.functions.ordering import Keys, composite_key

MAX_BROADCAST_BYTES = 32 * 2**20
# A row containing a single hash takes 16 bytes.
MAX_BROADCAST_KEYS = MAX_BROADCAST_BYTES // 16

_SALTS_PER_TASK = 4
# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the high bits.
_POSITION_BITS = 33


def first_per_key(
    df: DataFrame, keys: Keys, order_by: Keys, **aggregates: Column
) -> DataFrame:
    """Return the first full row per key according to `order_by`, plus any `aggregates` over the group.

    Map-side partial aggregation means each task shuffles one row per group, regardless of group size.
    """
    key_cols = [key for key in keys if isinstance(key, str)]
    value_cols = [name for name in df.columns if name not in key_cols]
    first_rows_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), composite_key(order_by)).alias("_first"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    return first_rows_df.selectExpr(
        *(f"_first.{name}" if name in value_cols else name for name in df.columns),
        *aggregates,
    )


def rank_top_n(df: DataFrame, order_by: Keys, limit: int) -> DataFrame:
    """Return the top `limit` rows according to `order_by`, with a 1-based rank in a leading `place` column."""
    top_df = df.orderBy(*order_by).limit(limit)
    sortable_row = F.struct(
        composite_key(order_by).alias("rank"), F.struct(*df.columns).alias("row")
    )
    ranking_df = top_df.agg(F.sort_array(F.collect_list(sortable_row)).alias("ranking"))
    return ranking_df.select(F.posexplode("ranking.row")).select(
        (F.col("pos") + 1).alias("place"), "col.*"
    )


def with_global_rank(df: DataFrame, order_by: Keys) -> DataFrame:
    """Sort a DataFrame of any size and add a 1-based rank as `place`. `order_by` must not produce ties.

    Rows are numbered within each sorted partition; only the partition sizes are collected to the driver.
    """
    sorted_df = checkpoint_df(
        df.orderBy(*order_by).withColumn("_serial", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_serial", _POSITION_BITS).cast("int")
    row_offset = F.col("_serial").bitwiseAND(2**_POSITION_BITS - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    start_ranks = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    start_rank_array = F.expr(
        f"array({', '.join(f'{start}L' for start in start_ranks)})"
    )
    return sorted_df.withColumn(
        "place", start_rank_array[partition_id] + row_offset
    ).drop("_serial")


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a dimension table with few rows per key.

    The dimension is materialized first to estimate its size. If it is small, it is broadcast to
    avoid shuffling `df`; otherwise `salted_join` is used.
    """
    materialized_df, can_broadcast = _materialize_and_check_size(dimension_df)
    return (
        df.join(F.broadcast(materialized_df), list(join_keys), how)
        if can_broadcast
        else salted_join(df, materialized_df, join_keys, how)
    )


def broadcast_if_small(dimension_df: DataFrame) -> DataFrame:
    """Materialize one side of a non-skewed join and broadcast it if small enough; otherwise leave it to be shuffled."""
    materialized_df, can_broadcast = _materialize_and_check_size(dimension_df)
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def salted_join(
    df: DataFrame, dimension_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a salted inner or left join that distributes each key's distinct rows across all tasks.

    Dimension rows are replicated only for the salts that occur with their key, so infrequent keys
    add no overhead and hot keys do not need to be known in advance.
    """
    num_salts = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * _SALTS_PER_TASK
    )
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
    )
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(dimension_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def exclude_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, key: Keys, row_count: int
) -> DataFrame:
    """Return the rows of `batch_df` whose `key` is not in `existing_df`. `row_count` is the batch size.

    For small batches, existing rows are filtered by the batch's key hashes during the scan, so the
    full history is never shuffled. Large batches use a regular shuffle join.
    """
    keyed_df = batch_df.withColumn("_key", composite_key(key))
    existing_keys_df = existing_df.select(composite_key(key).alias("_key"))
    if row_count <= MAX_BROADCAST_KEYS:
        batch_hashes_df = F.broadcast(
            keyed_df.select(F.xxhash64("_key").alias("_hash"))
        )
        existing_keys_df = existing_keys_df.join(
            batch_hashes_df, F.xxhash64("_key") == F.col("_hash"), "left_semi"
        )
    return keyed_df.join(existing_keys_df.distinct(), "_key", "left_anti").drop("_key")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a groupBy can replace an outer join and allows partial aggregation before the shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    row_bytes = sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        F.lit(8),
    )
    materialized_df, total_bytes = materialize_with_metrics(df, F.sum(row_bytes))
    return materialized_df, (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    slot_bytes = F.lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        total_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
        return F.coalesce(total_bytes, slot_bytes)
    return slot_bytes
