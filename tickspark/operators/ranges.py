"""Range-based salting for ordered data: split large series into contiguous ranges of similar size."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.files import materialize_with_metrics

RANGE_COLUMN = "_range"

_ROWS_PER_RANGE = 2_000_000
_RANGES_PER_TASK = 4
_MAX_RANGES = 2**15
_SAMPLES_PER_RANGE = 8
_TO_LONG_SQL = {"timestamp": "unix_micros({})", "double": "bigint(log2({}) * 1e15)"}


def split_into_ranges(
    df: DataFrame, series_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a `_range` ID that is non-decreasing within each series when sorted by `order_cols`.

    `order_cols` must be timestamps, integers or booleans; the last may also be a positive double.
    Returns all rows, and the subset whose series were large enough to split. `df` is materialized
    once. Range boundaries only affect how work is distributed. They are embedded in the plan as
    literals, so a task retried after executor loss assigns each row to the same range.
    """
    df, row_count = materialize_with_metrics(df, F.count("*"))
    dtypes = dict(df.dtypes)
    series_hash = f"xxhash64({', '.join(series_cols)})"
    sort_keys = [
        series_hash,
        *(
            _TO_LONG_SQL.get(dtypes[name], "bigint({})").format(name)
            for name in order_cols
        ),
    ]
    boundaries = _sample_range_boundaries(df.selectExpr(*sort_keys), row_count)
    is_split_sql = (
        f"{series_hash} IN ({', '.join(sorted({f'{boundary[0]}L' for boundary in boundaries}))})"
        if boundaries
        else "false"
    )

    # Binary search for the number of boundaries at or before each row, resolving one bit per iteration.
    ranged_df = df.withColumns(
        {"_is_cut": F.expr(is_split_sql), RANGE_COLUMN: F.lit(0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        boundary_predicate = _build_boundary_predicate(
            sort_keys, boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        ranged_df = ranged_df.withColumn(
            RANGE_COLUMN,
            F.expr(f"2 * {RANGE_COLUMN} + IF(_is_cut AND {boundary_predicate}, 1, 0)"),
        )
    return ranged_df.drop("_is_cut"), ranged_df.filter("_is_cut").drop("_is_cut")


def _sample_range_boundaries(
    keys_df: DataFrame, row_count: int
) -> list[tuple[int, ...]]:
    """Return sorted, evenly spaced boundary keys for the large series, using a bounded sample."""
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = _SAMPLES_PER_RANGE * min(
        _MAX_RANGES,
        max(num_partitions * _RANGES_PER_TASK, row_count // _ROWS_PER_RANGE),
    )
    sample = keys_df.sample(sample_size / max(row_count, sample_size), seed=0).collect()
    sorted_keys = sorted(tuple(key) for key in sample if None not in tuple(key))
    keys_by_series = (
        list(series_keys) for _, series_keys in groupby(sorted_keys, itemgetter(0))
    )
    return [
        boundary
        for series_keys in keys_by_series
        for boundary in series_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]


def _build_boundary_predicate(
    sort_keys: Sequence[str], boundaries: Sequence[tuple[int, ...]]
) -> str:
    """Build SQL that tests whether a row's `sort_keys` are at or after the boundary indexed by its range ID."""
    condition = "true"
    for key, values in reversed(list(zip(sort_keys, zip(*boundaries)))):
        bound = f"get(from_json('{list(values)}', 'array<bigint>'), {RANGE_COLUMN})"
        condition = f"({key} > {bound} OR {key} = {bound} AND {condition})"
    return condition
