"""Data-skipping predicates for history scans, built from the value ranges of a batch."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Bounds(NamedTuple):
    """Row counts per partition, and a predicate on plain columns that every row in the batch satisfies."""

    sizes: dict[str, int]
    condition: Column


def compute_bounds(
    df: DataFrame, partition_expr: Column, sort_cols: Sequence[str]
) -> Bounds:
    """Compute the range of the last sort column, grouped by partition (such as a day) and the other sort columns.

    One row per range is collected to the driver, so all but the last sort column must have low cardinality.
    """
    if not sort_cols:
        return Bounds(dict(df.groupBy(partition_expr).count().collect()), F.lit(True))
    *group_cols, range_col = sort_cols
    ranges = df.groupBy(partition_expr, *group_cols, F.isnull(range_col)).agg(
        F.count("*"), F.min(range_col), F.max(range_col)
    )
    row_counts, conditions = {}, []
    for partition, *group_values, is_null, count, low, high in zip(
        *(column.to_pylist() for column in ranges.toArrow().columns)
    ):
        row_counts[partition] = row_counts.get(partition, 0) + count
        condition = (
            F.isnull(range_col) if is_null else F.col(range_col).between(low, high)
        )
        for column, value in zip(group_cols, group_values):
            condition &= F.col(column).eqNullSafe(value)
        conditions.append(condition)
    return Bounds(row_counts, _any_of(conditions))


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
