"""Sort orders expressed as lists of ascending sort keys.

The same keys work with `orderBy`, `min_by` and array sorting, so the first row of a group can be
selected with an aggregation. This allows a map-side combine, whereas a window would shuffle every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Keys = Sequence[Column | str]


def as_column(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def composite_key(keys: Keys) -> Column:
    """Combine `keys` into a struct that compares them from left to right. Nulls compare equal and sort first."""
    return F.struct(
        *(as_column(key).alias(f"k{index}") for index, key in enumerate(keys))
    )


def desc_nulls_last_keys(numeric_col: Column | str) -> list[Column]:
    """Return sort keys that order by `numeric_col` descending with nulls last."""
    return [as_column(numeric_col).isNull(), -as_column(numeric_col)]


def newest_first(
    timestamp_col: Column | str, *tiebreakers: Column | str
) -> list[Column | str]:
    """Return sort keys that order by `timestamp_col` descending with nulls last, then by `tiebreakers` ascending."""
    return [F.coalesce(-F.unix_micros(timestamp_col), F.lit(2**63 - 1)), *tiebreakers]


def newest_tick_first() -> list[Column | str]:
    """Return sort keys for a symbol's latest tick: fetch time descending, then lowest `tick_id` (first stored)."""
    return newest_first("fetch_timestamp", "tick_id")
