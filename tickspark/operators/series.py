"""Skew-resistant window functions for series that are too large for one task.

A window partitioned by symbol sends all of a symbol's ticks to one task, and fixed time buckets
are just as skewed when one hour or timestamp has many rows. This module splits large series into
ranges of similar size by their full sort key. Each range is windowed independently, using only
the partial aggregates or boundary rows it needs from other ranges. The only windows that span a
whole series run on these summaries, which have one row per range. Results are exact.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickspark.functions.ordering import composite_key
from tickspark.functions.times import period_offset_micros, period_number
from tickspark.operators.ranges import RANGE_COLUMN, split_into_ranges


class RunningAggregate(NamedTuple):
    """A cumulative aggregate from the start of a series to the current row, or from the current row to the end.

    `combine` must also be able to merge its own partial results, as `F.sum`, `F.min` and `F.max` can.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    to_end: bool = False


def with_running_aggregates(
    df: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates` within each series, sorted by `order_cols`, which must have no ties."""
    ranged_df, split_df = split_into_ranges(df, series_cols, order_cols)
    range_aggregates = split_df.groupBy(*series_cols, RANGE_COLUMN).agg(
        *(agg.combine(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carryover_exprs, running_exprs = {}, {}
    for name, agg in aggregates.items():
        direction = F.desc if agg.to_end else F.asc
        series_window = Window.partitionBy(*series_cols).orderBy(
            direction(RANGE_COLUMN)
        )
        range_window = Window.partitionBy(*series_cols, RANGE_COLUMN).orderBy(
            "_own", *map(direction, order_cols)
        )
        carryover_exprs[name] = agg.combine(name).over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_exprs[name] = agg.combine(name).over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
    values_df = ranged_df.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    return _apply_window_with_overlap(
        values_df, range_aggregates.withColumns(carryover_exprs), running_exprs
    )


def with_bounded_window(
    df: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window columns whose frames span at most `before` preceding and `after` following rows.

    `build_columns` receives the ordered window spec for a series. `order_cols` must have no ties.
    """
    ranged_df, split_df = split_into_ranges(df, series_cols, order_cols)
    overlap_df = _get_overlap_rows(
        split_df, series_cols, order_cols, before, earlier=True
    )
    if after:
        overlap_df = overlap_df.unionByName(
            _get_overlap_rows(split_df, series_cols, order_cols, after, earlier=False)
        )
    return _apply_window_with_overlap(
        ranged_df,
        overlap_df,
        build_columns(
            Window.partitionBy(*series_cols, RANGE_COLUMN).orderBy(*order_cols)
        ),
    )


def compute_exact_medians(
    df: DataFrame, series_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the median of `value_col` (a positive double) per series by rank, without collecting the series."""
    frequency = F.col("count")
    value_counts = df.groupBy(*series_cols, value_col).count()
    cumulative_counts = with_running_aggregates(
        value_counts,
        series_cols,
        [value_col],
        up_to=RunningAggregate(F.sum, frequency),
        onwards=RunningAggregate(F.sum, frequency, to_end=True),
    )
    # A median candidate has at most half of the rows below it and at most half above.
    median_candidates = cumulative_counts.filter(
        F.abs(F.col("up_to") - F.col("onwards")) <= frequency
    )
    return median_candidates.groupBy(*series_cols).agg(
        F.avg(value_col).alias(value_col)
    )


def with_trailing_sums(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    id_col: str,
    window_duration: timedelta,
    **values: Column,
) -> DataFrame:
    """Add rolling sums of `values` per series over the interval (time_col - window_duration, time_col].

    Time is bucketed into periods of `window_duration`, so each interval is a prefix of the current
    period plus a suffix of the previous one. Both are running sums, so the cost is linear regardless
    of window size. Nothing is subtracted, so small values keep their precision after large ones.
    """
    # Explode each row into three roles: add to the current period, add to the next period, and
    # output the sums once all rows with the same timestamp have been added.
    is_current_period, is_next_period, is_output = (
        F.col("_role") == role for role in range(3)
    )
    timeline = df.withColumn("_role", F.explode(F.lit([0, 1, 2]))).select(
        *series_cols,
        (period_number(time_col, window_duration) + is_next_period.cast("int")).alias(
            "_period"
        ),
        period_offset_micros(time_col, window_duration).alias("_phase"),
        "_role",
        id_col,
        F.when(
            is_output,
            F.struct(
                *(name for name in df.columns if name not in (*series_cols, id_col))
            ),
        ).alias("_row"),
        *(value.alias(name) for name, value in values.items()),
    )
    running_sums = with_running_aggregates(
        timeline,
        [*series_cols, "_period"],
        ["_phase", "_role", id_col],
        **{
            f"_own_{name}": RunningAggregate(
                F.sum, F.when(is_current_period, F.col(name))
            )
            for name in values
        },
        **{
            f"_past_{name}": RunningAggregate(
                F.sum, F.when(is_next_period, F.col(name)), to_end=True
            )
            for name in values
        },
    )
    sum_exprs = (
        (F.zeroifnull(f"_own_{name}") + F.zeroifnull(f"_past_{name}")).alias(name)
        for name in values
    )
    return (
        running_sums.filter(is_output)
        .select("*", "_row.*")
        .select(*df.columns, *sum_exprs)
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    left_id: Column,
    right_id_col: str,
) -> DataFrame:
    """Join each left row to the latest right row in the same series at or before its `time_col`.

    Timestamp ties resolve to the lowest `right_id_col`; unmatched rows get nulls. `left_id` lets rows
    with the same timestamp be distributed across tasks. Both sides are unioned into one timeline, so
    a left row is never paired with more than one right row.
    """
    value_cols = [
        name for name in right_df.columns if name not in (*series_cols, time_col)
    ]
    right_struct = F.struct(
        composite_key([time_col, -F.col(right_id_col)]).alias("_recency"), *value_cols
    )
    timeline = left_df.withColumns({"_reads": F.lit(True), "_id": left_id}).unionByName(
        right_df.select(
            *series_cols,
            time_col,
            F.lit(False).alias("_reads"),
            F.col(right_id_col).alias("_id"),
            right_struct.alias("_fact"),
        ),
        allowMissingColumns=True,
    )
    forward_filled = with_running_aggregates(
        timeline,
        series_cols,
        [time_col, "_reads", "_id"],
        _fact=RunningAggregate(F.max, F.col("_fact")),
    )
    return forward_filled.filter("_reads").select(
        *left_df.columns, *(f"_fact.{name}" for name in value_cols)
    )


def _apply_window_with_overlap(
    ranged_df: DataFrame, overlap_df: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate `window_exprs` over each range and its overlap rows, then drop the overlap rows."""
    combined_df = ranged_df.withColumn("_own", F.lit(True)).unionByName(
        overlap_df.withColumn("_own", F.lit(False)), allowMissingColumns=True
    )
    return (
        combined_df.withColumns(window_exprs).filter("_own").drop("_own", RANGE_COLUMN)
    )


def _get_overlap_rows(
    ranged_df: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    num_rows: int,
    earlier: bool,
) -> DataFrame:
    """Return the `num_rows` rows that precede (if `earlier`) or follow each range in its series."""
    row_direction, range_direction = (F.desc, F.asc) if earlier else (F.asc, F.desc)
    row_struct = F.struct(
        *order_cols,
        *(
            name
            for name in ranged_df.columns
            if name not in (*series_cols, *order_cols, RANGE_COLUMN)
        ),
    )
    boundary_rank = F.row_number().over(
        Window.partitionBy(*series_cols, RANGE_COLUMN).orderBy(
            *map(row_direction, order_cols)
        )
    )
    boundary_df = (
        ranged_df.withColumn("_depth", boundary_rank)
        .filter(F.col("_depth") <= num_rows)
        .groupBy(*series_cols, RANGE_COLUMN)
        .agg(F.collect_list(row_struct).alias("_edge"))
    )
    # A range may contain only one row of the series, so the overlap can span up to `num_rows` ranges.
    adjacent_window = (
        Window.partitionBy(*series_cols)
        .orderBy(range_direction(RANGE_COLUMN))
        .rowsBetween(-num_rows, -1)
    )
    nearest_rows = F.sort_array(
        F.flatten(F.collect_list("_edge").over(adjacent_window)), asc=not earlier
    )
    return boundary_df.withColumn("_edge", F.slice(nearest_rows, 1, num_rows)).select(
        *series_cols, RANGE_COLUMN, F.inline("_edge")
    )
