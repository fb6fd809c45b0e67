"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is
its source's cumulative word count up to and including it, divided by the source's target.
All queues are merged by a global range sort on finish time and truncated at the word budget.
Every source then ends within one of its own documents of its target, and every prefix of the mix
has the same proportions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.files import materialize
from tickspark.operators.keyed import (
    first_per_key,
    join_dimension,
    union_by_name,
    with_global_rank,
)


@dataclass(frozen=True)
class MixSettings:
    """`budget` is the mix size as a multiple of the corpus word count; `max_epochs` caps the copies per document."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to sources in code point order, nulls last."""
    ranked = with_global_rank(docs.select("source").distinct(), [_source_sort_key()])
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in cycle])[cycle_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return doc_id, `size`, `source_size`, `target`, `taken`, `copies` and source for each row of `docs`.

    Sizes count words delimited by ASCII whitespace. The budget is split across sources by `weights`
    (source, weight). Each target is capped at `max_epochs` times its source's size, and the excess is
    redistributed. The mix includes `copies` full copies of the document, for a total of `taken` words.

    Null is treated as a regular source. Sources without a positive weight, null texts and texts
    without words are never selected. Duplicate rows are queued separately. The result depends on
    the rows and the seed, not on row order or partitioning.
    """
    by_doc = _build_schedule(docs, weights, settings).groupBy(
        "serial", "doc_id", "size", "source_size", "target", "source"
    )
    copy_counts = by_doc.agg(F.count_if("is_taken").alias("copies"))
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    position: str | None = None,
) -> DataFrame:
    """Return the rows of `docs`, each repeated as many times as `plan_mix` selects it.

    `position` names a column to add or replace with the number of words before the row in the mix.
    Sort by it to get the training order. Among rows with the same id, source and text, an arbitrary
    one represents them all.
    """
    selected_keys = (
        _build_schedule(docs, weights, settings)
        .filter("is_taken")
        .select("key", "words_before")
    )
    keyed_docs = docs.select(_row_key(), F.struct("*").alias("row"))
    selected_docs = first_per_key(keyed_docs, ["key"], ["key"]).join(
        selected_keys, "key"
    )
    row = (
        F.col("row").withField(f"`{position}`", F.col("words_before"))
        if position
        else F.col("row")
    )
    return selected_docs.select(row.alias("row")).select("row.*")


def running_total(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the inclusive cumulative sum of `value_col` ordered by `order_cols`.

    Rows are range-partitioned, and each partition offsets its running sum by the totals of earlier
    partitions. Only one value per partition is collected, and each task processes only its share of the rows.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        output_col, partition_offset + F.sum(value_col).over(running_window)
    ).drop("_range")


def _source_sort_key() -> Column:
    """Return a non-null sort key for `source` that orders null sources last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("queue")


def _row_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64(_source_sort_key(), "text").alias("digest")
    ).alias("key")


def _build_schedule(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per document and epoch, with its merged queue offset `words_before` and an `is_taken` flag."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )
    row_id = F.monotonically_increasing_id()
    doc_sizes = materialize(
        docs.select(
            _row_key(),
            _source_sort_key(),
            "source",
            word_count.alias("size"),
            row_id.alias("serial"),
        )
    )

    doc_epochs = doc_sizes.withColumn(
        "epoch", F.explode(F.lit(list(range(settings.max_epochs))))
    )
    shuffled = doc_epochs.withColumn(
        "lot", F.xxhash64("key", "epoch", F.lit(settings.seed))
    )
    # Concatenate all queues so that the running total of even a very large source is spread across tasks.
    queued = running_total(
        shuffled, ["queue", "epoch", "lot", "key", "serial"], "size", "end"
    )
    extents = queued.groupBy("queue").agg(
        F.min(F.col("end") - F.col("size")).alias("start"),
        F.sum(F.when(F.col("epoch") == 0, F.col("size"))).alias("source_size"),
    )
    source_targets, budget = _compute_targets(extents, weights, settings)

    cumulative_words = F.col("end") - F.col("start")
    with_finish_times = join_dimension(queued, source_targets, ["queue"]).withColumn(
        "finish", F.try_divide(cumulative_words, "target")
    )
    # Stop each queue at its target, or it would use up the budget left by another source's oversized document.
    is_eligible = (F.col("size") > 0) & (
        cumulative_words - F.col("size") < F.col("target")
    )
    candidates = with_finish_times.withColumn(
        "words", F.when(is_eligible, F.col("size")).otherwise(0)
    ).drop("queue", "lot", "start")
    merged = running_total(candidates, ["finish", "end"], "words", "words_so_far")
    return merged.withColumns(
        {
            "doc_id": F.col("key.doc_id"),
            "words_before": F.col("words_so_far") - F.col("words"),
            "is_taken": (F.col("words") > 0) & (F.col("words_so_far") <= budget),
        }
    )


def _compute_targets(
    extents: DataFrame, weights: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Return `extents` with each source's `target`, and the budget in words.

    Uses water-filling: the words per unit of weight increase until uncapped sources absorb the budget
    left by capped ones. Each iteration caps more sources, and few iterations are needed.
    """
    by_queue = union_by_name(
        extents, weights.select(_source_sort_key(), F.col("weight").cast("double"))
    ).groupBy("queue")
    agg_exprs = (F.max(name).alias(name) for name in ("start", "source_size"))
    weighted_extents = by_queue.agg(
        *agg_exprs, F.greatest(F.max("weight"), F.lit(0.0)).alias("weight")
    )
    sources = materialize(weighted_extents.filter("start IS NOT NULL"))

    cap = F.col("source_size") * settings.max_epochs
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 20)"))).cast("double"),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (
            total_words * settings.budget - capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped
    source_targets = sources.withColumn(
        "target", F.least(cap.cast("double"), weight * words_per_weight)
    ).drop("weight")
    return source_targets, total_words * settings.budget
