"""Exact Jaccard similarity self-join of documents over their word shingles.

1. Deduplicate documents that have identical shingle sets.
2. Compute the PartEnum signatures of each set, pack them into arrays and shuffle them by value. Keep
   only signatures shared by multiple sets, along with their frequency and leader (the smallest id).
3. Use each set's spare budget to prune its most frequent signatures, which are boilerplate. All sets
   rank signatures in the same order, so similar sets still both keep their rarest shared signature.
4. Group sets by the leaders of their remaining signatures, and verify each candidate group in tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.linking import DeduplicatedItems, PairVerifier, intersection_sizes
from tickspark.llm.partenum import SLOT_MASK, PartEnum
from tickspark.llm.shingles import mix_bits, shingle_set
from tickspark.llm.tasks import (
    coalesce_batches,
    map_batches,
    map_texts,
    sanitize_text,
    rebatch_by_key,
)
from tickspark.operators.keyed import broadcast_if_small

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Number of signatures packed, and later sorted, per batch.
RANGE_SIGNATURES = 2**20
# A signature is frequent if it occurs at least FREQUENT_IN_SAMPLE times in a 1-in-SAMPLE_ONE_IN document
# sample. This only affects its partitioning and ranking, never the join result.
SAMPLE_ONE_IN, FREQUENT_IN_SAMPLE = 64, 8
MAX_FREQUENT_SIGNATURES = 2**20

_PACKED_SIGNATURES_SCHEMA = (
    "range int, signatures array<long>, ids array<long>, spares array<int>"
)
_SHARED_SIGNATURES_SCHEMA = "id long, spare int, slot int, frequency long, leader long"
_RESULT_COLS = ("id AS doc_id", "size AS n_shingles", "component_id")


def find_similar_documents(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Link all `docs` whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per doc_id with `n_shingles`, `component_id` (the smallest id in the connected
    component) and `n_links` (the number of other documents linked directly). Shingles are compared
    by 64-bit hash.

    A text shorter than `width` words is a single shingle. Null texts and texts without words are never
    linked. Rows with the same id are deduplicated, keeping the one with the most shingles. Rows with
    a null id are never linked and have a null component.
    """
    deduplicated, candidates, verifier = _prepare_similarity_join(
        docs, width, threshold
    )
    return deduplicated.classes(candidates, verifier).selectExpr(
        *_RESULT_COLS, "n_links"
    )


def find_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Like `find_similar_documents` but without `n_links`, for corpora with very large near-duplicate clusters.

    Counting a cluster's links is quadratic in its size, whereas connecting it is linear.
    Candidates outside their group's largest component are still compared with the whole group.
    """
    deduplicated, candidates, verifier = _prepare_similarity_join(
        docs, width, threshold
    )
    return deduplicated.components(candidates, verifier).selectExpr(*_RESULT_COLS)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the row of `docs` with the smallest id in each connected component, unchanged.

    For duplicate ids, the row with the longest text is kept. All rows with a null id are kept.
    """
    ids_to_drop = (
        find_duplicate_groups(docs, width, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    repeated_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    unique_docs = docs.join(
        broadcast_if_small(ids_to_drop.union(repeated_ids)), "doc_id", "left_anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids.join(ids_to_drop, "doc_id", "left_anti")),
        "doc_id",
        "left_semi",
    )
    longest_docs = repeated_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct(F.length("text"), "text")).alias("row")
    )
    return unique_docs.unionByName(longest_docs.select("row.*"))


def _prepare_similarity_join(
    docs: DataFrame, width: int, threshold: float
) -> tuple[DeduplicatedItems, DataFrame, PairVerifier]:
    """Return the deduplicated documents, their candidate groups, and the verifier to run on each tile."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    exact_threshold = Fraction(str(threshold))
    items = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text("text").alias("item")
    )
    profile = map_texts(
        partial(_text_profile, width),
        "item",
        "struct<size: long, n_bytes: long, fingerprint: binary>",
    )
    deduplicated = DeduplicatedItems(items, profile)
    # A set has about as many signatures as shingles.
    num_ranges = deduplicated.distinct_size // RANGE_SIGNATURES + 1
    shared_signatures = _find_shared_signatures(
        deduplicated.distinct_items(), PartEnum(exact_threshold), width, num_ranges
    )
    return (
        deduplicated,
        _select_rarest_signatures(shared_signatures),
        partial(_verify_jaccard_pairs, width, exact_threshold),
    )


def _text_profile(width: int, text: str) -> tuple[int, int, bytes]:
    shingles = shingle_set(text, width)
    return len(shingles), len(text), xxhash.xxh3_128_digest(shingles)


def _find_shared_signatures(
    items: DataFrame, scheme: PartEnum, width: int, ranges: int
) -> DataFrame:
    """Return one row per (set, signature) for signatures that occur in more than one set."""
    frequent = _find_frequent_signatures(items, scheme, width)
    packed = map_batches(
        items,
        partial(_partition_signatures, scheme, width, ranges, frequent[0]),
        _PACKED_SIGNATURES_SCHEMA,
    )
    return map_batches(
        packed.repartition("range").sortWithinPartitions("range"),
        partial(_match_signatures, frequent),
        _SHARED_SIGNATURES_SCHEMA,
    )


def _find_frequent_signatures(
    items: DataFrame, scheme: PartEnum, width: int
) -> np.ndarray:
    """Return a three-row array of the sorted frequent signatures, their estimated frequencies, and their leaders."""
    sample = items.filter(F.pmod(F.xxhash64("id"), F.lit(SAMPLE_ONE_IN)) == 0)
    packed = map_batches(
        sample,
        partial(_partition_signatures, scheme, width, 1, np.empty(0, np.int64)),
        _PACKED_SIGNATURES_SCHEMA,
    )
    exploded = packed.select(F.inline(F.arrays_zip("signatures", "ids")))
    counts = exploded.groupBy("signatures").agg(
        F.count("*").alias("seen"), F.min("ids").alias("leader")
    )
    most_frequent = (
        counts.filter(F.col("seen") >= FREQUENT_IN_SAMPLE)
        .orderBy(F.desc("seen"), "signatures")
        .limit(MAX_FREQUENT_SIGNATURES)
    )
    table = (
        most_frequent.withColumn("seen", F.col("seen") * SAMPLE_ONE_IN)
        .toArrow()
        .sort_by("signatures")
    )
    return np.array([column.to_numpy() for column in table.columns], np.int64)


def _lookup_signatures(
    known: np.ndarray, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `signatures` found in the sorted array `known`, and their positions in it."""
    positions = np.searchsorted(known, signatures)
    # 0 is a safe sentinel: slots are never 0, so signatures are never 0 either.
    is_known = np.append(known, 0)[positions] == signatures
    return is_known, positions[is_known]


def _partition_signatures(
    scheme: PartEnum,
    width: int,
    ranges: int,
    frequent: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition signatures into ranges by value. Frequent ones are partitioned by set id to avoid skew."""

    def iter_signatures() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["item"]):
                for signatures, spare in scheme.signatures(
                    shingle_set(text.as_py(), width)
                ):
                    yield signatures, np.full(len(signatures), doc_id), np.full(
                        len(signatures), spare, np.int32
                    )

    for signatures, ids, spares in coalesce_batches(
        iter_signatures(), RANGE_SIGNATURES
    ):
        partition_keys = np.where(
            _lookup_signatures(frequent, signatures)[0], ids, signatures
        )
        range_ids = (
            mix_bits(partition_keys.view(np.uint64)) % np.uint64(ranges)
        ).astype(np.min_scalar_type(ranges))
        order = np.argsort(range_ids, kind="stable")
        unique_range_ids, starts = np.unique(range_ids[order], return_index=True)
        offsets = np.append(starts, len(order)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column[order])
            for column in (signatures, ids, spares)
        ]
        names = ["range", "signatures", "ids", "spares"]
        yield pa.record_batch(
            [unique_range_ids.astype(np.int32), *list_arrays], names=names
        )


def _match_signatures(
    frequent: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for range_batch in rebatch_by_key(batches, ["range"]):
        signatures, ids, spares = (
            range_batch[name].flatten().to_numpy()
            for name in ("signatures", "ids", "spares")
        )
        order = np.argsort(signatures)
        starts = np.flatnonzero(np.diff(signatures[order], prepend=0))
        run_lengths = np.diff(starts, append=len(order))
        frequencies, leaders = run_lengths.copy(), np.minimum.reduceat(
            ids[order], starts
        )
        is_frequent, positions = _lookup_signatures(
            frequent[0], signatures[order[starts]]
        )
        frequencies[is_frequent], leaders[is_frequent] = frequent[1:, positions]

        is_shared = is_frequent | (run_lengths > 1)
        row_indices = order[np.repeat(is_shared, run_lengths)]
        slots = (signatures[row_indices] & SLOT_MASK).astype(np.int32)
        ranking_cols = [
            np.repeat(column[is_shared], run_lengths[is_shared])
            for column in (frequencies, leaders)
        ]
        names = ["id", "spare", "slot", "frequency", "leader"]
        yield pa.record_batch(
            [ids[row_indices], spares[row_indices], slots, *ranking_cols], names=names
        )


def _select_rarest_signatures(shared_signatures: DataFrame) -> DataFrame:
    """Prune each set's most frequent signatures within its spare budget, and return `id` and `group` for the rest.

    Eliminating all matches in a PartEnum partition takes two differences if it has three signatures, and
    one if it has two or one. Dropping the first and the third therefore costs one unit of budget each.
    """
    most_frequent_first = [F.desc("frequency"), F.desc("leader"), F.desc("slot")]
    slot_window = Window.partitionBy("id", "slot").orderBy(*most_frequent_first)
    band_window = Window.partitionBy("id", "band").orderBy(*most_frequent_first, "turn")
    cumulative_cost = F.count_if(F.col("turn") != 2).over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = shared_signatures.repartition("id").withColumns(
        {
            "turn": F.row_number().over(slot_window),
            "band": F.floor(F.log2(F.col("slot") + 0.5)),
        }
    )
    return (
        ranked.withColumn("spent", cumulative_cost)
        .filter("spent > spare")
        .select("id", F.col("leader").alias("group"))
    )


def _verify_jaccard_pairs(
    width: int, threshold: Fraction, texts: pa.Array, left: slice, right: slice
) -> np.ndarray:
    shingle_sets = [shingle_set(text.as_py(), width) for text in texts]
    sizes = np.array(list(map(len, shingle_sets)))
    offsets = np.append(0, np.cumsum(sizes))
    overlaps = intersection_sizes(
        pa.LargeListArray.from_arrays(offsets, np.concatenate(shingle_sets)),
        left,
        right,
    )
    return (
        overlaps * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * threshold.numerator
    )
