"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Each hash table buckets a vector by which side of several random hyperplanes it lies on. This stage
shuffles bucket ids, not vectors. Buckets with multiple members are then keyed by their smallest vector id,
and a vector is shuffled once per distinct key, so a pair that collides in many tables is compared once.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.linking import DeduplicatedItems
from tickspark.llm.tasks import map_batches
from tickspark.operators.keyed import join_dimension

THRESHOLD = 0.98
MISS_RATE = 1e-6

# Hash bits per table beyond those needed to index all vectors, so that unrelated vectors rarely collide.
_EXTRA_HASH_BITS = 8
_PROJECTIONS_PER_BATCH = 2**21


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    seed: int = 0,
) -> DataFrame:
    """Link rows of `embeddings` (vec_id, embedding, label) with the same label and cosine similarity >= `threshold`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is missed with
    probability `miss_rate` regardless of table size, and more similar pairs far less often. Returns one
    row per vec_id with `n_links` (number of directly linked vectors), `component_id` (the smallest id
    in its connected component) and `kept` (whether vec_id equals component_id).

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label
    are never linked, nor are vectors of different dimensions. Rows are deduplicated by id.
    Rows with a null id are never linked, have a null component and are kept.
    """
    item = F.struct(
        F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector")
    )
    deduplicated = DeduplicatedItems(
        embeddings.select(F.col("vec_id").cast("long").alias("id"), item.alias("item")),
        _embedding_profile(),
    )
    bits = deduplicated.distinct_count.bit_length() + _EXTRA_HASH_BITS
    assign_buckets = partial(
        _assign_lsh_buckets,
        required_hash_tables(bits, threshold, miss_rate),
        bits,
        seed,
    )
    vectors = deduplicated.distinct_items().select(
        "id", "item.vector", F.xxhash64("item.label").alias("scope")
    )
    assignments = map_batches(vectors, assign_buckets, "id long, bucket long")
    buckets = assignments.groupBy("bucket").agg(
        F.min("id").alias("group"), F.count("*").alias("members")
    )
    candidates = join_dimension(
        assignments, buckets.filter("members > 1").drop("members"), ["bucket"], "inner"
    )
    components = deduplicated.classes(
        candidates.select("id", "group"), partial(_verify_cosine_pairs, threshold)
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def required_hash_tables(bits: int, threshold: float, miss_rate: float) -> int:
    """Return the number of hash tables needed for a false-negative rate of at most `miss_rate` at the threshold."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )


def _embedding_profile() -> Column:
    vector = F.col("item.vector")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("item.label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return F.struct(
        F.when(is_valid, F.size(vector)).otherwise(0).alias("size"),
        (8 * F.size(vector)).alias("n_bytes"),
        F.unhex(F.sha2(F.to_json("item"), 224)).alias("fingerprint"),
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix.

    Each row is scaled by a power of two, which is exact and avoids overflow or underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _assign_lsh_buckets(
    tables: int, bits: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one bucket id per vector and hash table: its sign bits, salted by table, dimension and label."""
    chunk_size = max(1, _PROJECTIONS_PER_BATCH // (tables * bits))
    for batch in batches:
        dims = pc.list_value_length(batch["vector"]).to_numpy()
        for dim in np.unique(dims).tolist():
            rng = np.random.default_rng([seed, dim])
            hyperplanes = rng.standard_normal((dim, tables * bits))
            offsets = rng.integers(2**63, size=tables)
            dim_batch = batch.filter(dims == dim)
            for chunk in (
                dim_batch[start : start + chunk_size]
                for start in range(0, len(dim_batch), chunk_size)
            ):
                signs = (_to_scaled_matrix(chunk["vector"]) @ hyperplanes > 0).reshape(
                    len(chunk), tables, bits
                )
                buckets = (
                    signs @ (1 << np.arange(bits))
                    + offsets
                    + chunk["scope"].to_numpy()[:, None]
                )
                yield pa.record_batch(
                    {
                        "id": np.repeat(chunk["id"].to_numpy(), tables),
                        "bucket": buckets.ravel(),
                    }
                )


def _verify_cosine_pairs(
    threshold: float, items: pa.StructArray, left: slice, right: slice
) -> np.ndarray:
    """Return a boolean matrix marking the `left`-`right` pairs with cosine similarity >= `threshold`.

    Only vectors with the same label and dimension are compared, since bucket ids can collide across them.
    """
    vectors = items.field("vector")
    rows_by_key: dict[tuple[str, int], list[int]] = {}
    for row, key in enumerate(
        zip(items.field("label").to_pylist(), vectors.value_lengths().to_pylist())
    ):
        rows_by_key.setdefault(key, []).append(row)
    adjacency = np.zeros((len(items), len(items)), bool)
    for rows in map(np.array, rows_by_key.values()):
        matrix = _to_scaled_matrix(vectors.take(rows))
        in_left = rows < left.stop
        in_right = rows >= right.start
        norms = np.linalg.norm(matrix, axis=1)
        similarities = (
            matrix[in_left]
            @ matrix[in_right].T
            / np.outer(norms[in_left], norms[in_right])
        )
        adjacency[np.ix_(rows[in_left], rows[in_right])] = similarities >= threshold
    return adjacency[left, right]
