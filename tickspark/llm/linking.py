"""Cluster near duplicates from candidate groups without materializing pairs.

Exact duplicates are first reduced to one representative. A signature scheme then groups representatives
that may be similar. Each group is split into blocks of bounded size, and each pair of blocks (a tile)
is compared in its own task. A tile returns one row per member, with its link count in that tile
and the smallest member id it is connected to.

Counting links requires every tile of a group. Finding connected components can skip pairs that are
already known to be connected, so its cost is linear in the size of a near-duplicate cluster.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.files import materialize, materialize_with_metrics
from tickspark.llm.tasks import coalesce_batches, map_batches, rebatch_by_key
from tickspark.operators.components import find_connected_components
from tickspark.operators.keyed import broadcast_if_small, join_dimension, union_by_name

# Takes a tile's items and two slices of them; returns a boolean matrix of the similar pairs across the slices.
PairVerifier = Callable[[pa.Array, slice, slice], np.ndarray]

# Each member is shuffled once per block in its group, so blocks are as large as these limits allow.
# They shrink only when there would be fewer tiles than tasks.
BLOCK_BYTES = 2 * 2**20
BLOCK_ROWS = 1024
_MIN_BLOCK_ROWS = 32

_MATRIX_CELLS = 2**22
_RESULT_ROWS = 2**14
_TILE_COLS = ("group", "low_block", "high_block")
# A member is assigned to one block of a group and compared with blocks `first_other` through `last_other`.
_ASSIGNMENT_COLS = ("group", "block", "first_other", "last_other")


class DeduplicatedItems:
    """Rows of `id` and `item`, deduplicated so that the smallest id represents all equal items.

    `profile` is a struct computed from `item`, with fields `size` (0 if the item cannot be linked),
    `n_bytes` and `fingerprint` (identical for equal items). For duplicate ids, the row with the
    largest item is kept. Rows with a null id are never linked.
    """

    def __init__(self, items: DataFrame, profile: Column):
        self._items = items.withColumn("digest", F.xxhash64("item"))
        self._rows = materialize(
            self._items.select("id", "digest", profile.alias("p")).select(
                "id", "digest", "p.*"
            )
        )
        metadata_cols = ("size", "fingerprint", "digest", "n_bytes")
        largest_per_id = (
            self._rows.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(F.max(F.struct(*metadata_cols)).alias("row"))
        )
        self._members = largest_per_id.select("id", "row.*")
        by_fingerprint = self._members.filter("size > 0").groupBy("fingerprint")
        representatives = by_fingerprint.agg(
            F.min(F.struct("id", *metadata_cols)).alias("row"),
            F.count("*").alias("copies"),
        )
        self._representatives, self.distinct_count, self.distinct_size = (
            materialize_with_metrics(
                representatives.select("row.*", "copies"),
                F.count("*"),
                F.zeroifnull(F.sum("size")),
            )
        )

    def distinct_items(self) -> DataFrame:
        """Return `id` and `item` of the representatives. Anti-joins on the other rows' keys, as there are fewer."""
        excluded = self._rows.filter("id IS NOT NULL").join(
            self._representatives, ["id", "digest"], "left_anti"
        )
        excluded_keys = broadcast_if_small(excluded.select("id", "digest"))
        return (
            self._items.filter("id IS NOT NULL")
            .join(excluded_keys, ["id", "digest"], "left_anti")
            .select("id", "item")
        )

    def classes(self, candidates: DataFrame, similar: PairVerifier) -> DataFrame:
        """Compare the representatives that share a `group` in `candidates`, and link pairs accepted by `similar`.

        Returns one row per id and per null-id row, with id, `size`, `n_links` (the number of other ids linked
        directly, including exact duplicates) and `component_id` (the smallest id in the connected component).
        """
        links = materialize(
            self._links(_assign_all_pairs(self._entries(candidates)), similar)
        )
        return self._per_id(
            find_connected_components(links.select("id", "root")),
            links.select("id", "links"),
        )

    def components(self, candidates: DataFrame, similar: PairVerifier) -> DataFrame:
        """Like `classes` but without `n_links`, so pairs within an already connected cluster can be skipped.

        The first pass only compares members within each block. This resolves all single-block groups
        and connects most of each cluster. The second pass compares all pairs that remain unresolved.
        """
        entries = self._entries(candidates)
        roots = find_connected_components(
            self._links(_assign_within_blocks(entries), similar).select("id", "root")
        )
        assignments, num_unresolved_pairs = _assign_unresolved_pairs(
            entries.filter("blocks > 1"), roots
        )
        if num_unresolved_pairs:
            roots = find_connected_components(
                roots.union(self._links(assignments, similar).select("id", "root"))
            )
        return self._per_id(roots).drop("n_links")

    def _entries(self, candidates: DataFrame) -> DataFrame:
        """Return one row per representative and non-singleton `group`, with the group's number of `blocks`."""
        entries = materialize(
            _merged(candidates).join(
                self._representatives.drop("fingerprint", "size"), "id"
            )
        )
        group_sizes, num_pairs = materialize_with_metrics(
            entries.groupBy("group").agg(
                F.count("*").alias("members"), F.sum("n_bytes").alias("n_bytes")
            ),
            F.zeroifnull(F.sum(F.col("members") ** 2 / 2)),
        )
        num_blocks = _block_count(
            F.col("members"),
            F.col("n_bytes"),
            _target_block_rows(entries.sparkSession, num_pairs),
        )
        return join_dimension(
            entries,
            group_sizes.select("group", num_blocks.alias("blocks")),
            ["group"],
            "inner",
        )

    def _links(self, assignments: DataFrame, similar: PairVerifier) -> DataFrame:
        """Shuffle items to the tiles given by `assignments` and compare them within each tile."""
        assignments_by_item = assignments.groupBy("id", "digest", "copies").agg(
            F.collect_list(F.struct(*_ASSIGNMENT_COLS)).alias("seats")
        )
        return _compare_in_tiles(
            self._items.join(broadcast_if_small(assignments_by_item), ["id", "digest"]),
            similar,
        )

    def _per_id(self, roots: DataFrame, *link_counts: DataFrame) -> DataFrame:
        """Propagate each representative's root and link count to its exact duplicates."""
        duplicate_links = self._representatives.select(
            "id", "fingerprint", (F.col("copies") - 1).alias("links")
        )
        by_id = union_by_name(
            duplicate_links, roots.withColumnRenamed("node", "id"), *link_counts
        ).groupBy("id")
        totals = by_id.agg(
            F.max("fingerprint").alias("fingerprint"),
            F.sum("links").alias("links"),
            F.min("root").alias("root"),
        )
        linked = totals.filter("links > 0 OR root IS NOT NULL")
        linked = linked.select(
            "fingerprint", "links", F.coalesce("root", "id").alias("root")
        )
        members = join_dimension(
            self._members.select("id", "size", "fingerprint"), linked, ["fingerprint"]
        )
        return union_by_name(members, self._rows.filter("id IS NULL")).select(
            "id",
            "size",
            F.zeroifnull("links").alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )


def intersection_sizes(sets: pa.ListArray, left: slice, right: slice) -> np.ndarray:
    """Return the intersection size of each set in `left` with each other set in `right`."""
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    values = values[order]
    set_indices = pc.list_parent_indices(sets).to_numpy()[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indices = set_indices[is_shared]
    col_indices = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((left.stop - left.start, right.stop - right.start))
    num_cols = col_indices[-1] + 1 if len(col_indices) else 0
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, num_cols, chunk_size):
        chunk = slice(*np.searchsorted(col_indices, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), min(chunk_size, num_cols - start)), np.float32)
        incidence[set_indices[chunk], col_indices[chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _merged(candidates: DataFrame) -> DataFrame:
    """Drop singleton groups from `candidates` and merge groups that largely overlap.

    A near-duplicate cluster produces many groups with mostly the same members. Each group is therefore
    merged into the most common first group of its members, if at least a third of them share it.
    Merging never loses a candidate pair.
    """
    entries = candidates.repartition("id").distinct()
    entries = materialize(
        entries.withColumn("first", F.min("group").over(Window.partitionBy("id")))
    )
    overlap_counts = entries.groupBy("group", "first").count().groupBy("group")
    group_stats = overlap_counts.agg(
        F.sum("count").alias("members"), F.max(F.struct("count", "first")).alias("best")
    )
    should_merge = (F.col("best.count") > 1) & (
        3 * F.col("best.count") >= F.col("members")
    )
    target_group = F.when(should_merge, F.col("best.first")).otherwise(F.col("group"))
    group_mapping = group_stats.filter("members > 1").select(
        "group", target_group.alias("target")
    )
    return (
        join_dimension(entries, group_mapping, ["group"], "inner")
        .selectExpr("id", "target AS group")
        .repartition("id")
        .distinct()
    )


def _task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _target_block_rows(spark: SparkSession, pairs: float) -> float:
    """Return the block size that gives about one tile per task for the given number of `pairs`."""
    return min(max(math.sqrt(pairs / _task_count(spark)), _MIN_BLOCK_ROWS), BLOCK_ROWS)


def _block_count(num_members: Column, n_bytes: Column, block_rows: float) -> Column:
    return F.least(
        num_members, F.ceil(F.greatest(num_members / block_rows, n_bytes / BLOCK_BYTES))
    )


def _assign_all_pairs(entries: DataFrame) -> DataFrame:
    block = F.pmod(F.xxhash64("id"), "blocks")
    return entries.withColumns(
        {"block": block, "first_other": F.lit(0), "last_other": F.col("blocks") - 1}
    )


def _assign_within_blocks(entries: DataFrame) -> DataFrame:
    """Assign members to blocks for within-block comparison.

    Multi-block groups are hashed twice with different salts, so each set of blocks connects the other.
    """
    salted = entries.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int")))
    )
    block = F.col("deal") * F.col("blocks") + F.pmod(F.xxhash64("id", "deal"), "blocks")
    return salted.withColumns(
        {"block": block, "first_other": block, "last_other": block}
    )


def _assign_unresolved_pairs(
    entries: DataFrame, roots: DataFrame
) -> tuple[DataFrame, float]:
    """Return block assignments for all pairs in a group except those within its core, and an estimated pair count.

    The core is the group's largest component in `roots`. Non-core members fill the first blocks and are
    compared with every block. Core members fill the remaining blocks and are only compared with non-core blocks.
    """
    with_roots = entries.join(
        broadcast_if_small(roots.withColumnRenamed("node", "id")), "id", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "id"))
    component_sizes = with_roots.groupBy("group", "root").agg(
        F.count("*").alias("members"), F.sum("n_bytes").alias("n_bytes")
    )
    largest = F.max(F.struct("members", "n_bytes", "root"))
    groups = component_sizes.groupBy("group").agg(
        largest.alias("core"),
        (F.sum("members") - largest["members"]).alias("rest"),
        (F.sum("n_bytes") - largest["n_bytes"]).alias("rest_bytes"),
    )
    core, rest = F.col("core"), F.col("rest")
    groups, num_pairs = materialize_with_metrics(
        groups.filter(rest > 0),
        F.zeroifnull(F.sum(rest * (core["members"] + rest / 2))),
    )
    block_rows = _target_block_rows(entries.sparkSession, num_pairs)
    layouts = groups.select(
        "group",
        core["root"].alias("core_root"),
        _block_count(core["members"], core["n_bytes"], block_rows).alias("core_blocks"),
        _block_count(rest, F.col("rest_bytes"), block_rows).alias("rest_blocks"),
    )

    in_core = F.col("root") == F.col("core_root")
    id_hash = F.xxhash64("id")
    core_blocks = F.col("core_blocks")
    rest_blocks = F.col("rest_blocks")
    assignment_cols = {
        "block": F.when(in_core, rest_blocks + F.pmod(id_hash, core_blocks)).otherwise(
            F.pmod(id_hash, rest_blocks)
        ),
        "first_other": F.lit(0),
        "last_other": F.when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
        - 1,
    }
    return (
        join_dimension(with_roots, layouts, ["group"], "inner").withColumns(
            assignment_cols
        ),
        num_pairs,
    )


def _compare_in_tiles(members: DataFrame, similar: PairVerifier) -> DataFrame:
    block = F.col("block")
    other_block = F.col("other")
    tiles = (
        members.select("*", F.inline("seats"))
        .withColumn(
            "earlier",
            F.filter(
                F.array_distinct("seats.group"), lambda group: group < F.col("group")
            ),
        )
        .withColumn("other", F.explode(F.sequence("first_other", "last_other")))
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
            }
        )
        .select(*_TILE_COLS, "block", "id", "copies", "earlier", "item")
    )
    sorted_tiles = _repartition_round_robin(tiles).sortWithinPartitions(
        *_TILE_COLS, "block", "id"
    )
    return map_batches(
        sorted_tiles,
        partial(_compare_tile_batches, similar),
        "id long, links long, root long",
    )


def _repartition_round_robin(tiles: DataFrame) -> DataFrame:
    """Assign a group's tiles to consecutive partitions. Hashing would overload some tasks and leave others idle."""
    num_partitions = _task_count(tiles.sparkSession)
    high_block = F.col("high_block")
    tile_index = (
        F.hash("group")
        + F.shiftright(high_block * (high_block + 1), 1)
        + F.col("low_block")
    )
    return tiles.repartitionById(
        num_partitions, F.pmod(tile_index, F.lit(num_partitions)).cast("int")
    )


def _compare_tile_batches(
    similar: PairVerifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = (
        _compare_tile(tile, similar) for tile in rebatch_by_key(batches, _TILE_COLS)
    )
    for columns in coalesce_batches(results, _RESULT_ROWS):
        yield pa.record_batch(columns, names=["id", "links", "root"])


def _compare_tile(
    tile: pa.RecordBatch, similar: PairVerifier
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, link count and root of each linked member. A pair counts only in its first shared group."""
    ids = tile["id"].to_numpy()
    if (is_duplicate := ids[1:] == ids[:-1]).any():
        return _compare_tile(tile.filter(np.append(True, ~is_duplicate)), similar)
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left = slice(0, int(np.searchsorted(blocks, tile["low_block"][0].as_py(), "right")))
    right = slice(
        int(np.searchsorted(blocks, tile["high_block"][0].as_py())), len(tile)
    )

    adjacency = similar(tile["item"], left, right)
    if len(tile["earlier"].flatten()):
        adjacency &= intersection_sizes(tile["earlier"], left, right) == 0
    src, dst = np.nonzero(np.triu(adjacency, 1 - right.start))
    dst += right.start
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    return (
        ids[link_counts > 0],
        link_counts[link_counts > 0],
        _find_component_roots(ids, src, dst)[link_counts > 0],
    )


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each id's connected component. Edge endpoints `src` and `dst` index into `ids`."""
    parents = np.arange(len(ids))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, parents, ids)
    return min_ids[parents]
