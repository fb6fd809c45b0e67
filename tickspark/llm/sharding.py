"""Sharding by extendible hashing (Fagin et al., 1979), with built-in functions only.

A bucket holds the documents whose id hashes to the same leading bits. It starts as the whole
corpus, and only a bucket over the byte limit splits, on the next bit. So a document's shard follows
from its id and the directory alone, and new documents disturb only the shards that overflow.

A bucket is numbered by its bits behind a leading 1, which makes its parent half of it. The directory
is built in levels: one aggregation settles several bits at once, and only what is still too large
goes on to a deeper level. A deep bucket therefore does not double the directory for all the others.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.files import materialize, materialize_with_metrics
from tickspark.operators.keyed import join_dimension

MAX_SHARD_BYTES = 256 * 2**20

_HASH_BITS = 62
# The first level looks this much deeper than an even spread would need, and each further level this much deeper again.
_SPARE_BITS, _BITS_PER_LEVEL = 2, 8


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """`docs` with `shard_id`, `shard_bits` (the hash prefix) and `shard_bytes`, replacing columns of those names.

    No shard has more than `max_bytes` of UTF-8 text, unless it holds a single id: a document is
    never cut, and rows that share an id stay together. Rows without an id are placed by their
    text. A null text has 0 bytes. The rows are not shuffled while the directory is small.
    """
    rows = docs.select(
        _row_hash(), F.struct("*").alias("row"), F.lit(None).alias("shard")
    )
    for depth, level in _build_shard_directory(docs, max_bytes):
        entries = level.filter("shard IS NOT NULL").withColumnRenamed("shard", "entry")
        looked_up = join_dimension(
            rows.withColumn("cell", _bucket(depth)), entries, ["cell"]
        )
        rows = looked_up.select(
            "address", "row", F.coalesce("shard", "entry").alias("shard")
        )
    row = (
        F.col("row")
        .withField("shard_id", F.col("shard.id"))
        .withField("shard_bits", F.substring(F.bin("shard.id"), 2, _HASH_BITS))
        .withField("shard_bytes", F.col("shard.bytes"))
    )
    return rows.select(row.alias("row")).select("row.*")


def sort_by_shard(sharded: DataFrame) -> DataFrame:
    """The result of `assign_shards` sorted by shard, and within each by hash, which shuffles the documents."""
    return sharded.orderBy("shard_id", _row_hash())


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under `shard_id=N` in the new `folder`, and return the manifest.

    The manifest (shard_id, shard_bits, shard_bytes, n_docs) is also stored under `_manifest`.
    """
    sharded = assign_shards(docs, max_bytes)
    arranged = sharded.repartition("shard_id").sortWithinPartitions(
        "shard_id", _row_hash()
    )
    arranged.write.partitionBy("shard_id").parquet(folder)
    written = docs.sparkSession.read.schema(sharded.schema).parquet(folder)
    manifest = written.groupBy("shard_id", "shard_bits", "shard_bytes").agg(
        F.count("*").alias("n_docs")
    )
    manifest.write.parquet(f"{folder}/_manifest/shards")
    return docs.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/_manifest/shards"
    )


def _row_hash() -> Column:
    """A row's bucket at the greatest depth."""
    digest = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    return (
        F.shiftrightunsigned(digest, 64 - _HASH_BITS)
        .bitwiseOR(1 << _HASH_BITS)
        .alias("address")
    )


def _bucket(depth: int) -> Column:
    return F.shiftright("address", _HASH_BITS - depth)


def _build_shard_directory(
    docs: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Per level its depth, and for each `cell`, a bucket of that depth, its `shard`, or null if it must split on."""
    sizes = docs.select(
        _row_hash(), F.zeroifnull(F.octet_length("text")).alias("bytes")
    )
    pending, total = materialize_with_metrics(sizes, F.zeroifnull(F.sum("bytes")))
    top = 0
    depth = (total // max_bytes).bit_length() + _SPARE_BITS
    while True:
        is_open = F.col("shard").isNull()
        level, open_cells = materialize_with_metrics(
            _build_directory_level(pending, range(top, depth + 1), max_bytes),
            F.count_if(is_open),
        )
        yield depth, level
        if not open_cells:
            return
        oversized = level.filter(is_open).select("cell")
        pending = materialize(
            join_dimension(
                pending.withColumn("cell", _bucket(depth)), oversized, ["cell"], "inner"
            )
        )
        top = depth + 1
        depth = min(depth + _BITS_PER_LEVEL, _HASH_BITS)


def _build_directory_level(rows: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Give each cell at the last of `depths` the shallowest bucket above it that need not or cannot split."""
    cells = rows.groupBy(_bucket(depths[-1]).alias("cell")).agg(
        F.sum("bytes").alias("bytes"),
        F.min("address").alias("address"),
        F.max("address").alias("last"),
    )
    paths = cells.withColumn("id", F.explode(F.array(*map(_bucket, depths))))
    is_final = (F.sum("bytes") <= max_bytes) | (F.min("address") == F.max("last"))
    buckets = paths.groupBy("id").agg(
        F.when(is_final, F.struct("id", F.sum("bytes").alias("bytes"))).alias("shard")
    )
    return paths.join(buckets, "id").groupBy("cell").agg(F.min("shard").alias("shard"))
