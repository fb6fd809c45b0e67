"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickspark.files import materialize
from tickspark.llm import (
    decontamination,
    jaccard_join,
    jobs,
    mixing,
    sharding,
    toxicity,
)
from tickspark.llm.tables import read_corpus_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in `sf_dir` and drop flagged documents. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. Rows with no words or a null id are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, emitting zero to two copies of each document. Texts with no words are dropped."""
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHT_CYCLE)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard_id`, `shard_bits` and `shard_bytes` to every row, and sort the rows by shard."""
    return sharding.sort_by_shard(sharding.assign_shards(docs, jobs.SHARD_BYTES))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
