import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import collect_records
from tickspark.llm import sharding
from tickspark.operators import keyed


def reference_shards(
    sizes: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, int]:
    bucket = [(bits, size) for bits, size in sizes if bits.startswith(prefix)]
    total_bytes = sum(size for _, size in bucket)
    if total_bytes <= max_bytes or len(dict(bucket)) == 1:
        return {prefix: total_bytes} if bucket else {}
    return reference_shards(bucket, max_bytes, prefix + "0") | reference_shards(
        bucket, max_bytes, prefix + "1"
    )


@pytest.mark.parametrize("broadcast_bytes", [keyed.MAX_BROADCAST_BYTES, 0])
def test_splits_only_oversized_buckets(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    texts = (
        ["é" * int(rng.paretovariate(1.2) * 10) for _ in range(1000)]
        + ["copy"] * 500
        + ["x" * 50_000]
    )
    hashed_df = create_documents_df(spark, enumerate(texts)).withColumn(
        "hash", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    )
    rows = collect_records(sharding.assign_shards(hashed_df, 5000))

    assert len(rows) == len(texts) and all(
        row["hash"].startswith(row["shard_bits"]) for row in rows
    )
    expected = reference_shards(
        [(row["hash"], len(row["text"].encode())) for row in rows], 5000
    )
    assert {row["shard_bits"]: row["shard_bytes"] for row in rows} == expected
    assert all(
        row["shard_bytes"] <= max(5000, len(row["text"].encode())) for row in rows
    )
    assert all(row["shard_id"] == int("1" + row["shard_bits"], 2) for row in rows)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a" * 8),
        (None, "b" * 8),
        (None, None),
        (3, "c" * 8),
        (3, "c" * 8),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    sharded = collect_records(
        sharding.assign_shards(docs.withColumn("shard_id", F.lit("old")), 10)
    )
    assert [
        {name: row[name] for name in docs.columns} for row in sharded
    ] == collect_records(docs)
    assert [row["shard_bytes"] for row in sharded if row["text"]] == [8, 8, 16, 16]
    assert len({row["shard_id"] for row in sharded if row["text"]}) == 3


def test_written_shards_contain_each_document_exactly_once(spark, tmp_path):
    docs = create_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)]
    )
    output_dir = tmp_path / "shards"
    manifest = collect_records(sharding.write_shards(docs, str(output_dir), 400))
    assert (
        sorted(spark.read.parquet(str(output_dir)).select(*docs.columns).collect())
        == docs.collect()
    )
    assert sum(shard["n_docs"] for shard in manifest) == 200
    assert all(
        len(list(output_dir.glob(f"shard_id={shard['shard_id']}/*.parquet"))) == 1
        for shard in manifest
    )


def test_empty_table(spark, tmp_path):
    assert sharding.write_shards(
        create_documents_df(spark, []), str(tmp_path / "shards")
    ).isEmpty()
