import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    random_text,
    table,
    with_conflicting_columns,
)
from tickspark.files import materialize

CLEAN = range(100)
TOXIC = range(100, 130)
COPIES = range(130, 140)
LEAKS = range(140, 145)
WORDLESS = (150, 151)
REPEATED = 50


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: random_text(rng, 12) for doc_id in (*CLEAN, *TOXIC, *LEAKS, None)}
    benchmark_text = random_text(rng, 3)
    # "Grumbo" is a made-up insult.
    texts |= {doc_id: texts[doc_id] + " Ka grumbo." for doc_id in TOXIC}
    texts |= {doc_id: texts[doc_id % 5] + " lo" * (doc_id % 2) for doc_id in COPIES}
    texts |= {doc_id: f"{texts[doc_id]} {benchmark_text}" for doc_id in LEAKS} | dict(
        zip(WORDLESS, (None, ""))
    )
    rows = [
        (doc_id, text, "aa", rng.choice(["a", "b", None]))
        for doc_id, text in texts.items()
    ]
    create_documents_df(spark, [*rows, rows[REPEATED]]).write.parquet(
        f"{path}/documents.parquet"
    )
    table(
        spark, "labels", [(n, 1, int(n in TOXIC)) for n in (*CLEAN, *TOXIC)]
    ).write.parquet(f"{path}/labels.parquet")
    table(spark, "benchmark", [(1, benchmark_text)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert id_counts["toxicity"] == Counter(
        [*CLEAN, REPEATED, *COPIES, *LEAKS, *WORDLESS, None]
    )
    assert id_counts["near_duplicates"] == Counter([*CLEAN, *LEAKS, *WORDLESS, None])
    assert id_counts["decontamination"] == Counter([*CLEAN, *WORDLESS, None])
    assert set(id_counts["mixing"]) <= {*CLEAN, None} and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert id_counts["mixing"].total() == pytest.approx(1.5 * 101, rel=0.05)
    assert id_counts["sharding"] == id_counts["mixing"]
    assert docs.columns == [*columns, "shard_id", "shard_bits", "shard_bytes"]


def test_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
