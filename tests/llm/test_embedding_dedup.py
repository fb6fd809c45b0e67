import math

import numpy as np

from tests.llm.support import (
    assert_job_matches_sql,
    reference_components,
    table,
    with_conflicting_columns,
)
from tests.support import collect_records
from tickspark.llm import embedding_dedup, jobs, linking


def classes(embeddings) -> dict[int, tuple[int, int]]:
    rows = collect_records(embedding_dedup.near_duplicates(embeddings))
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)
    return {row["vec_id"]: (row["n_links"], row["component_id"]) for row in rows}


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((300, 32))
    near_threshold = base_vectors + 0.2 * rng.standard_normal(base_vectors.shape)
    cluster = base_vectors[0] + 0.13 * rng.standard_normal((150, 32))
    chain = np.array(
        [
            [math.cos(0.19 * step), math.sin(0.19 * step), *[0] * 30]
            for step in range(25)
        ]
    )
    vectors = np.vstack(
        [base_vectors, near_threshold, cluster, [cluster[0]] * 300, chain]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
        )
    )
    actual = classes(
        table(spark, "embeddings", zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    )
    assert actual == reference_components(ids.tolist(), ids[edges].tolist())


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    singletons = {vec_id: (0, vec_id) for vec_id, _, _ in rows}
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (32, [1e-40, 2e-40], 1),
    ]
    rows += [
        (40, [1.0, 0.0, 0.0, 0.0], 1),
        (41, [49.0, 7.0, 7.0, 1.0], 1),
    ]  # Cosine similarity is exactly 49/50
    actual = classes(
        with_conflicting_columns(
            table(spark, "embeddings", [*rows, (None, [1.0, 2.0], 1)])
        )
    )
    assert actual == {
        **singletons,
        30: (2, 30),
        31: (2, 30),
        32: (2, 30),
        40: (1, 40),
        41: (1, 40),
        None: (0, None),
    }


def test_empty_table(spark):
    assert classes(table(spark, "embeddings", [])) == {}


def test_more_bits_require_more_hash_tables_for_same_miss_rate():
    assert [
        embedding_dedup.required_hash_tables(bits, 0.98, 1e-6) for bits in (8, 16, 24)
    ] == [16, 33, 60]


def test_sample_embeddings_match_sql(spark, data_root):
    assert_job_matches_sql(spark, jobs.embedding_duplicates, data_root / "sf0.01")
