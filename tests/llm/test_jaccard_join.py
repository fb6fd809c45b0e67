import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_job_matches_sql,
    reference_components,
    create_documents_df,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_records
from tickspark.llm import jaccard_join, jobs, linking
from tickspark.llm.partenum import PartEnum
from tickspark.llm.shingles import shingle_set
from tickspark.operators import keyed


def reference_shingles(text: str) -> set[tuple[bytes, ...]]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def brute_force_join(texts: dict[int, str]) -> dict[int, tuple[int, int, int]]:
    sets = {doc_id: reference_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 0 < 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return {
        doc_id: (len(sets[doc_id]), *node_info)
        for doc_id, node_info in reference_components(sets, edges).items()
    }


def run_similarity_join(docs) -> dict[int, tuple[int, int, int]]:
    rows = collect_records(jaccard_join.find_similar_documents(docs))
    return {
        row["doc_id"]: (row["n_shingles"], row["n_links"], row["component_id"])
        for row in rows
    }


def run_duplicate_groups(docs) -> dict[int, int]:
    return {
        row["doc_id"]: row["component_id"]
        for row in collect_records(jaccard_join.find_duplicate_groups(docs))
    }


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Generate pairs straddling the threshold and band boundaries, a chain, a cluster of variants, and boilerplate."""
    rng, docs = random.Random(1), []
    for size in (5, 10, 190, 200, 240, 385, 480, 3000):
        base = random_words(rng, size + 4)
        docs += [base, base[: size * 4 // 5 + 4], base[-(size * 4 // 5 + 3) :]]
    chain_words = random_words(rng, 400)
    docs += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    base, boilerplate = random_words(rng, 150), random_words(rng, 60)
    docs += [
        [word if rng.random() > 0.015 else "x" + word for word in base]
        for _ in range(120)
    ] + [base] * 100
    docs += [boilerplate + random_words(rng, rng.randint(0, 80)) for _ in range(60)]
    return dict(zip(rng.sample(range(-500, 500), len(docs)), map(" ".join, docs)))


def test_matches_brute_force(spark, texts):
    assert run_similarity_join(
        create_documents_df(spark, texts.items())
    ) == brute_force_join(texts)


def test_matches_brute_force_with_forced_splitting_and_salting(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 16)
    monkeypatch.setattr(jaccard_join, "RANGE_SIGNATURES", 1000)
    monkeypatch.setattr(jaccard_join, "SAMPLE_ONE_IN", 3)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 0)
    assert run_similarity_join(
        create_documents_df(spark, texts.items())
    ) == brute_force_join(texts)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Set the block size to eight and record the number of rows each pass sends to its tiles."""
    counts, map_batches = [], linking.map_batches

    def map_batches_spy(df, *args):
        counts.append(df.count())
        return map_batches(df, *args)

    monkeypatch.setattr(linking, "BLOCK_ROWS", 8)
    monkeypatch.setattr(linking, "map_batches", map_batches_spy)
    return counts


def test_grouping_finds_isolated_pairs_across_blocks(spark, texts, tile_rows):
    """Duplicate pairs share a template with a large cluster, making them its candidates, but match only in pairs."""
    rng = random.Random(2)
    template = random_words(rng, 150)
    docs = [template + random_words(rng, 1) for _ in range(80)]
    docs += [
        template[:pos] + [word] + template[pos:] + random_words(rng, 14)
        for pos in range(9, 140, 4)
        for word in "xx"
    ]
    texts = texts | dict(enumerate(map(" ".join, docs), 1000))
    assert run_duplicate_groups(create_documents_df(spark, texts.items())) == {
        doc_id: row[-1] for doc_id, row in brute_force_join(texts).items()
    }
    assert len(tile_rows) == 2


def test_groups_large_near_duplicate_cluster_with_linear_work(spark, tile_rows):
    base = " ".join(random_words(random.Random(3), 100))
    cluster = {doc_id: f"{base} page{doc_id}" for doc_id in range(2000)}
    assert run_duplicate_groups(
        create_documents_df(spark, cluster.items())
    ) == dict.fromkeys(cluster, 0)
    assert sum(tile_rows) <= 4 * len(cluster)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 1500),
    st.floats(0, 1),
    st.sampled_from(["0.5", "0.8", "0.95"]),
    st.sampled_from([1, 96, 2**20]),
)
def test_similar_sets_share_a_signature(n_common, split_fraction, threshold, stride):
    """`stride` concentrates the features in a few partitions to simulate worst-case skew."""
    exact_threshold = Fraction(threshold)
    n_extra = int(n_common / exact_threshold) - n_common
    features = (
        np.random.default_rng(n_common)
        .choice(2**40, n_common + n_extra, replace=False)
        .astype(np.uint64)
        * stride
    )
    split_index = int(split_fraction * n_extra)
    left_signatures, right_signatures = (
        {
            signature
            for signatures, _ in PartEnum(exact_threshold).signatures(subset)
            for signature in signatures.tolist()
        }
        for subset in (features[: n_common + split_index], features[split_index:])
    )
    assert left_signatures & right_signatures


@given(st.text("aAbÄä \t\n\x0b\x1c\xa0", max_size=60))
def test_shingle_counts(text):
    assert len(shingle_set(text, 5)) == len(reference_shingles(text))


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, " \n"),
        (5, "One two"),
        (6, "one\tTWO "),
        (7, "one two three"),
    ],
    *[
        (8, "Ä b"),
        (9, "ä b"),
        (10, "a b c d e f"),
        (10, "a b c d e f"),
        (10, "g"),
        (None, "one two"),
    ],
    (11, " ".join(map(str, range(200_000)))),
    (12, " ".join(map(str, range(10_000, 210_000)))),
]


def test_edge_case_rows(spark):
    expected = brute_force_join(
        {doc_id: text or "" for doc_id, text in reversed(EDGE_CASE_ROWS) if doc_id}
    )
    assert run_similarity_join(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    ) == {**expected, None: (1, 0, None)}
    assert expected[6] == (1, 1, 5) and expected[12][1:] == (1, 11)


def test_keeps_one_row_per_duplicate_group(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS[:-2]))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row["doc_id"] or 0, row["text"]) for row in collect_records(deduplicated_df)
    ) == [(0, "one two"), *EDGE_CASE_ROWS[:5], *EDGE_CASE_ROWS[6:10]]


def test_empty_table(spark):
    assert run_similarity_join(create_documents_df(spark, [])) == {}


def test_sample_corpus_matches_sql(spark, data_root):
    assert_job_matches_sql(spark, jobs.document_duplicates, data_root / "sf0.01")
