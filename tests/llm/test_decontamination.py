import random

import pytest

from tests.llm.support import (
    assert_job_matches_sql,
    create_documents_df,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_records
from tickspark.llm import decontamination, jobs
from tickspark.operators import keyed

BENCHMARK_ITEM = "What is the boiling point of made up liquid number nine at sea level?"


def shingles(split: list[str]) -> set[tuple[str, ...]]:
    return set(zip(*(split[offset:] for offset in range(5))))


@pytest.mark.parametrize("broadcast_bytes", [keyed.MAX_BROADCAST_BYTES, 0])
def test_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    template = "which of the following is the best answer".split()
    items = [
        random_words(rng, size)
        for size in (5, 6, 9, 12, 13, 20, 21, 36, 37, 68, 69, 300)
    ]
    items += [template + random_words(rng, 20) for _ in range(5)]
    docs = [random_words(rng, 50_000) + items[2], template * 3]
    for item in items * 12:
        truncated = item[: round(len(item) * rng.uniform(0.75, 1))]
        edited = [word if rng.random() > 0.01 else "x" for word in truncated]
        docs.append(
            random_words(rng, rng.randint(0, 200))
            + edited * rng.randint(1, 3)
            + rng.choice([[], template, items[0]])
        )

    expected = {
        (doc_id, item_id): len(doc_shingles & item_shingles) / len(item_shingles)
        for doc_id, doc_shingles in enumerate(map(shingles, docs))
        for item_id, item_shingles in enumerate(map(shingles, items))
        if 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    }
    leaks = decontamination.find_leaks(
        create_documents_df(spark, enumerate(map(" ".join, docs))),
        table(spark, "benchmark", enumerate(map(" ".join, items))),
    )
    assert {
        (doc_id, item_id): containment
        for doc_id, item_id, containment in leaks.collect()
    } == expected
    assert 0.8 in expected.values() and (0, 2) in expected


def test_edge_case_rows(spark):
    reformatted = "Quiz:\n" + " | ".join(BENCHMARK_ITEM.upper().split())
    rows = [
        (1, None),
        (2, ""),
        (3, reformatted),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, "clean"),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
    ]
    rows += [(5, "Yes, sir!"), (6, "yes sir it is so"), (7, "?")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_rows = [
        (9, BENCHMARK_ITEM),
        (8, BENCHMARK_ITEM),
        (1, None),
        (2, "?"),
        (None, "yes sir"),
    ]
    items = with_conflicting_columns(table(spark, "benchmark", benchmark_rows))

    actual = [
        tuple(row) for row in decontamination.score_contamination(docs, items).collect()
    ]
    leaked = (True, 1, 1.0, 8)
    clean = (False, 0, 0.0, None)
    expected_scores = [
        clean,
        clean,
        leaked,
        leaked,
        leaked,
        clean,
        leaked,
        clean,
        (True, 1, 1.0, None),
        clean,
        clean,
    ]
    assert actual == [
        (doc_id, *score) for (doc_id, _), score in zip(rows, expected_scores)
    ]
    clean_rows = [
        row
        for row, score in zip(collect_records(docs), expected_scores)
        if score is clean
    ]
    assert collect_records(decontamination.drop_contaminated(docs, items)) == clean_rows


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_empty_tables(spark, docs, items):
    clean_df = decontamination.drop_contaminated(
        create_documents_df(spark, docs), table(spark, "benchmark", items)
    )
    assert clean_df.count() == len(docs)


def test_sample_corpus_matches_sql(spark, data_root):
    assert_job_matches_sql(spark, jobs.benchmark_contamination, data_root / "sf0.01")
