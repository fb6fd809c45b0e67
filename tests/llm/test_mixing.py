import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, configured, collect_records
from tickspark.llm import mixing

# Source -> (weight assigned by the cycle 5, 2, 1; document count), in code point order.
SOURCES = {
    "B": (5, 10),
    "a": (2, 400),
    "b": (1, 120),
    "ｚ": (5, 90),
    "\U0001f600": (2, 60),
    None: (1, 100),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [source for source, (_, count) in SOURCES.items() for _ in range(count)]
    return create_documents_df(
        spark,
        [
            (n, "word " * rng.randint(1, 20), None, source)
            for n, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def weights(docs):
    return mixing.assign_cyclic_weights(docs, (5, 2, 1))


@pytest.fixture(scope="module")
def plan(docs, weights):
    return collect_records(mixing.plan_mix(docs, weights))


def sum_by_source(rows: list[dict], column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row[column]
    return totals


def test_assigns_weights_in_code_point_order(weights):
    assert dict(weights.collect()) == {
        source: weight for source, (weight, _) in SOURCES.items()
    }


def test_targets_match_bisection_reference(plan):
    sizes = sum_by_source(plan, "size")
    low = 0.0
    high = 1e9
    for _ in range(100):
        mid = (low + high) / 2
        targets = {
            source: min(2 * sizes[source], mid * weight)
            for source, (weight, _) in SOURCES.items()
        }
        low, high = (
            (mid, high) if sum(targets.values()) < 1.5 * sizes.total() else (low, mid)
        )
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    assert {row["source"]: row["source_size"] for row in plan} == sizes
    assert (
        1
        < sum(targets[source] == 2 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )


def test_source_totals_are_within_one_document_of_targets(plan):
    sampled_sizes = sum_by_source(plan, "taken")
    assert all(abs(sampled_sizes[row["source"]] - row["target"]) <= 20 for row in plan)
    assert 0 <= 1.5 * sum_by_source(plan, "size").total() - sampled_sizes.total() < 20
    for source in SOURCES:
        copies = {row["copies"] for row in plan if row["source"] == source}
        assert copies <= {0, 1} or copies <= {1, 2}


def test_plan_is_independent_of_partitioning(spark, docs, weights, plan):
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(
            collect_records(mixing.plan_mix(docs.repartition(5, "text"), weights)), plan
        )


def test_mix_matches_plan_and_first_half_preserves_proportions(docs, weights, plan):
    mixed = sorted(
        collect_records(mixing.mix(docs, weights, position="n_chars")),
        key=lambda row: row["n_chars"],
    )
    assert Counter(row["doc_id"] for row in mixed) == Counter(
        {row["doc_id"]: row["copies"] for row in plan}
    )
    sized_rows = [{**row, "size": len(row["text"].split())} for row in mixed]
    assert [row["n_chars"] for row in mixed] == list(
        accumulate((row["size"] for row in sized_rows[:-1]), initial=0)
    )
    first_half = sum_by_source(
        [row for row in sized_rows if row["n_chars"] < mixed[-1]["n_chars"] / 2], "size"
    )
    assert all(abs(first_half[row["source"]] - row["target"] / 2) <= 30 for row in plan)


def test_skipping_oversized_document_does_not_oversample_other_sources(spark):
    docs = create_documents_df(
        spark,
        [
            (0, "x " * 1000, None, "huge"),
            *((n, "x " * 10, None, "small") for n in range(1, 101)),
        ],
    )
    weights = spark.createDataFrame(
        [("huge", 1), ("small", 1)], "source string, weight int"
    )
    plan = collect_records(
        mixing.plan_mix(docs, weights, mixing.MixSettings(budget=0.5))
    )
    assert sum_by_source(plan, "taken") == {"huge": 0, "small": 500}


def test_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, " \t"),
        (None, "a\xa0b c"),
        (3, "a b"),
        (3, "a b"),
        (4, "x " * 300_000),
    ]
    rows = [(*row, None, "weighted") for row in texts] + [
        (5, "a", None, "unweighted"),
        (6, "", None, "wordless"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    weights = spark.createDataFrame(
        [("weighted", 1), ("wordless", 1), ("absent", 9)], "source string, weight int"
    )
    settings = mixing.MixSettings(budget=3)
    actual = Counter(
        (row.doc_id, row.size, row.copies)
        for row in mixing.plan_mix(docs, weights, settings).collect()
    )
    excluded = [(1, 0, 0), (2, 0, 0), (5, 1, 0), (6, 0, 0)]
    assert actual == Counter(
        [*excluded, (None, 2, 2), (3, 2, 2), (3, 2, 2), (4, 300_000, 2)]
    )
    mixed = mixing.mix(docs, weights, settings)
    assert mixed.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_records(mixed)) == {
        None: 2,
        3: 4,
        4: 2,
    }


def test_empty_table(spark):
    docs = create_documents_df(spark, [])
    assert mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1,))).isEmpty()
