import random

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_records
from tickspark.llm import jobs, language_id
from tickspark.llm.gru import PADDING, BiGru
from tickspark.llm.tables import read_corpus_table


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 5, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 60 + ["bb", "cc"] * 8)
    ]
    edge_case_rows = [
        (100, None, "xx"),
        (101, "123", "yy"),
        (102, "kalo", None),
        rows[0],
    ]
    return language_id.train(
        with_conflicting_columns(create_documents_df(spark, rows + edge_case_rows)),
        steps=60,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(*(weights.astype(float) for weights in BiGru.random(3, 4, rng)))
    symbols = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    symbols[4:, 0] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(symbols)[:, labels, np.arange(6)][symbols != PADDING]
        ).mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        perturbation = 1e-6 * rng.standard_normal(weights.shape)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        loss_minus = compute_loss()
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_classifies_unseen_texts(model):
    rng = random.Random(2)
    assert model.languages == tuple(SYLLABLES)
    predictions = model.pooled(
        random_text(rng, 1, lang) for lang in list(SYLLABLES) * 20
    )
    assert [row["lang_pred"] for row in predictions] == list(SYLLABLES) * 20


def test_pools_predictions_over_entire_long_text(model):
    rng = random.Random(3)
    prefix = random_text(rng, 2000, "bb")
    body = random_text(rng, 6000, "aa")
    before, mixed, after = model.pooled(["про ла", prefix + body, "про ла"])
    assert mixed["lang_pred"] == "aa"
    assert mixed["score"] == pytest.approx(
        len(body) / len((prefix + body).encode()), abs=0.03
    )
    assert before == pytest.approx(after)


def test_language_spans_cover_every_byte(spark, model):
    rng = random.Random(4)
    first = random_text(rng, 10, "cc")
    second = random_text(rng, 10, "aa")
    spans = collect_records(
        language_id.language_spans(
            create_documents_df(spark, [(1, first + second), (2, None), (3, "")]), model
        )
    )
    assert [span["start"] for span in spans] + [len((first + second).encode())] == [
        0
    ] + [span["end"] for span in spans]
    assert (spans[0]["lang"], spans[-1]["lang"]) == ("cc", "aa")
    assert abs(spans[0]["end"] - len(first.encode())) <= language_id.WINDOW_BYTES


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 ☃"),
        (None, "проени"),
        (4, "kalomi"),
        (4, "kalomi"),
    ]
    actual = collect_records(
        language_id.identify(
            with_conflicting_columns(create_documents_df(spark, rows)), model
        )
    )
    assert [row["lang_pred"] for row in actual] == [
        "und",
        "und",
        "und",
        "cc",
        "aa",
        "aa",
    ]
    assert [row["score"] for row in actual[:3]] == [0, 0, 0] and all(
        0.5 < row["score"] <= 1 for row in actual[3:]
    )


def test_empty_training_set(spark):
    model = language_id.train(create_documents_df(spark, []))
    assert language_id.identify(create_documents_df(spark, []), model).isEmpty()
    assert tuple(
        language_id.identify(create_documents_df(spark, [(1, "kalo")]), model).first()
    ) == (1, "und", 0)


def test_held_out_accuracy(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions = jobs.document_languages(spark, sf_dir).join(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
