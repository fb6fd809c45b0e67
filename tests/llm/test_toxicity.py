import math
import random
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_records
from tickspark.llm import jobs, toxicity
from tickspark.llm.tables import read_corpus_table

# Made-up insults: one fixed word, and one stem with several suffixes.
INSULTS = ["grumbo"] * 6 + [
    f"zlorp{suffix}" for suffix in "a ed ing er ish ful ox y".split()
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [(None, "grumbo"), (900, None), (901, "")]
    labels = [(None, 0, 1), (900, 0, 0), (901, 0, None), (999, 0, 1)]
    for doc_id in range(300):
        insult = f"Ka lo {rng.choice(INSULTS)} mi. " if doc_id % 5 == 0 else ""
        docs.append(
            (
                doc_id,
                f"{random_text(rng, rng.randint(1, 9))} {insult}{random_text(rng, rng.randint(1, 9))}",
            )
        )
        labels.append((doc_id, 1, int(bool(insult))))
    duplicated_text = random_text(rng, 3) + " Harmlessword here. You grumbo."
    docs += [(doc_id, duplicated_text) for doc_id in range(1000, 1150)] + docs[5:9]
    labels += [(doc_id, 1, 1) for doc_id in range(1000, 1150)]
    return toxicity.train(
        with_conflicting_columns(create_documents_df(spark, docs)),
        table(spark, "labels", labels),
    )


def test_locates_offending_sentence_using_only_document_labels(model):
    text = "Kalo mitu rane. Sovi ünë zlorpest dape!\nRane tumi."
    (result,) = model.assess([text])
    assert result["score"] >= toxicity.THRESHOLD
    assert [text[span["start"] : span["end"]] for span in result["offending"]] == [
        "Sovi ünë zlorpest dape!"
    ]


def test_sentence_scores_combine_by_noisy_or():
    (result,) = toxicity.ToxicityModel({"bad ": 8.5, "vil": 9.0}, 0.1).assess(
        ["So bad. Fine. How vile!"]
    )
    assert len(result["offending"]) == 2
    assert result["score"] == pytest.approx(
        1 - 0.9 * math.prod(1 - span["score"] for span in result["offending"])
    )


@given(
    st.lists(
        st.sampled_from([*" .!。\n_a", ". ", "BAD", "vil", "ΟΔΟΣ", "İLK", "MAẞ"]),
        max_size=30,
    ).map("".join)
)
def test_stem_prefilter_does_not_change_scores(text):
    model = toxicity.ToxicityModel(
        dict.fromkeys(["bad ", "vil", "οδος ", "οδοσ", "İlk ".lower(), "maß"], 9.0), 0.1
    )
    prefiltered_results = list(model.assess([text]))
    with mock.patch.object(toxicity, "_stem_screen", return_value=lambda _: True):
        assert prefiltered_results == list(model.assess([text]))


def test_long_documents_cause_no_false_negatives_or_false_positives(model):
    long_text = random_text(random.Random(2), 30_000)
    clean, toxic = model.assess([long_text, long_text + " GRUMBO!!"])
    assert clean["score"] < 0.1 and toxic["score"] >= toxicity.THRESHOLD


def test_benign_words_from_duplicated_toxic_document_score_low(model):
    assert next(model.assess(["Harmlessword here."]))["score"] < 0.1


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "grumbo"),
        (3, "grumbo"),
        (3, "grumbo"),
        (4, "kalo"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scored = collect_records(toxicity.score_documents(docs, model))
    assert [(row["doc_id"], row["predicted"]) for row in scored] == [
        (1, 0),
        (2, 0),
        (None, 1),
        (3, 1),
        (3, 1),
        (4, 0),
    ]
    assert scored[0]["score"] == scored[1]["score"] == pytest.approx(model.leak)
    assert collect_records(toxicity.drop_toxic(docs, model)) == [
        row for row in collect_records(docs) if row["text"] != "grumbo"
    ]


@pytest.mark.parametrize("rows", [[], [(1, "grumbo")]])
def test_drops_no_documents_with_insufficient_training_data(spark, rows):
    docs = create_documents_df(spark, rows)
    model = toxicity.train(docs, table(spark, "labels", [(1, 1, 1)]))
    assert toxicity.drop_toxic(docs, model).count() == len(rows)


def test_held_out_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = jobs.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    pairs = [
        (row["toxic"], row["predicted"])
        for row in collect_records(predictions_df.filter("held_out"))
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.8
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.95
