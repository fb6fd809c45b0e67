import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, random_text, with_conflicting_columns
from tests.support import keyed, collect_records
from tickspark.llm import jobs, token_counts
from tickspark.llm.tables import read_corpus_table
from tickspark.llm.transducer import Transducer, compiled

FRAGMENTS = [
    " ",
    " " * 9,
    "▁",
    "\n",
    "\0",
    *"the ing tion a e - ======= <s> <0x41> 7 é 語 🜁".split(),
]
TEXTS = st.one_of(
    st.text(min_size=1),
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=60).map("".join),
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE).read_bytes()


@pytest.fixture(scope="module")
def library_count(model):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda text: len(processor.encode(text or ""))


@settings(deadline=None, max_examples=500)
@given(text=TEXTS, rng=st.randoms(use_true_random=False))
def test_count_matches_sentencepiece_for_any_chunking_and_grouping(
    model, library_count, text, rng
):
    transducer = compiled(model)

    def build_state_map(start: int, end: int):
        if end - start == 1 or rng.random() < 0.2:
            return transducer.state_map(text[start:end], is_first=start == 0)
        split_index = rng.randrange(start + 1, end)
        return transducer.compose(
            build_state_map(start, split_index), build_state_map(split_index, end)
        )

    assert (
        transducer.total(build_state_map(0, len(text)))
        == transducer.count(text)
        == library_count(text)
    )


def test_count_matches_sentencepiece_for_concatenated_vocabulary_pieces(
    model, library_count
):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = [
        "".join(processor.id_to_piece(rng.choices(range(len(processor)), k=8)))
        for _ in range(500)
    ]
    assert list(map(compiled(model).count, texts)) == list(map(library_count, texts))


def test_state_eviction_does_not_change_count():
    scores = {
        piece: -rank
        for rank, piece in enumerate(
            ["ab", "bc", "abc", " a", "ca", "cab", "a", "b", "c", " "]
        )
    }
    text = "".join(random.Random(1).choices("abc ", k=2000))
    assert Transducer(scores, max_states=2).count(text) == Transducer(scores).count(
        text
    )


@pytest.mark.parametrize("chunk_chars", [1000, token_counts.CHUNK_CHARS])
def test_edge_case_rows(spark, model, library_count, chunk_chars):
    long_text = random_text(random.Random(1), 2000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a"),
        (None, long_text),
        (4, long_text),
        (4, long_text),
        (4, "😀a" * 20_000),
    ]
    rows += [(5, "a" * 20_001), (6, "b"), (6, "b")]
    counts_df = token_counts.count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)), model, chunk_chars
    )
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_prefix_scan_counts_tokens_at_each_chunk_boundary(spark, model, library_count):
    text = random_text(random.Random(2), 8, "cc")
    counts = keyed(
        token_counts.count_prefix_tokens(
            create_documents_df(spark, [(1, text), (2, None)]), model, 7
        ),
        "chunk",
        "n_tokens",
    )
    assert counts == {
        chunk: library_count(text[:end])
        for chunk, end in enumerate(range(7, len(text) + 7, 7))
    }


def test_empty_table(spark, model):
    assert token_counts.count_tokens(create_documents_df(spark, []), model).isEmpty()


def test_sample_corpus(spark, data_root, library_count):
    data_dir = str(data_root / "sf0.01")
    rows = collect_records(
        jobs.document_tokens(spark, data_dir).join(
            read_corpus_table(spark, data_dir, "documents"), "doc_id"
        )
    )
    assert [row["n_tokens"] for row in rows] == [
        library_count(row["text"]) for row in rows
    ]
    assert {row["over_limit"] == (row["n_tokens"] > 4096) for row in rows} == {True}
