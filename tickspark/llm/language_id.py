"""Language identification with a bidirectional GRU over UTF-8 bytes.

Each text is split into windows, and the network predicts language probabilities for every byte.
Document probabilities are the mean over all bytes. Windows are also the unit of backpropagation
through time. They are processed in batches, so one long text takes the same time and memory as
many short ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.gru import PADDING, BiGru
from tickspark.llm.tasks import coalesce_batches, map_text_batches

UNDETERMINED = "und"
MAX_TRAINING_WINDOWS = 20_000
WINDOW_BYTES = 64

_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: BiGru

    def pooled(self, texts: Iterable[str]) -> Iterator[dict]:
        """Yield each text's most likely language and its mean probability."""
        for chunks in self._by_text(texts):
            totals = sum(chunk.sum(axis=0).sum(axis=1, dtype=float) for chunk in chunks)
            yield {
                "lang_pred": self.languages[totals.argmax()],
                "score": totals.max() / (totals.sum() or 1),
            }

    def spans(self, texts: Iterable[str]) -> Iterator[list[dict]]:
        """Yield each text's spans of consecutive bytes with the same predicted language."""
        for chunks in self._by_text(texts):
            labels = np.concatenate(
                [chunk.argmax(axis=1).T[chunk.any(axis=1).T] for chunk in chunks]
            )
            boundaries = np.flatnonzero(np.diff(labels, prepend=-1, append=-1)).tolist()
            yield [
                {"start": start, "end": end, "lang": self.languages[labels[start]]}
                for start, end in pairwise(boundaries)
            ]

    def _by_text(self, texts: Iterable[str]) -> Iterator[Iterator[np.ndarray]]:
        """Yield one iterator per text over its window probabilities, in order and in chunks of bounded size."""

        def iter_indexed_windows() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            stride = _WINDOWS_PER_BATCH * WINDOW_BYTES
            for text_index, content in enumerate(map(str.encode, texts)):
                for start in range(0, len(content) or 1, stride):
                    windows = _split_into_windows(content[start : start + stride])
                    yield np.full(len(windows), text_index), windows

        def iter_indexed_probabilities() -> Iterator[tuple[int, np.ndarray]]:
            for text_indices, windows in coalesce_batches(
                iter_indexed_windows(), _WINDOWS_PER_BATCH
            ):
                probabilities = self.network.probabilities(
                    np.ascontiguousarray(windows.T, np.intp)
                )
                for start, end in pairwise(
                    np.flatnonzero(np.diff(text_indices, prepend=-1, append=-1))
                ):
                    yield text_indices[start], probabilities[:, :, start:end]

        for _, chunks in groupby(iter_indexed_probabilities(), itemgetter(0)):
            yield map(itemgetter(1), chunks)


def train(
    docs: DataFrame,
    max_windows: int = MAX_TRAINING_WINDOWS,
    units: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on `docs` to predict `lang` from `text`.

    The network is fitted on at most `max_windows` windows, hash-sampled from anywhere in the texts
    with an equal share per language. Rows with a null language or no letters are ignored; if no
    rows remain, the model only predicts "und". Training is deterministic for the same rows.
    Increase `units` and `steps` when training on many languages.
    """
    rng = np.random.default_rng(seed)
    samples = _sample_training_windows(docs, max_windows, seed).collect()
    languages = tuple(sorted({row.lang for row in samples})) or (UNDETERMINED,)
    network = BiGru.random(len(languages), units, rng)
    if samples:
        symbols = np.concatenate([_split_into_windows(row.window) for row in samples]).T
        labels = np.array([languages.index(row.lang) for row in samples])
        # Truncate a quarter of the examples, since texts and their final windows can be short.
        lengths = rng.integers(1, 4 * WINDOW_BYTES, len(samples))
        symbols[np.arange(WINDOW_BYTES)[:, None] >= lengths] = PADDING
        network.fit(symbols, labels, steps, rng)
    return LanguageModel(languages, network)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, `lang_pred` and `score` (its mean probability over all bytes) for each row of `docs`.

    Null texts and texts without letters get "und" with score 0. Null and duplicate ids are passed through.
    """
    prediction = map_text_batches(
        model.pooled, "text", "struct<lang_pred: string, score: double>"
    )
    scored = docs.select(
        "doc_id", _has_letter().alias("has_letter"), prediction.alias("found")
    )
    is_known = F.col("has_letter") & (F.col("found.lang_pred") != UNDETERMINED)
    return scored.select(
        "doc_id",
        F.when(is_known, F.col("found.lang_pred"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(is_known, F.col("found.score")).otherwise(0.0).alias("score"),
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per language span: doc_id, start, end (UTF-8 byte offsets, end exclusive) and lang.

    This shows where a multilingual document switches language. Null and empty texts produce no rows.
    """
    spans = map_text_batches(
        model.spans, "text", "array<struct<start: int, end: int, lang: string>>"
    )
    return docs.select("doc_id", F.inline(spans))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _split_into_windows(content: bytes) -> np.ndarray:
    """Split `content` into padded windows, one per row. Always returns at least one window."""
    symbols = np.full(
        max(1, -(-len(content) // WINDOW_BYTES)) * WINDOW_BYTES, PADDING, np.int16
    )
    symbols[: len(content)] = np.frombuffer(content, np.uint8)
    return symbols.reshape(-1, WINDOW_BYTES)


def _sample_training_windows(docs: DataFrame, limit: int, seed: int) -> DataFrame:
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang",
        F.col("text").cast("binary").alias("content"),
        F.xxhash64("text", F.lit(seed)).alias("digest"),
        F.ceil(F.octet_length("text") / WINDOW_BYTES).cast("int").alias("n_windows"),
    )
    # Each language needs at least one training window, so `limit` also caps the number of languages.
    totals = (
        labelled.groupBy("lang")
        .agg(F.sum("n_windows").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    window_counts = totals.limit(limit).collect()
    rates = {lang: limit / len(window_counts) / total for lang, total in window_counts}
    sampling_rate = F.map_from_arrays(
        F.lit(list(rates)).cast("array<string>"), F.lit(list(rates.values()))
    )[F.col("lang")]

    def hash_to_uniform(index: Column) -> Column:
        return F.xxhash64("digest", index) / 2.0**64 + 0.5

    def extract_window(index: Column) -> Column:
        content = F.substring("content", index * WINDOW_BYTES + 1, WINDOW_BYTES)
        return F.struct(
            (hash_to_uniform(index) / sampling_rate).alias("lot"),
            content.alias("window"),
        )

    sampled_indices = F.filter(
        F.sequence(F.lit(0), F.col("n_windows") - 1),
        lambda index: hash_to_uniform(index) < sampling_rate,
    )
    return (
        labelled.select("lang", F.inline(F.transform(sampled_indices, extract_window)))
        .orderBy("lot", "lang")
        .limit(limit)
    )
