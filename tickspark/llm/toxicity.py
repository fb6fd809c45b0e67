"""Toxicity classification by multiple-instance learning: train on document labels, score sentences.

A document is a bag of sentences, and it is toxic if any of them is. A sentence's probability is a
logistic function of the weights of its words and their stems, and the document's is their noisy-OR:

    1 - (1 - leak) * product(1 - sentence probability)

Training maximizes the likelihood of the document labels, which attributes them to the sentences
that explain them. Weights are sparse and non-negative, and a sentence without weighted stems has
probability 0, so clean text never accumulates a toxic score. An explicit insult flags a text of any
length, while an ambiguous word counts for less in a long text, where it may occur by chance.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.files import materialize_with_metrics
from tickspark.llm.noisy_or import NoisyOrFit, hazard
from tickspark.llm.tasks import map_batches, map_text_batches, map_texts, sanitize_text

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_STEMS = 4096

_SENTENCE = re.compile(r"\S(?:[^.!?。！？\n]++|[.!?]++(?=\S))*+[.!?。！？]*")
_WORD = re.compile(r"[^\W_]+")
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
_TOXIC_SENTENCE_THRESHOLD = 0.5
_WORD_CACHE_SIZE = 2**17

# A stem is a candidate if it is at least this many times as common in toxic documents as in clean ones.
_MIN_TOXIC_LIFT = 3
# Minimum standalone log-likelihood gain for a stem to count as obviously toxic, in total and per toxic document.
_OBVIOUS_GAIN, _OBVIOUS_GAIN_EACH = 10.0, 0.1

_STEM_FEATURES_SCHEMA = "struct<size: int, sentences: array<array<int>>>"
_ASSESSMENT_SCHEMA = "struct<score: double, offending: array<struct<start: int, end: int, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Stem `weights` (whole words end in a space) and the `leak`, the baseline score of a text with no weighted stems."""

    weights: Mapping[str, float]
    leak: float

    def assess(self, texts: Iterable[str]) -> Iterator[dict]:
        """Yield each text's `score` and the sentences that are more likely toxic than not."""
        may_be_toxic = _stem_screen(self.weights)

        @lru_cache(_WORD_CACHE_SIZE)
        def get_word_weight(word: str) -> float:
            return sum(self.weights.get(stem, 0.0) for stem in _extract_stems(word))

        for text in texts:
            sentences = list(_SENTENCE.finditer(text)) if may_be_toxic(text) else []
            total_hazard = -math.log1p(-self.leak)
            offending = []
            for sentence in sentences:
                if may_be_toxic(sentence[0]) and (
                    evidence := sum(map(get_word_weight, _tokenize(sentence[0])))
                ):
                    sentence_hazard = float(hazard(evidence, len(sentences)))
                    total_hazard += sentence_hazard
                    if (
                        score := -math.expm1(-sentence_hazard)
                    ) >= _TOXIC_SENTENCE_THRESHOLD:
                        offending.append(
                            {
                                "start": sentence.start(),
                                "end": sentence.end(),
                                "score": score,
                            }
                        )
            yield {"score": -math.expm1(-total_hazard), "offending": offending}


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_stems: int = MAX_STEMS,
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and their `labels` (doc_id, toxic as 0 or 1).

    At most `max_examples` labelled documents are sampled by ID hash and read in full. Spark counts
    their stems, selects the `max_stems` most predictive ones and encodes each text with them; only
    these features are collected to the driver. Rows with a null ID or label are ignored, and
    conflicting labels resolve to toxic. Without toxic examples, the model scores everything 0.
    """
    class_sizes = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    examples, n_toxic, n_clean = materialize_with_metrics(
        _sample_training_examples(docs, labels, max_examples), *class_sizes
    )
    if not n_toxic:
        return ToxicityModel({}, 0.0)
    candidates = (
        _select_candidate_stems(examples, n_toxic, n_clean).limit(max_stems).collect()
    )
    # Among stems that explain the same documents, prefer the longest, which matches the fewest unseen words.
    stems = sorted(
        (row.stem for row in candidates), key=lambda stem: (-len(stem), stem)
    )
    bag = map_texts(
        partial(
            _extract_stem_features,
            {stem: stem_id for stem_id, stem in enumerate(stems)},
        ),
        "text",
        _STEM_FEATURES_SCHEMA,
    )
    bags = examples.withColumn("bag", bag).select("doc_id", "toxic", "bag.*")
    return _fit_model(stems, bags.toArrow().sort_by("doc_id"))


def score_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per input row, with doc_id, `score`, `predicted` (1 if score >= `threshold`) and `offending`.

    `offending` lists the toxic sentences as start, end (code points, end exclusive) and score. Null
    or empty text scores the model's leak. Null and duplicate IDs are passed through unchanged.
    """
    scored = docs.select(
        "doc_id", _build_assessment_column(model).alias("found")
    ).select("doc_id", "found.*")
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", "score", predicted.alias("predicted"), "offending")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return docs.filter(_build_assessment_column(model)["score"] < threshold)


def _build_assessment_column(model: ToxicityModel) -> Column:
    return map_text_batches(model.assess, "text", _ASSESSMENT_SCHEMA)


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _extract_stems(word: str) -> list[str]:
    """Return the whole word and its proper prefixes.

    A trailing space marks the whole word, which may be harmless even if longer words starting with it are toxic.
    """
    return [
        word + " ",
        *(
            word[:length]
            for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM + 1))
        ),
    ]


def _stem_screen(stems: Iterable[str]) -> Callable[[str], bool]:
    """Build a fast prefilter that accepts every text containing one of `stems`; rejected texts can skip tokenization.

    It uses case folding because a letter's lowercase form may depend on its neighbours.
    """
    automaton = ahocorasick.Automaton()
    for stem in stems:
        automaton.add_word(stem.rstrip().casefold(), None)
    automaton.make_automaton()
    return lambda text: len(automaton) > 0 and any(automaton.iter(text.casefold()))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample training examples and drop near-duplicates, which would make every word of a repeated insult look toxic."""
    valid_labels = labels.filter(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled = sampled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("text", sanitize_text("text"))
    )
    word_hashes = F.array_distinct(
        F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    )
    min_hashes = F.xxhash64(F.slice(F.sort_array(word_hashes), 1, 4))
    deduplicated = labelled.groupBy("toxic", min_hashes).agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    return deduplicated.select("toxic", "first.*")


def _select_candidate_stems(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return the stems overrepresented in toxic documents, ranked by support times log lift."""
    counts = map_batches(examples, _count_stems, "stem string, toxic long, clean long")
    totals = counts.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # Additive smoothing of 0.5 per class keeps the ratio finite.
    lift = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / (
        (F.col("clean") + 0.5) / (n_clean + 1)
    )
    candidates = totals.filter((F.col("toxic") > 2) & (lift >= _MIN_TOXIC_LIFT))
    return candidates.orderBy((F.col("toxic") * F.log(lift)).desc(), "stem").select(
        "stem"
    )


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"stem": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})
    for batch in batches:
        total_counts, toxic_counts = Counter(), Counter()
        for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            stems = set().union(*map(_extract_stems, set(_tokenize(text.as_py()))))
            total_counts.update(stems)
            if is_toxic:
                toxic_counts.update(stems)
        toxic = np.array([toxic_counts[stem] for stem in total_counts], np.int64)
        clean = np.array(list(total_counts.values()), np.int64) - toxic
        yield pa.record_batch([list(total_counts), toxic, clean], schema=schema)


def _extract_stem_features(
    numbers: Mapping[str, int], text: str
) -> tuple[int, list[list[int]]]:
    """Return the sentence count, and the candidate stem IDs (from `numbers`) of each sentence that has any."""
    stem_ids_by_word = {
        word: [numbers[stem] for stem in _extract_stems(word) if stem in numbers]
        for word in set(_tokenize(text))
    }
    sentences = [
        [
            stem_id
            for word in _tokenize(sentence)
            for stem_id in stem_ids_by_word.get(word, ())
        ]
        for sentence in _SENTENCE.findall(text)
    ]
    return len(sentences), list(filter(None, sentences))


def _fit_model(stems: Sequence[str], bags: pa.Table) -> ToxicityModel:
    """Fit the weights, then add obviously toxic stems that were skipped only because they always co-occur with others."""
    toxic = bags["toxic"].to_numpy()
    sentences = bags["sentences"].combine_chunks()
    stem_ids = sentences.flatten().flatten().to_numpy()
    sentences_by_stem = pc.list_parent_indices(sentences.flatten()).to_numpy()[
        np.argsort(stem_ids)
    ]
    occurrences = np.split(
        sentences_by_stem, np.cumsum(np.bincount(stem_ids, minlength=len(stems)))
    )[:-1]
    fit = NoisyOrFit(
        toxic,
        bags["size"].to_numpy(),
        pc.list_parent_indices(sentences).to_numpy(),
        occurrences,
    )
    standalone_fits = [fit.best_weight(stem_id) for stem_id in range(len(stems))]
    fit.run()

    weights = {
        stem: float(weight) for stem, weight in zip(stems, fit.weights) if weight
    }
    for stem, (gain, weight) in sorted(
        zip(stems, standalone_fits), key=lambda entry: -entry[1][0]
    ):
        is_obvious = gain >= max(_OBVIOUS_GAIN, _OBVIOUS_GAIN_EACH * toxic.sum())
        if is_obvious and not any(
            stem.startswith(other) or other.startswith(stem) for other in weights
        ):
            weights[stem] = float(weight)
    return ToxicityModel(weights, -math.expm1(-fit.leak_hazard))
