"""Detect secrets using known patterns and dictionary-based compression.

Secrets are random, while the names, paths and placeholders found in the same positions consist of
common substrings. Each string that follows a sensitive keyword is therefore appended to its context
and compressed with zstandard, using a dictionary of the corpus's most frequent identifier words.
Its novelty is the compressed bytes it adds per character, and strings that compress poorly are reported.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.tasks import map_text_batches

MAX_DICTIONARY_WORDS = 4096
# Minimum compressed bytes per character that a string must add to be reported as novel.
MIN_NOVELTY = 0.68


class _Pattern(NamedTuple):
    """Detection rule: the last capture group of `regex` is a secret if it has at least `min_length` characters."""

    regex: re.Pattern
    min_length: int


# Credential assignments, cloud access key IDs and long hexadecimal keys.
PATTERNS = {
    "assign": _Pattern(
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": _Pattern(re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": _Pattern(re.compile(r"([0-9a-f]{32,})"), 32),
}
NOVEL = "novel"

# Keywords that typically precede a credential.
_SENSITIVE = "passw|passphrase|pwd|secret|token|key|auth|bearer|credential|private|session|signature|webhook"
_SENSITIVE_KEYWORD = re.compile(f"(?ai){_SENSITIVE}|://[^\\s/:]+:$")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Ordinary identifiers: words or short numbers joined in camel case or by separators.
_PLAIN_NAME = re.compile(
    r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]++(?![A-Za-z]))[/_-]*+)++"
)
_IDENTIFIER_WORD = r"(?:(?<![0-9A-Za-z])[a-z]|[A-Z])[a-z]{3,15}+(?![0-9a-z])"
_KEYWORD_LOOKBACK_CHARS = 48
_CONTEXT_CHARS = 512
_COMPRESSION_LEVEL = 15
# Common words in source code and placeholders, for corpora with too little code to learn them from.
_CODE_WORDS = (
    "0123456789 abcdefghijklmnopqrstuvwxyz access account admin application authentication authorization bearer "
    "changeme client config connection credentials database default development dummy environment example file "
    "handler header here insert manager name password placeholder private production provider public redacted "
    "refresh replace request response sample secret server service session settings string test token user value your"
).split()

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, novelty: double, match_start: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


def find_top_identifier_words(
    docs: DataFrame, limit: int = MAX_DICTIONARY_WORDS
) -> list[str]:
    """Return the top `limit` words by document frequency across all documents containing a sensitive keyword.

    Only alphabetic words are counted, so a leaked key stays novel no matter how often it is duplicated.
    """
    words = F.regexp_extract_all("text", F.lit(_IDENTIFIER_WORD), 0)
    distinct_words = F.array_distinct(F.transform(words, lambda word: F.lower(word)))
    doc_words = docs.filter(F.col("text").rlike(f"(?i){_SENSITIVE}")).select(
        F.explode(distinct_words).alias("word")
    )
    counts = doc_words.groupBy("word").count().filter("count > 1")
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(limit).collect()
    ]


def find_secrets(
    docs: DataFrame, words: Sequence[str], min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Return one row per input row, with doc_id and `spans` (kind, start, end, novelty, match_start).

    `start` and `end` (code points, end exclusive) delimit the secret itself. The full match begins at
    `match_start`: at the name in a credential assignment, and at `start` for the other kinds.

    Spans are sorted by `match_start`, then in `PATTERNS` order. Pattern matches are always reported.
    A "novel" span is added only if they do not already cover the string. `words` seeds the compression
    dictionary. Null or empty text has no spans. Null and duplicate IDs are passed through unchanged.
    """
    return docs.select(
        "doc_id",
        map_text_batches(
            partial(scan, words, min_novelty), "text", _SPANS_SCHEMA
        ).alias("spans"),
    )


def scan(
    words: Sequence[str], min_novelty: float, texts: Iterable[str]
) -> Iterator[list[Span]]:
    compressor = _build_dictionary_compressor(words)
    for text in texts:
        spans, covered = [], bytearray(len(text))
        for kind, (regex, min_length) in PATTERNS.items():
            for match in regex.finditer(text):
                start, end = match.span(regex.groups)
                if end - start >= min_length:
                    spans.append(
                        Span(
                            kind,
                            start,
                            end,
                            _score_novelty(compressor, text, start, end),
                            match.start(),
                        )
                    )
                    covered[start:end] = b"\1" * (end - start)
        for start, end in _find_candidate_spans(text):
            if (
                0 in covered[start:end]
                and (novelty := _score_novelty(compressor, text, start, end))
                >= min_novelty
            ):
                spans.append(Span(NOVEL, start, end, novelty, start))
        yield sorted(spans, key=lambda span: span.match_start)


def _build_dictionary_compressor(words: Sequence[str]) -> zstandard.ZstdCompressor:
    """Build a compressor whose dictionary has the most frequent words last, where back-references are shortest."""
    vocabulary = [*reversed(words), *_CODE_WORDS]
    content = "".join(
        f"{word.upper()}_{word.capitalize()}_{word}_" for word in vocabulary
    ).encode()
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        keyword_match = _SENSITIVE_KEYWORD.search(
            text, max(0, match.start() - _KEYWORD_LOOKBACK_CHARS), match.start()
        )
        if keyword_match and not _PLAIN_NAME.fullmatch(match[0].lstrip("/_-")):
            yield match.span()


def _score_novelty(
    compressor: zstandard.ZstdCompressor, text: str, start: int, end: int
) -> float:
    """Return the compressed bytes per character that a span adds to its context, ignoring repeats of it there."""
    candidate = text[start:end]
    surrounding_text = (
        text[end : end + _CONTEXT_CHARS] + text[max(0, start - _CONTEXT_CHARS) : start]
    )
    context = surrounding_text.replace(candidate, "").encode()
    return (
        len(compressor.compress(context + candidate.encode()))
        - len(compressor.compress(context))
    ) / len(candidate)
