"""Exact token counts from a compiled transducer, with long texts distributed across tasks.

Each text is split into chunks at fixed offsets, regardless of token boundaries. Each chunk is converted
to a `StateMap` independently of the preceding text, and a parallel prefix scan (Hillis and Steele)
composes the maps in a logarithmic number of shuffles. A single-chunk text needs no composition
and is counted without a shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.files import materialize_with_metrics
from tickspark.llm.tasks import map_text_batches, prepare_tasks, sanitize_text
from tickspark.llm.transducer import StateMap, compiled

CHUNK_CHARS = 16_384

# Each pass of the scan composes this many maps.
_RADIX = 4
_STATE_MAP_SCHEMA = "struct<head: string, tokens: long, exit: string>"
_STATE_MAP_ARROW_TYPE = pa.struct(
    {"head": pa.string(), "tokens": pa.int64(), "exit": pa.string()}
)
_TEXT_KEY_COLS = ("doc_id", "digest", "n_bytes", "n_chunks")


def count_tokens(
    docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return one row per input row, with doc_id, `n_bytes` (UTF-8) and `n_tokens` under the SentencePiece `model`.

    No BOS or EOS tokens are added, and their literal strings are treated as ordinary text. Null
    text counts as empty: 0 bytes, 0 tokens. Null and duplicate IDs are passed through unchanged.
    """
    texts = _select_texts_with_size(docs)
    is_long = F.col("n_bytes") > chunk_chars
    token_count = map_text_batches(partial(_count_batch_tokens, model), "text", "long")
    short_counts = texts.filter(~is_long).select(
        "doc_id", "n_bytes", token_count.alias("n_tokens")
    )
    last_chunks = _prefix_scan(texts.filter(is_long), model, chunk_chars).filter(
        F.col("chunk") == F.col("n_chunks") - 1
    )
    totals = last_chunks.select(
        "doc_id", "n_bytes", _total_tokens(model).alias("n_tokens"), "copies"
    )
    long_counts = totals.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")
    return short_counts.unionByName(long_counts)


def count_prefix_tokens(
    docs: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return, for each doc_id and zero-based `chunk`, the `n_tokens` of the text truncated after that chunk.

    Use this to find where to truncate a text to fit a context window. Null and empty texts produce
    no rows, and duplicate rows are counted once.
    """
    return _prefix_scan(_select_texts_with_size(docs), model, chunk_chars).select(
        "doc_id", "chunk", _total_tokens(model).alias("n_tokens")
    )


def _select_texts_with_size(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "text",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )


def _count_batch_tokens(model: bytes, texts: Iterator[str]) -> Iterator[int]:
    return map(compiled(model).count, texts)


def _prefix_scan(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """Return one row per chunk, whose `map` covers the text from its start to the end of that chunk."""
    prepare_tasks(texts.sparkSession)
    chunk_maps = (
        _split_into_chunks(texts, chunk_chars)
        .withColumn("map", _compute_state_map(model))
        .drop("content")
    )
    state_maps, max_chunks = materialize_with_metrics(
        chunk_maps, F.zeroifnull(F.max("n_chunks"))
    )
    stride = 1
    while stride < max_chunks:
        last_receiver = F.least(
            F.col("chunk") + (_RADIX - 1) * stride, F.col("n_chunks") - 1
        )
        exploded = state_maps.withColumn(
            "receiver", F.explode(F.sequence("chunk", last_receiver, F.lit(stride)))
        )
        grouped = exploded.groupBy(
            *_TEXT_KEY_COLS, "copies", F.col("receiver").alias("chunk")
        ).agg(
            F.sort_array(F.collect_list(F.struct("chunk", "map")))["map"].alias("maps")
        )
        state_maps = grouped.withColumn("map", _compose_state_maps(model)).drop("maps")
        stride *= _RADIX
    return state_maps


def _split_into_chunks(texts: DataFrame, chunk_chars: int) -> DataFrame:
    """Split texts into chunks distributed across tasks. Identical rows are deduplicated and counted in `copies`."""
    contents = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0
    )
    chunked = texts.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        "n_bytes",
        contents.alias("contents"),
    )
    with_chunk_count = chunked.withColumn("n_chunks", F.size("contents"))
    chunks = with_chunk_count.select(
        *_TEXT_KEY_COLS, F.posexplode("contents").alias("chunk", "content")
    )
    return chunks.groupBy(*chunks.columns).agg(F.count("*").alias("copies"))


def _compute_state_map(model: bytes) -> Column:
    def process_batch(contents: pa.Array, chunk_indices: pa.Array) -> pa.Array:
        transducer = compiled(model)
        state_maps = [
            transducer.state_map(content.as_py(), index == 0)
            for content, index in zip(contents, chunk_indices.to_pylist())
        ]
        return pa.array(state_maps, _STATE_MAP_ARROW_TYPE)

    return F.arrow_udf(process_batch, _STATE_MAP_SCHEMA)("content", "chunk")


def _compose_state_maps(model: bytes) -> Column:
    def process_batch(groups: pa.Array) -> pa.Array:
        compose = compiled(model).compose
        state_maps = [
            reduce(compose, (StateMap(**fields) for fields in group))
            for group in groups.to_pylist()
        ]
        return pa.array(state_maps, _STATE_MAP_ARROW_TYPE)

    return F.arrow_udf(process_batch, _STATE_MAP_SCHEMA)("maps")


def _total_tokens(model: bytes) -> Column:
    def process_batch(state_maps: pa.Array) -> pa.Array:
        total = compiled(model).total
        return pa.array(
            [total(StateMap(**fields)) for fields in state_maps.to_pylist()], pa.int64()
        )

    return F.arrow_udf(process_batch, "long")("map")
