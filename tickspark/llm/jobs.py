"""Jobs that run each corpus operator over its full input table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    mixing,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
)
from tickspark.llm.tables import read_corpus_table

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
SHARD_BYTES = 16 * 2**20
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train on the labels of two thirds of `docs`, holding out the remaining third for evaluation."""
    return toxicity.train(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~_in_toxicity_holdout()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, train_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        _in_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "offending",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = language_id.identify(
        docs, language_id.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.score_contamination(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document for a mix of 150% of the corpus, capped at two epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings that have a cosine similarity of at least 0.98, and keep one per group."""
    return embedding_dedup.near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a shard of at most 16 MiB of text."""
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARD_BYTES
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return sharded.select(
        "doc_id", n_bytes.alias("n_bytes"), "shard_id", "shard_bits", "shard_bytes"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(pages.select("page_id", "url", "html"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's secrets as kind:start:end, with counts and a digest of the pattern matches.

    Spans cover the full match, so an assignment extends from its name to the end of its value.
    """
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["match_start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(
        docs, secret_scan.find_top_identifier_words(docs)
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.NOVEL),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.find_similar_documents(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Count every document's tokens and flag documents that exceed the 4096-token context length.

    `tokenizer` is the path to a local SentencePiece model. Defaults to `TOKENIZER_FILE` in $TOKENIZER_DIR.
    """
    model_bytes = Path(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_bytes()
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), model_bytes
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether doc_id hashes to `fold` out of `of` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _in_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)
