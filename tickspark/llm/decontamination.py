"""Finding benchmark items inside documents: size-partitioned MinHash containment search, then an exact check.

Containment is the share of an item's word shingles that a document has. Unlike Jaccard similarity,
it does not fall as the document grows, so a short item can be found in a long document.

Items are partitioned by their number of shingles, in powers of two. An item's signature is its k
smallest shingle hashes (bottom-k MinHash), and a document's sketch is all its hashes that are small
enough to be in some signature. The share of a signature in a sketch estimates containment. Each
partition has its own k: a few more than the shingles that its largest item may lack in a match.
So a true match always shows at least those few, and the search misses nothing.

Only built-in functions are used, and shingles are shuffled only for the candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.files import materialize, materialize_with_metrics
from tickspark.operators.keyed import broadcast_if_small, join_dimension

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_MIN_SIGNATURE_HITS = 2


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """doc_id, item_id and `containment` wherever a document has `threshold` or more of an item's shingles.

    Words are runs of letters and digits in lower case, so punctuation and layout hide nothing.
    A text with fewer than `width` words is one shingle: such an item matches only a document of
    the same words. Null texts and texts without words match nothing. Items with the same words
    count once, under their smallest id. Each distinct text of a repeated doc_id is judged alone.
    """
    return _compute_leaks(docs, benchmark, width, threshold).select(
        "doc.doc_id", "item_id", "containment"
    )


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per row of `docs`: doc_id, `contaminated`, `n_items` and the best `containment` with its `item_id`.

    A clean document has 0 items, containment 0 and no item_id; ties go to the smallest item_id.
    """
    summary = _compute_leaks(docs, benchmark, width, threshold).groupBy("doc")
    leaks = summary.agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
    )
    judged = docs.select(_doc_key()).join(broadcast_if_small(leaks), "doc", "left")
    return judged.select(
        "doc.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("containment").alias("containment"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows of `docs`, unchanged, in which `find_leaks` finds nothing."""
    leaky = broadcast_if_small(
        _compute_leaks(docs, benchmark, width, threshold).select("doc")
    )
    return (
        docs.select(_doc_key(), F.struct("*").alias("row"))
        .join(leaky, "doc", "left_anti")
        .select("row.*")
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    exact = Fraction(str(threshold))
    largest_in_signature = F.max(F.when(F.col("in_signature"), F.col("hash")))
    items, ceiling = materialize_with_metrics(
        _item_shingles(benchmark, width, exact), largest_in_signature
    )
    texts = docs.select(_doc_key(), "text")
    candidates = materialize(
        _find_candidate_pairs(texts, items.filter("in_signature"), width, ceiling)
    )

    suspects = texts.join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    )
    present = _explode_shingles(suspects, width).join(
        broadcast_if_small(items.select("shingle")), "shingle", "left_semi"
    )
    wanted = join_dimension(
        candidates,
        items.select("item", "item_id", "size", "shingle"),
        ["item"],
        "inner",
    )
    counts = (
        wanted.join(present.distinct(), ["doc", "shingle"])
        .groupBy("doc", "item", "item_id", "size")
        .count()
    )
    contained = counts.filter(
        F.col("size") - F.col("count") <= _max_missing_shingles(F.col("size"), exact)
    )
    return contained.select(
        "doc", "item_id", (F.col("count") / F.col("size")).alias("containment")
    )


def _doc_key() -> Column:
    """Names a row even if its id is null or repeated."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc")


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """`texts` with one row per `shingle` in place of `text`."""
    words = F.col("words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    shingles = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + n) for n in range(width))
        ),
    )
    split = texts.withColumn("words", _tokenize())
    return split.withColumn(
        "shingle", F.explode(F.when(F.size(words) > 0, shingles))
    ).drop("text", "words")


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """How many of an item's `size` shingles a document may lack and still match."""
    return F.floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )


def _item_shingles(benchmark: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """The distinct shingles of each item, whether they are `in_signature`, and the `hits_needed` of those.

    Shingles that several items have, such as a template's, rank behind all others. Otherwise each
    document with that phrase would meet each of those items.
    """
    by_words = benchmark.groupBy(
        F.unhex(F.sha2(F.array_join(_tokenize(), " "), 224)).alias("item")
    )
    distinct = by_words.agg(
        F.min("item_id").alias("item_id"), F.min("text").alias("text")
    )
    shingles = (
        _explode_shingles(distinct, width)
        .distinct()
        .withColumn("hash", F.xxhash64("shingle"))
    )
    sharing = (
        shingles.groupBy("hash")
        .agg(F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )

    item = Window.partitionBy("item")
    size = F.count("*").over(item)
    partition_bound = F.pow(F.lit(2), F.length(F.bin(size - 1))).cast("long")
    length = F.least(
        size, _max_missing_shingles(partition_bound, threshold) + _MIN_SIGNATURE_HITS
    )
    return join_dimension(shingles, sharing, ["hash"]).select(
        *shingles.columns,
        size.alias("size"),
        (
            F.row_number().over(item.orderBy("sharers", "hash", "shingle")) <= length
        ).alias("in_signature"),
        (length - _max_missing_shingles(size, threshold)).alias("hits_needed"),
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, width: int, ceiling: int | None
) -> DataFrame:
    """The pairs of `doc` and `item` whose sketch, the hashes up to `ceiling`, holds enough of the signature."""
    hashes = _explode_shingles(texts, width).select(
        "doc", F.xxhash64("shingle").alias("hash")
    )
    sketches = hashes.filter(F.col("hash") <= F.lit(ceiling))
    hits = sketches.join(
        broadcast_if_small(signatures.select("hash", "item", "hits_needed")), "hash"
    )
    return (
        hits.groupBy("doc", "item", "hits_needed")
        .count()
        .filter("count >= hits_needed")
        .select("doc", "item")
    )
