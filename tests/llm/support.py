"""Helpers for building small test corpora. All words, languages, insults and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tickspark.llm
from tests.support import assert_same_table, run_sql
from tickspark.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "ka lo mi tu ra ne so vi da pe".split(),
    "bb": "sch ung ber eit zu gö pf ach lich ü".split(),
    "cc": "ция про ств ени ко ла ми до ре жу".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "id item score size group row key doc shard address cell count words digest copies _salt _range a.b".split()


def random_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, n_sentences: int, lang: str = "aa") -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(4, 12), lang)).capitalize() + "."
        for _ in range(n_sentences)
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema from tuples of its leading column values."""
    schema = StructType.fromDDL(SCHEMAS[name])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to its degree and the smallest id in its connected component."""
    degrees = dict.fromkeys(ids, 0)
    components = {node: {node} for node in degrees}
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: (degree, min(components[node])) for node, degree in degrees.items()}


def assert_job_matches_sql(spark: SparkSession, job, data_dir: Path) -> None:
    sql_path = Path(tickspark.llm.__file__).parent / "sql" / f"{job.__name__}.sql"
    assert_same_table(
        job(spark, str(data_dir)).toArrow(), run_sql(sql_path.read_text(), data_dir)
    )
