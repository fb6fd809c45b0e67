"""Input tables of a corpus directory, each stored as a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The columns that the jobs expect.
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, keeping its stored types and extra columns, and add any missing expected columns as nulls."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    missing = [
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name not in table.columns
    ]
    return table.select(
        "*", *(F.lit(None).cast(field.dataType).alias(field.name) for field in missing)
    )
