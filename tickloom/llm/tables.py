"""Schemas and reader for the corpus tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources import files
from tickloom.sources.tables import SMALL_TABLE_BYTES, table_path

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "string", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}
# Below this size a table isn't worth a shuffle, however few files it has.
_TINY_TABLE_BYTES = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, repartitioning if it is too small to give every core a file split."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path).select(
        *(F.col(column).cast(dtype) for column, dtype in COLUMNS[name].items())
    )
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and _TINY_TABLE_BYTES < files.size(spark, path) < SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df
