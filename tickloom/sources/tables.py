"""I/O helpers for the input tables, each stored as a Parquet file or folder named ``NAME.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources import files
from tickloom.sources.schemas import TABLES

# Tables of raw text that is expensive to parse, even when the files are small.
_TEXT_TABLES = ("bar_files", "news_responses", "headlines")
SMALL_TABLE_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Text tables too small to give every core a file split are repartitioned by their first column.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLES[name]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        name in _TEXT_TABLES
        and len(df.inputFiles()) < parallelism
        and files.size(spark, path) < SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: object
) -> None:
    """Write a new Parquet folder. Doubles rarely repeat, so they skip dictionary encoding, which halves write time."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    rows.write.options(**encoding_options, **options).parquet(
        path, partitionBy=partition_by
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
