"""Streaming file sources. A feed is a directory that receives new Parquet files for an input table.

These jobs do not set watermarks, because they must process arbitrarily late data. State that never expires
is unsuitable for the executors' state store, so each job persists it in tables that it updates
from ``foreachBatch``.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.workspace import Workspace
from tickloom.sources.schemas import TABLES
from tickloom.sources.scratch import scratch_scope
from tickloom.sources.tables import read_table, table_path

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "bars": "fetched_at",
    "trades": "received_at",
    "news_responses": "fetched_at",
    "requests": "received_at",
    "predictions": "logged_at",
}
FILES_PER_BATCH_SETTING = "spark.tickloom.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000


def read_feed(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Read the inbox's ``<table_name>.parquet`` directory as a stream with the table's declared schema."""
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))
    return (
        spark.readStream.schema(TABLES[table_name])
        .option("maxFilesPerTrigger", max_files)
        .parquet(table_path(inbox, table_name))
    )


def process_available_batches(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Run ``process_batch`` on each micro-batch of data that arrived since the last call, then stop.

    On restart, an unfinished batch is replayed with the same rows and batch ID. The checkpoint is stored in
    ``job_dir`` with the job's tables, because they use batch IDs as versions. Always keep or move them together.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, parts: int
) -> Iterator[DataFrame]:
    """Split ``df`` by arrival time into ``parts`` DataFrames of roughly equal size."""
    arrival_micros = F.unix_micros(arrival_column).cast("double")
    probabilities = [i / parts for i in range(1, parts)]
    boundaries = df.select(arrival_micros.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    ) or [0.0] * len(probabilities)
    for lower, upper in zip([float("-inf"), *boundaries], [*boundaries, float("inf")]):
        yield df.filter((arrival_micros > lower) & (arrival_micros <= upper))


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    job: Callable[[str, Workspace], DataFrame],
    num_chunks: int = 3,
) -> DataFrame:
    """Backfill a streaming job from historical data and return its final table.

    The given tables are split into chunks and appended to a new inbox in their original arrival order.
    ``job(inbox, workspace)`` runs after each set of chunks is written, resuming from its checkpoint.
    """
    workspace = Workspace.temporary(spark)
    inbox = workspace.path("inbox")
    chunks_by_table = [
        split_by_arrival_time(
            read_table(spark, data_dir, name), ARRIVAL_TIME_COLUMNS[name], num_chunks
        )
        for name in table_names
    ]
    for chunks in zip(*chunks_by_table):
        for name, chunk_df in zip(table_names, chunks):
            chunk_df.write.mode("append").parquet(table_path(inbox, name))
        result_df = job(inbox, workspace)
    return result_df
