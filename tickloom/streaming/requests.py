"""Streaming inference for scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.workspace import Workspace
from tickloom.models.serving import RESPONSE_SCHEMA, Predictor, predict_requests
from tickloom.sources.keyed_table import KeyedTable
from tickloom.streaming.feeds import process_available_batches, read_feed


def stream_requests(
    spark: SparkSession, predictor: Predictor, inbox: str, workspace: Workspace
) -> DataFrame:
    """Score new requests from the inbox and return all responses. Duplicate requests keep their original response."""
    job_dir = workspace.path("live_responses")
    response_table = KeyedTable(
        spark, f"{job_dir}/responses", RESPONSE_SCHEMA, ("request_id",)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_table = response_table.for_batch(batch_id)
        batch_table.upsert(
            predict_requests(
                batch_table.unseen(batch_df.dropDuplicates(["request_id"])), predictor
            )
        )

    process_available_batches(
        read_feed(spark, inbox, "requests"), job_dir, process_batch
    )
    return response_table.read()
