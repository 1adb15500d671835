"""Streaming aggregation of daily sentiment from news responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.workspace import Workspace
from tickloom.operators.sentiment import score_articles
from tickloom.sources.keyed_table import KeyedTable
from tickloom.streaming.feeds import process_available_batches, read_feed

_DAILY_SENTIMENT_SCHEMA = "ticker string, published_date date, article_count bigint, sentiment double, score bigint"


def _aggregate_daily_sentiment(tallies: DataFrame) -> DataFrame:
    # Store the integer score sum alongside the mean so that incremental updates stay exact.
    daily_df = tallies.groupBy("ticker", "published_date").agg(
        F.sum("article_count").alias("article_count"), F.sum("score").alias("score")
    )
    return daily_df.withColumn("sentiment", F.col("score") / F.col("article_count"))


def stream_daily_sentiment(
    spark: SparkSession, lexicon: DataFrame, inbox: str, workspace: Workspace
) -> DataFrame:
    """Ingest new responses from the inbox, deduplicated by ``response_id``, and return sentiment for all days."""
    job_dir = workspace.path("live_sentiment")
    processed_ids_table = KeyedTable(
        spark, f"{job_dir}/responses", "response_id bigint", ("response_id",)
    )
    sentiment_table = KeyedTable(
        spark, f"{job_dir}/days", _DAILY_SENTIMENT_SCHEMA, ("published_date", "ticker")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_ids = processed_ids_table.for_batch(batch_id)
        scored_df = score_articles(
            processed_ids.unseen(batch_df.dropDuplicates(["response_id"])), lexicon
        )
        sentiment_table.for_batch(batch_id).merge(
            scored_df.withColumn("article_count", F.lit(1)), _aggregate_daily_sentiment
        )
        processed_ids.upsert(batch_df.select("response_id").distinct())

    process_available_batches(
        read_feed(spark, inbox, "news_responses"), job_dir, process_batch
    )
    return sentiment_table.read().drop("score")
