"""Build the feature dataset."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.workspace import Workspace
from tickloom.models.headlines import (
    is_trained_headline_model,
    label_headlines,
    load_headline_classifier,
)
from tickloom.models.pretrained import label_with_pretrained
from tickloom.operators.bars import profile_bars
from tickloom.operators.features import build_features
from tickloom.operators.news import ARTICLE_KEY, extract_dated_articles
from tickloom.operators.sentiment import daily_sentiment, score_articles
from tickloom.operators.series import Series
from tickloom.session import clone_session
from tickloom.sources.dataset import read_dataset, write_dataset
from tickloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Log2 of the theta sketch size. The reported ticker count is exact up to that size and approximate above it.
_EXACT_TICKER_BITS = 20


def news_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute daily sentiment from the stored news responses, using the lexicon or the model in ``model_dir``.

    The model can be a pretrained language model or a classifier trained on hand-labeled headlines.
    """
    responses = read_table(spark, data_dir, "news_responses")
    if model_dir is None:
        return daily_sentiment(
            score_articles(responses, read_table(spark, data_dir, "lexicon"))
        )
    articles = extract_dated_articles(responses).select(
        *ARTICLE_KEY, "ticker", "published_date", "title"
    )
    if is_trained_headline_model(spark, model_dir):
        return daily_sentiment(
            label_headlines(articles, load_headline_classifier(model_dir))
        )
    return daily_sentiment(label_with_pretrained(articles, model_dir))


def build_feature_rows(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[DataFrame, Series]:
    """Return the lazy feature DataFrame and its ``Series`` for downstream window operations."""
    sentiment = news_sentiment(spark, data_dir, model_dir)
    bars, symbols = (read_table(spark, data_dir, name) for name in ("bars", "symbols"))
    series = profile_bars(bars)
    return build_features(bars, symbols, sentiment, series), series


def store_dataset(spark: SparkSession, data_dir: str, workspace: Workspace) -> None:
    """Overwrite the workspace's feature dataset."""
    features, _ = build_feature_rows(spark, data_dir)
    write_dataset(features, workspace.dataset)


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    model_dir: str | None = None,
) -> DataFrame:
    """Overwrite the workspace's feature dataset, log the counts observed during the write, and read it back."""
    # Clone the session: in Spark 4.1 an Observation makes it unserializable, which breaks newly fitted MLlib models.
    features, _ = build_feature_rows(clone_session(spark), data_dir, model_dir)
    stats = Observation()
    tickers = F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64("ticker"), _EXACT_TICKER_BITS)
    )
    write_dataset(
        features.observe(stats, F.count("*").alias("rows"), tickers.alias("tickers")),
        workspace.dataset,
    )
    counts = [stats.get.get(name, 0) for name in ("rows", "tickers")]
    log.info(
        "Wrote %d rows of %d tickers to %s, with columns %s",
        *counts,
        workspace.dataset,
        features.columns
    )
    return read_dataset(spark, workspace.dataset)
