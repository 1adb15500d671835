"""Queries over the stored news responses and the headline archive."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.calendar import utc_date
from tickloom.jobs import ingest
from tickloom.jobs.dataset import news_sentiment
from tickloom.jobs.workspace import Workspace
from tickloom.models.headlines import (
    label_headlines,
    train_headline_model,
    load_headline_classifier,
    split_headlines,
)
from tickloom.models.pretrained import label_with_pretrained, unpack_model
from tickloom.operators import news, search, sentiment
from tickloom.plans.bars import calendar_features
from tickloom.sources.schemas import BAR_KEY
from tickloom.sources.tables import read_table
from tickloom.streaming.feeds import split_by_arrival_time

_BAR_SENTIMENT_COLUMNS = (*BAR_KEY, "local_date", "article_count", "sentiment")


def read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored responses into one row per article, with its position in the response."""
    return news.read_news(read_table(spark, data_dir, "news_responses")).drop(
        "fetched_at"
    )


def valid_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid articles among each response's first 100, with their publication timestamp and date."""
    return news.filter_valid_articles(
        news.limit_articles_per_response(read_news(spark, data_dir))
    )


def merge_news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into a table in two chronological batches and return each article's latest version."""
    table = ingest.get_articles_table(spark, Workspace.temporary(spark))
    for responses in split_by_arrival_time(
        read_table(spark, data_dir, "news_responses"), "fetched_at", parts=2
    ):
        ingest.upsert_news_articles(responses, table)
    return table.read().drop(*news.ARTICLE_KEY)


def _classify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    headlines = read_table(spark, data_dir, "headlines").filter(F.col("title") != "")
    return sentiment.classify_headlines(
        headlines, read_table(spark, data_dir, "lexicon"), ["headline_id"]
    )


def classify_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon word counts, sentiment label and score for each archived headline."""
    classified_df = _classify_archive(spark, data_dir)
    return classified_df.select(
        "headline_id", "positive_words", "negative_words", "predicted_label", "score"
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean headline sentiment per ticker and day from the stored responses."""
    return news_sentiment(spark, data_dir)


def join_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join same-day sentiment to the bars of each ticker in ``symbols``."""
    bars = calendar_features(spark, data_dir)
    return sentiment.join_sentiment(bars, news_sentiment(spark, data_dir)).select(
        *_BAR_SENTIMENT_COLUMNS
    )


def join_prior_day_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``join_sentiment``, but use the previous day in the exchange's time zone to avoid look-ahead bias."""
    responses, lexicon = (
        read_table(spark, data_dir, name) for name in ("news_responses", "lexicon")
    )
    scored_df = sentiment.score_articles(responses, lexicon)
    daily_df = sentiment.daily_sentiment(
        sentiment.with_local_published_date(
            scored_df, read_table(spark, data_dir, "symbols")
        )
    )
    return sentiment.join_sentiment(
        calendar_features(spark, data_dir), daily_df, lag_days=1
    ).select(*_BAR_SENTIMENT_COLUMNS)


def search_headlines(
    spark: SparkSession, data_dir: str, term: str = "stock market", language: str = "en"
) -> DataFrame:
    """Return the 100 most recent headlines in ``language`` that match ``term``."""
    matches = search.search_headlines(
        read_table(spark, data_dir, "headlines"), term, language
    )
    return matches.select("pos", "headline_id", "published_at", "outlet", "title")


def match_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match archived headlines to each ticker in ``symbols`` by symbol or company name, ranked newest first."""
    terms = search.symbol_terms(read_table(spark, data_dir, "symbols"))
    return search.match_news(read_table(spark, data_dir, "headlines"), terms)


def archive_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment per ticker directly from the headline archive."""
    classified_df = _classify_archive(spark, data_dir).withColumn(
        "published_date", utc_date(F.col("published_at"))
    )
    terms = search.symbol_terms(read_table(spark, data_dir, "symbols"))
    matches = search.match_terms(
        classified_df.filter(F.isnotnull("published_at")),
        terms,
        ["published_date", "score"],
    )
    return sentiment.daily_sentiment(matches)


def _train_and_load_classifier(headlines: DataFrame) -> PipelineModel:
    path = Workspace.temporary(headlines.sparkSession).path("headline_model")
    train_headline_model(headlines, path)
    return load_headline_classifier(path)


def train_headline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the older hand-labelled headlines and return predictions for the whole archive."""
    headlines = split_headlines(read_table(spark, data_dir, "headlines"))
    predictions = label_headlines(headlines, _train_and_load_classifier(headlines))
    return predictions.select("headline_id", "split", "probability", "predicted_label")


def learned_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment from the stored responses using the trained classifier instead of the lexicon."""
    classifier = _train_and_load_classifier(
        split_headlines(read_table(spark, data_dir, "headlines"))
    )
    articles = news.extract_dated_articles(
        read_table(spark, data_dir, "news_responses")
    )
    return sentiment.daily_sentiment(label_headlines(articles, classifier))


def pretrained_headline_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Classify the stored responses' non-empty titles with the model in ``model_dir`` or the ``text_model`` table."""
    articles = (
        read_news(spark, data_dir)
        .filter(F.col("title") != "")
        .select(*news.ARTICLE_KEY, "ticker", "title")
    )
    return label_with_pretrained(
        articles, model_dir or unpack_model(read_table(spark, data_dir, "text_model"))
    )
