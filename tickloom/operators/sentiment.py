"""Headline sentiment: classify titles, aggregate scores by day and join the result to bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.calendar import local_date
from tickloom.functions.text import ascii_words, count_ascii_words
from tickloom.operators.joins import replicated_join
from tickloom.operators.news import ARTICLE_KEY, extract_dated_articles

POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"

# Lexicons up to this size are inlined in the query plan to avoid a shuffle; larger ones are joined.
MAX_INLINE_WORDS = 256


def sentiment_label(is_positive: Column) -> Column:
    return F.when(is_positive, POSITIVE).otherwise(NEGATIVE)


def sentiment_score(label: Column) -> Column:
    """Return 1 for a positive label and -1 otherwise. There is no neutral class."""
    return F.when(label == POSITIVE, 1).otherwise(-1)


def classify_headlines(
    headlines: DataFrame, lexicon: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Classify each title as positive if it contains more positive than negative lexicon words.

    Adds ``positive_words``, ``negative_words``, ``predicted_label`` and ``score``. ``key`` must be unique per row.
    """
    entries = lexicon.select("word", "polarity").take(MAX_INLINE_WORDS + 1)
    if len(entries) <= MAX_INLINE_WORDS:
        title = F.col("title")
        with_counts = headlines.withColumns(
            {
                "positive_words": count_ascii_words(
                    title, (word for word, polarity in entries if polarity > 0)
                ),
                "negative_words": count_ascii_words(
                    title, (word for word, polarity in entries if polarity < 0)
                ),
            }
        )
    else:
        with_counts = _count_lexicon_words_by_join(headlines, lexicon, key)
    label = sentiment_label(F.col("positive_words") > F.col("negative_words"))
    return with_counts.withColumns(
        {"predicted_label": label, "score": sentiment_score(label)}
    )


def _count_lexicon_words_by_join(
    headlines: DataFrame, lexicon: DataFrame, key: Sequence[str]
) -> DataFrame:
    counts = (
        headlines.select(*key, F.explode(ascii_words(F.col("title"))).alias("word"))
        .join(lexicon, "word")
        .groupBy(*key)
        .agg(
            F.count_if(F.col("polarity") > 0).cast("int").alias("positive_words"),
            F.count_if(F.col("polarity") < 0).cast("int").alias("negative_words"),
        )
    )
    return headlines.join(counts, list(key), "left").fillna(
        0, ["positive_words", "negative_words"]
    )


def score_articles(responses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Extract dated articles from stored news responses and add a lexicon-based ``score``."""
    return classify_headlines(extract_dated_articles(responses), lexicon, ARTICLE_KEY)


def daily_sentiment(scored_articles: DataFrame) -> DataFrame:
    """Compute ``article_count`` and ``sentiment`` (the mean score) per ticker and ``published_date``."""
    return scored_articles.groupBy("ticker", "published_date").agg(
        F.count("*").alias("article_count"), F.avg("score").alias("sentiment")
    )


def with_local_published_date(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter articles to listed tickers and set ``published_date`` in the exchange's time zone instead of UTC."""
    with_tz = replicated_join(
        articles, symbols.select("ticker", "tz"), "ticker", F.col("published_at")
    )
    return with_tz.withColumn(
        "published_date", local_date(F.col("published_at"), F.col("tz"))
    ).drop("tz")


def join_sentiment(bars: DataFrame, daily: DataFrame, lag_days: int = 0) -> DataFrame:
    """Join each bar to the daily sentiment from ``lag_days`` before its ``local_date``, defaulting to 0.

    With no lag, a bar gets the whole day's headlines, including those published after it. To avoid this
    look-ahead bias, use a one-day lag on articles from ``with_local_published_date``.
    """
    effective_date = F.date_add("published_date", lag_days).alias("local_date")
    lagged = daily.select("ticker", effective_date, "article_count", "sentiment")
    return bars.join(lagged, ["ticker", "local_date"], "left").fillna(
        0, ["article_count", "sentiment"]
    )


def look_up_sentiment(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the same ``sentiment`` as ``join_sentiment`` with no lag, for bars already partitioned by ticker.

    Joining on ticker and date would shuffle the bars for the join and again by ticker. Instead, each ticker's
    sentiment is collected into one map, bounded at one entry per day, and the ticker is the only join key.
    Spark map lookups are linear scans, so the entries are nested by month.
    """

    def trunc_month(day: Column) -> Column:
        return F.trunc(day, "month")

    def build_day_map(month: Column) -> Column:
        return F.map_from_entries(
            F.filter("days", lambda x: x["month"] == month)["day"]
        )

    date = F.col("published_date")
    entry = F.struct(
        trunc_month(date).alias("month"), F.struct(date, "sentiment").alias("day")
    )
    months = F.array_distinct("days.month")
    entries = daily.groupBy("ticker").agg(F.collect_list(entry).alias("days"))
    by_month = entries.select(
        "ticker",
        F.map_from_arrays(months, F.transform(months, build_day_map)).alias("by_month"),
    )
    sentiment = F.try_element_at(
        F.try_element_at("by_month", trunc_month(F.col("local_date"))), "local_date"
    )
    return (
        bars.join(by_month, "ticker", "left")
        .withColumn("sentiment", F.zeroifnull(sentiment))
        .drop("by_month")
    )
