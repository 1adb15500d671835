"""Parsing of stored news search responses into articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.calendar import parse_instant, utc_date
from tickloom.functions.strict_json import parse_strict_json

ARTICLE_KEY = ("response_id", "pos")
# Sentiment is defined on the first 100 articles of a response, in the provider's order.
ARTICLES_PER_RESPONSE = 100

_ARTICLE = "struct<title: string, description: string, url: string, source: struct<name: string>, publishedAt: string>"


def _parse_articles(body: Column) -> Column:
    def parse_array(element_type: str) -> Column:
        return parse_strict_json(body, f"struct<articles: array<{element_type}>>")[
            "articles"
        ]

    # A single non-object element fails the typed parse of the whole array. Only then fall back to per-element parsing.
    return F.coalesce(
        parse_array(_ARTICLE),
        F.transform(parse_array("string"), lambda text: F.from_json(text, _ARTICLE)),
    )


def read_news(responses: DataFrame) -> DataFrame:
    """Explode each body's ``articles`` into one row per article, with its position. Malformed bodies yield no rows."""
    return responses.select(
        "*", F.posexplode(_parse_articles(F.col("body"))).alias("pos", "article")
    ).selectExpr(
        *ARTICLE_KEY,
        "ticker",
        "article.title",
        "article.description",
        "article.url",
        "article.source.name AS outlet",
        "article.publishedAt AS published_text",
        "fetched_at",
    )


def limit_articles_per_response(
    articles: DataFrame, limit: int = ARTICLES_PER_RESPONSE
) -> DataFrame:
    """Keep the first ``limit`` articles of each response. Invalid articles count towards the limit."""
    return articles.filter(F.col("pos") < limit)


def filter_valid_articles(articles: DataFrame) -> DataFrame:
    """Keep articles with a title and publication time. Add ``published_at`` and its UTC date, null if unparseable."""
    valid = articles.filter((F.col("title") != "") & (F.col("published_text") != ""))
    parsed = valid.select(
        *ARTICLE_KEY,
        "ticker",
        "title",
        parse_instant(F.col("published_text")).alias("published_at"),
    )
    return parsed.withColumn("published_date", utc_date(F.col("published_at")))


def extract_dated_articles(responses: DataFrame) -> DataFrame:
    """Extract the articles used for sentiment: within the per-response limit, valid and with a parseable date."""
    return filter_valid_articles(
        limit_articles_per_response(read_news(responses))
    ).filter(F.isnotnull("published_at"))


def to_article_versions(articles: DataFrame) -> DataFrame:
    """Convert each article with a URL to a version record for ``newest_versions``."""
    return articles.filter(F.col("url") != "").select(
        "ticker",
        "url",
        "title",
        "published_text",
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
        *ARTICLE_KEY,
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ticker and URL, keeping the latest version and the first and last seen timestamps.

    The merge is idempotent, and its result can be merged again in any order.
    """
    latest = F.max(F.struct("last_seen", *ARTICLE_KEY, "title", "published_text"))
    merged = versions.groupBy("ticker", "url").agg(
        F.min("first_seen").alias("first_seen"), latest.alias("newest")
    )
    return merged.select("ticker", "url", "first_seen", "newest.*").select(
        *versions.columns
    )
