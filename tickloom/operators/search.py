"""Headline search. A title matches a term if it contains all of the term's words, ignoring case and order."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import contains_all, search_words
from tickloom.operators.joins import replicated_join
from tickloom.operators.series import Series
from tickloom.sources.scratch import materialize

# Frequencies are kept for only this many of the most common term words. This affects performance, not results.
_COMMON_WORDS = 50_000


def _newest_first() -> tuple[Column, Column]:
    return F.desc_nulls_last("published_at"), F.asc("headline_id")


def search_headlines(
    headlines: DataFrame, term: str, language: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the ``limit`` most recent headlines that match ``term``, with a zero-based rank in ``pos``."""
    if language is not None:
        headlines = headlines.filter(F.lower("lang") == language.lower())
    # Prefilter with a cheap substring match on the term's ASCII tokens to avoid tokenizing most titles.
    for token in re.findall("[A-Za-z0-9]+", term):
        headlines = headlines.filter(F.lower("title").contains(token.lower()))
    matches = headlines.filter(
        contains_all(search_words(F.col("title")), search_words(F.lit(term)))
    )
    latest = (
        matches.orderBy(*_newest_first()).limit(limit).withColumn("term", F.lit(term))
    )
    return latest.withColumn(
        "pos", F.row_number().over(Series(("term",), _newest_first()).window) - 1
    )


def symbol_terms(symbols: DataFrame) -> DataFrame:
    """Return two search terms per ticker: its symbol and its company name."""
    return symbols.select(
        "ticker", F.explode(F.array("ticker", "company")).alias("term")
    )


def match_terms(
    headlines: DataFrame, terms: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ticker and headline matching any of the ticker's terms, with the headline's ``columns``.

    Joining on every word would pair each "Holdings" headline with each "Holdings" company. Instead, the
    join key is the term's least frequent word across all terms, and the other words are checked after the join.
    The archive is scanned once, and title words that are not join keys are filtered out before the shuffle.
    """
    ticker_terms = terms.select("ticker", search_words(F.col("term")).alias("term"))
    term_words = ticker_terms.withColumn("word", F.explode("term"))
    word_counts = (
        term_words.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(_COMMON_WORDS)
    )
    rarest_first = F.struct(F.zeroifnull("count"), -F.length("word"), "word")
    with_counts = term_words.join(F.broadcast(word_counts), "word", "left")
    join_keys = materialize(
        with_counts.groupBy("ticker", "term").agg(
            F.min_by("word", rarest_first).alias("word")
        )
    )
    titles = headlines.select(
        "headline_id", *columns, search_words(F.col("title")).alias("words")
    )
    return (
        replicated_join(
            titles.withColumn("word", F.explode_outer("words")),
            join_keys,
            "word",
            F.col("headline_id"),
        )
        .filter(contains_all(F.col("words"), F.col("term")))
        .select("ticker", "headline_id", *columns)
        .distinct()
    )


def match_news(headlines: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each ticker's matching headlines, with a zero-based rank in ``pos``, newest first."""
    matches = materialize(match_terms(headlines, terms, ["published_at"]))
    ranked = Series.measure(matches, order=_newest_first()).numbered(matches)
    return ranked.select(
        "ticker", "headline_id", (F.col("row_no") - 1).alias("pos"), "published_at"
    )
