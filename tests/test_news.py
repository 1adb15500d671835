"""Tests for news response parsing, sentiment scoring and headline search. All headlines are synthetic."""

from datetime import UTC, date, datetime

import pytest

from tests.helpers import (
    LEXICON,
    START,
    article,
    make_bar,
    column,
    hour,
    collect_dicts,
    make_news_response,
    table,
)
from tickloom.jobs import ingest
from tickloom.operators import news, search, sentiment
from tickloom.operators.bars import with_calendar


def headlines(spark, *titles, lang="en"):
    return table(
        spark,
        "headlines",
        [(n, hour(n), lang, None, title, None) for n, title in enumerate(titles)],
    )


def test_articles_are_parsed_only_from_well_formed_json_objects(spark):
    # Synthetic payloads, including deliberately malformed ones.
    valid = '{"articles": [{"title": "caf\\u00e9"}]}'
    invalid = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + " x",
        valid + "," + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    edge_cases = [
        '{"Articles": [{}]}',
        '{"articles": {"title": "a"}}',
        '{"articles": [{}], "n": NaN}',
        valid + '],"seal":0}',
    ]
    rows = [
        (n, "A", START, body)
        for n, body in enumerate([f" {valid}\n", *invalid, *edge_cases])
    ]
    responses = table(spark, "news_responses", rows)
    assert [
        (row["response_id"], row["title"])
        for row in collect_dicts(news.read_news(responses))
    ] == [(0, "café")]


def test_malformed_elements_keep_their_position_without_affecting_other_articles(spark):
    elements = [
        None,
        7,
        {"title": "a", "source": "text"},
        {"title": "b", "source": {"name": "Post"}},
    ]
    rows = collect_dicts(
        news.read_news(
            table(spark, "news_responses", [make_news_response(1, "A", elements)])
        ),
        "pos",
    )
    assert [(row["title"], row["outlet"]) for row in rows] == [
        (None, None),
        (None, None),
        ("a", None),
        ("b", "Post"),
    ]


def test_invalid_articles_count_toward_response_limit(spark):
    responses = table(
        spark,
        "news_responses",
        [make_news_response(1, "A", [article("")] + [article(" ")] * 100)],
    )
    assert news.extract_dated_articles(responses).count() == 99


def test_publication_timestamps_require_seconds_and_time_zone(spark):
    unparseable = [
        "2024-03-04T23:30:00",
        "2024-02-30T10:00:00Z",
        "2024-03-04T10:00:00Z\n",
        " ",
    ]
    timestamps = ["2024-03-04T23:30:00.5-02:00", *unparseable]
    responses = table(
        spark,
        "news_responses",
        [make_news_response(1, "A", [article("t", ts) for ts in timestamps])],
    )
    rows = collect_dicts(news.filter_valid_articles(news.read_news(responses)), "pos")
    assert rows[0]["published_at"] == datetime(2024, 3, 5, 1, 30, 0, 500_000, UTC)
    assert rows[0]["published_date"] == date(2024, 3, 5)
    assert [row["published_at"] for row in rows[1:]] == [None] * 4


@pytest.mark.parametrize("inline_words", [256, 1])
def test_lexicon_counts_whole_ascii_words_inline_or_by_join(
    spark, monkeypatch, inline_words
):
    monkeypatch.setattr(sentiment, "MAX_INLINE_WORDS", inline_words)
    titles = [
        "GAINS, gains; falls",
        "strong2weak",
        "regains éweak",
        " ",
        "weaK",
        "x " * 50_000 + "strong",
    ]
    df = sentiment.classify_headlines(
        headlines(spark, *titles), table(spark, "lexicon", LEXICON), ["headline_id"]
    )
    counts = [
        (row["positive_words"], row["negative_words"], row["score"])
        for row in collect_dicts(df, "headline_id")
    ]
    assert counts == [
        (2, 1, 1),
        (1, 1, -1),
        (0, 1, -1),
        (0, 0, -1),
        (0, 0, -1),
        (1, 0, 1),
    ]


def test_sentiment_joins_to_bars_on_same_or_previous_local_date(spark):
    late_evening = "2024-03-05T01:00:00Z"
    articles = [article(title, late_evening) for title in ("gains", "gains", "falls")]
    responses = table(spark, "news_responses", [make_news_response(1, "A", articles)])
    scored_df = sentiment.score_articles(responses, table(spark, "lexicon", LEXICON))
    symbols = table(spark, "symbols", [("A", 0, None, "America/New_York")])
    bars = with_calendar(
        table(spark, "bars", [make_bar("A", 15 + 24 * day, 1.0) for day in range(3)]),
        symbols,
    )
    local_sentiment = sentiment.daily_sentiment(
        sentiment.with_local_published_date(scored_df, symbols)
    )
    assert column(
        sentiment.join_sentiment(bars, sentiment.daily_sentiment(scored_df)),
        "sentiment",
    ) == [0, 1 / 3, 0]
    assert column(sentiment.join_sentiment(bars, local_sentiment), "article_count") == [
        3,
        0,
        0,
    ]
    assert column(
        sentiment.join_sentiment(bars, local_sentiment, lag_days=1), "article_count"
    ) == [0, 3, 0]


def test_article_upsert_keeps_latest_version_regardless_of_batch_order(
    spark, workspace
):
    older = make_news_response(
        9,
        "A",
        [article("first", url="u"), article("no address"), article("other", url="v")],
        fetched=1,
    )
    newer = make_news_response(
        2, "A", [article("second", url="u"), article(None, url="u")], fetched=5
    )
    articles_table = ingest.get_articles_table(spark, workspace)
    for batch in (newer, older, newer):
        ingest.upsert_news_articles(
            table(spark, "news_responses", [batch]), articles_table
        )
    rows = [
        (row["title"], row["first_seen"], row["last_seen"])
        for row in collect_dicts(articles_table.read(), "url")
    ]
    assert rows == [(None, hour(1), hour(5)), ("other", hour(1), hour(1))]


def test_search_matches_whole_words_in_any_order(spark):
    archive = headlines(
        spark,
        "Stock-Market",
        "livestock market",
        "stock markets",
        None,
        "market for STOCK",
        lang="EN",
    )
    matches = search.search_headlines(
        archive.union(headlines(spark, "stock market", lang="de")), "stock market", "en"
    )
    assert column(matches, "headline_id", "pos") == [4, 0]


def test_tickers_match_by_symbol_or_all_company_name_tokens(spark):
    listings = [
        ("AB-C", "Münz Holdings"),
        ("XY", "Münz Holdings"),
        ("Q", "--"),
        ("Z9", None),
    ]
    symbols = table(
        spark, "symbols", [(ticker, 0, company, "UTC") for ticker, company in listings]
    )
    archive = headlines(
        spark, "HOLDINGS of MÜNZ ($xy)", "Munz Holdings", "c/ab", "ab", None, "z9 -- z9"
    )
    matches = collect_dicts(
        search.match_news(archive, search.symbol_terms(symbols)), "ticker", "pos"
    )
    assert [(row["ticker"], row["headline_id"]) for row in matches] == [
        ("AB-C", 2),
        ("AB-C", 0),
        ("XY", 0),
        ("Z9", 5),
    ]
