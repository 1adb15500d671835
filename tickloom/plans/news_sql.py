"""DuckDB SQL implementations of the news and headline queries."""

from tickloom.plans.bars_sql import CALENDAR_FEATURES_SQL

_ARTICLES_SQL = """
SELECT response_id, (place - 1)::INT AS pos, ticker, article ->> '$.title' AS title,
       article ->> '$.description' AS description, article ->> '$.url' AS url,
       article ->> '$.source.name' AS outlet, article ->> '$.publishedAt' AS published_text, fetched_at
FROM (
    SELECT response_id, ticker, fetched_at, unnest(articles) AS article, generate_subscripts(articles, 1) AS place
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.articles[*]') AS articles FROM news_responses)
)
"""

READ_NEWS_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({_ARTICLES_SQL})"

VALID_ARTICLES_SQL = rf"""
SELECT response_id, pos, ticker, title,
       try_cast(regexp_extract(
           published_text, '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
       ) AS TIMESTAMPTZ) AS published_at,
       timezone('UTC', published_at)::DATE AS published_date
FROM ({_ARTICLES_SQL})
WHERE pos < 100 AND title <> '' AND published_text <> ''
"""

MERGE_NEWS_ARTICLES_SQL = f"""
SELECT ticker, url, title, published_text, min(fetched_at) OVER w AS first_seen, max(fetched_at) OVER w AS last_seen
FROM ({_ARTICLES_SQL})
WHERE url <> ''
WINDOW w AS (PARTITION BY ticker, url)
QUALIFY row_number() OVER (w ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
"""


def _classify_headlines_sql(source_sql: str) -> str:
    count_template = "len([word FOR word IN regexp_extract_all(title, '[A-Za-z]+') IF lower(word) IN {}])::INT"
    return f"""
    SELECT * EXCLUDE (upbeat, gloomy), {count_template.format("upbeat")} AS positive_words,
           {count_template.format("gloomy")} AS negative_words,
           if(positive_words > negative_words, 'POSITIVE', 'NEGATIVE') AS predicted_label,
           if(positive_words > negative_words, 1, -1) AS score
    FROM (
        SELECT *, (SELECT list(word) FROM lexicon WHERE polarity > 0) AS upbeat,
               (SELECT list(word) FROM lexicon WHERE polarity < 0) AS gloomy
        FROM ({source_sql})
    )
    """


def _daily_sentiment_sql(scored_sql: str) -> str:
    return f"""
    SELECT ticker, published_date, count(*) AS article_count, avg(score) AS sentiment
    FROM ({scored_sql})
    WHERE published_date IS NOT NULL
    GROUP BY ticker, published_date
    """


def _join_sentiment_sql(daily_sql: str, lag_days: int) -> str:
    return f"""
    SELECT b.ticker, ts, local_date, coalesce(article_count, 0) AS article_count, coalesce(sentiment, 0) AS sentiment
    FROM ({CALENDAR_FEATURES_SQL}) b
    LEFT JOIN ({daily_sql}) d ON d.ticker = b.ticker AND d.published_date = b.local_date - {lag_days}
    """


CLASSIFY_HEADLINES_SQL = f"""
SELECT headline_id, positive_words, negative_words, predicted_label, score
FROM ({_classify_headlines_sql("SELECT * FROM headlines WHERE title <> ''")})
"""

DAILY_SENTIMENT_SQL = _daily_sentiment_sql(_classify_headlines_sql(VALID_ARTICLES_SQL))
JOIN_SENTIMENT_SQL = _join_sentiment_sql(DAILY_SENTIMENT_SQL, 0)

_LOCAL_DATE_ARTICLES_SQL = f"""
SELECT ticker, title, timezone(tz, published_at)::DATE AS published_date
FROM ({VALID_ARTICLES_SQL}) JOIN symbols USING (ticker)
"""
JOIN_PRIOR_DAY_SENTIMENT_SQL = _join_sentiment_sql(
    _daily_sentiment_sql(_classify_headlines_sql(_LOCAL_DATE_ARTICLES_SQL)), 1
)


def _tokenize_sql(text_expr: str) -> str:
    return rf"list_distinct([lower(word) FOR word IN regexp_extract_all({text_expr}, '[\p{{L}}\p{{Nd}}]+')])"


SEARCH_HEADLINES_SQL = f"""
SELECT (row_number() OVER (ORDER BY published_at DESC NULLS LAST, headline_id) - 1)::INT AS pos,
       headline_id, published_at, outlet, title
FROM headlines
WHERE lower(lang) = 'en' AND list_has_all({_tokenize_sql("title")}, ['stock', 'market'])
QUALIFY pos < 100
"""

MATCH_NEWS_SQL = f"""
WITH term_words AS (
    SELECT DISTINCT ticker, term, len(words) AS needed, unnest(words) AS word
    FROM (SELECT *, {_tokenize_sql("term")} AS words FROM (SELECT ticker, unnest([ticker, company]) AS term FROM symbols))
), title_words AS (
    SELECT headline_id, published_at, unnest({_tokenize_sql("title")}) AS word FROM headlines
), matches AS (
    SELECT DISTINCT ticker, headline_id, published_at
    FROM term_words JOIN title_words USING (word)
    GROUP BY ticker, term, needed, headline_id, published_at
    HAVING count(*) = needed
)
SELECT ticker, headline_id,
       row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC NULLS LAST, headline_id) - 1 AS pos,
       published_at
FROM matches
"""

ARCHIVE_SENTIMENT_SQL = _daily_sentiment_sql(f"""
SELECT ticker, timezone('UTC', published_at)::DATE AS published_date, score
FROM ({MATCH_NEWS_SQL}) JOIN ({CLASSIFY_HEADLINES_SQL}) USING (headline_id)
""")
