"""Fuzz tests: a corrupted response body is accepted if and only if it passes ``json.loads`` and a basic structure check.

All response bodies here are synthetic and intentionally corrupted.
"""

import json
import math
import random
import re

from tests.helpers import START, article, column, history, table, collect_tuples
from tickloom.operators.news import read_news


def make_corrupted_copies(document, count=6000):
    text = json.dumps(document, separators=(",", ":"))
    rng = random.Random(0)
    fragments = [
        *'{}[]",:\\ \n\t-.e0',
        "",
        "",
        "null",
        "true",
        "NaN",
        '"7"',
        "[]",
        "{}",
    ]

    def corrupt_text():
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(fragments)
            + text[offset + rng.choice([0, 1, 1, 2, 3]) :]
        )

    return [corrupt_text() for _ in range(count)]


def parsed(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def is_finite_number(value):
    if isinstance(value, str):
        return re.fullmatch(r"-?\d+(\.\d+)?", value)
    return type(value) in (int, float) and math.isfinite(value)


def test_corrupted_news_parsing_matches_stdlib_json(spark):
    articles = [
        article("a", source={"id": 1, "name": "b"}),
        None,
        {"source": {"name": "c"}, "extra": [1], "url": "d"},
    ]
    bodies = make_corrupted_copies(
        {"status": "ok", "articles": articles, "totalResults": 3}
    )
    article_lists = [
        body.get("articles") if isinstance(body, dict) else None
        for body in map(parsed, bodies)
    ]
    expected = {
        n: len(items)
        for n, items in enumerate(article_lists)
        if isinstance(items, list) and items
    }
    responses = table(
        spark,
        "news_responses",
        [(n, "A", START, body) for n, body in enumerate(bodies)],
    )
    counts = dict(collect_tuples(read_news(responses).groupBy("response_id").count()))
    assert 100 < len(expected) < len(bodies) - 100
    assert [
        body for n, body in enumerate(bodies) if counts.get(n) != expected.get(n)
    ] == []
