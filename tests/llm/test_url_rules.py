import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.helpers import SCHEMAS, run_corpus_sql, write_corpus
from tickloom.llm import queries, queries_sql
from tickloom.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tickloom.operators import joins
from tickloom.sources.tables import create_local_dataframe

LONG_HOST = "a." * 50_000 + "com"
LONG_PATH = "/de/" + "x" * 100_000
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/en/1",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/http://a.org/", "com", "/de/http://a.org/", "com/de/", "block"),
    ("http://É..com/fr/\né", "É..com", "/fr/\né", "com/fr/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "com/de/", "block"),
]


def pages(spark, urls):
    return create_local_dataframe(
        spark,
        [(page_id, url, None) for page_id, url in enumerate(urls)],
        SCHEMAS["pages"],
    )


def test_handwritten_cases_match_expected_verdicts_and_sql(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        pages=[(page_id, case[0], None) for page_id, case in enumerate(CASES)],
    )
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert collect_tuples(verdicts_df, "page_id") == [
        (page_id, *case[1:]) for page_id, case in enumerate(CASES)
    ]
    assert_same_rows(
        verdicts_df, run_corpus_sql(queries_sql.URL_VERDICTS_SQL, corpus_dir)
    )


def test_report_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.url_verdicts(spark, data_dir),
        run_corpus_sql(queries_sql.URL_VERDICTS_SQL, data_dir),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hash_prefix_collisions_do_not_affect_verdicts(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def sample_location():
        host = ".".join(rng.choices("abc", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [(*sample_location(), rng.choice(["allow", "block"])) for _ in range(300)]
    locations = [sample_location() for _ in range(400)]
    expected = []
    for host, path in locations:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "block", len(rule[0])),
            default=None,
        )
        expected.append(
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )
    docs = pages(spark, [f"http://{host}{path}" for host, path in locations])
    verdicts_df = apply_url_rules(
        docs,
        create_local_dataframe(spark, rules, RULE_SCHEMA),
        default="block",
        prefix_bytes=1,
    )
    assert collect_tuples(verdicts_df.select("rule", "verdict"), "page_id") == expected


def test_handles_edge_case_rules_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    edge_case_rules = [("A.org", None, "allow"), ("a.org", None, "block")]
    edge_case_rules += [
        (None, "/", "allow"),
        ("a.org", "/x", None),
        ("a.or", "g/x", "allow"),
    ]
    rules = create_local_dataframe(spark, edge_case_rules, RULE_SCHEMA)
    extra_columns = {
        name: F.lit("mine")
        for name in ("host", "verdict", "location", "winner", "salt")
    }
    docs = pages(spark, ["http://a.org/x"] * 2).withColumns(
        {"page_id": F.lit(None).cast("bigint"), **extra_columns}
    )
    verdicts_df = apply_url_rules(docs, rules).select("rule", *extra_columns)
    assert (
        collect_tuples(verdicts_df)
        == [("a.org", "a.org", "block", "mine", "mine", "mine")] * 2
    )
    assert (
        collect_tuples(apply_url_rules(docs, rules.limit(0)).select("rule", "verdict"))
        == [(None, "allow")] * 2
    )
    assert apply_url_rules(docs.limit(0), rules).count() == 0
