import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, plan_text, collect_tuples
from tests.llm.helpers import SCHEMAS, documents, generate_prose, run_corpus_sql
from tickloom.llm import queries, queries_sql
from tickloom.llm.decontamination import (
    SLICE_BYTES,
    WuManber,
    drop_contaminated,
    find_contamination,
)
from tickloom.sources.tables import create_local_dataframe

RESULT_COLUMNS = ("n_words", "hit_words", "item_ids")


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMAS["benchmark"])


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_search(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(10, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("slice_bytes", [SLICE_BYTES, 400])
def test_search_matches_brute_force(spark, slice_bytes):
    rng = random.Random(0)

    def make_text(length):
        words = ["a", "A", "b", "b", "É1"]
        separators = [" ", "_", ", "]
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(length)
        )

    items = [
        (str(i), make_text(length))
        for i, length in enumerate([4, 6, 7, 9, 10, 10, 11, 15, 30, 30, 60])
    ]
    items += [items[0], ("twin", items[-1][1]), (None, make_text(5))]
    items += [("none", None), ("blank", " -- "), ("one", "Zed"), ("two", "x y")]
    texts = [
        *(make_text(rng.randint(0, 120)) for _ in range(80)),
        None,
        "",
        "zed zeds x y x",
        items[-3][1],
        items[8][1],
    ]
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), slice_bytes=slice_bytes
    )
    assert collect_tuples(result.select(*RESULT_COLUMNS), "doc_id") == [
        reference_search(text, items) for text in texts
    ]


def test_shift_table_skips_most_positions():
    class CountingWuManber(WuManber):
        looks = 0

        def _slot(self, words, end):
            self.looks += 1
            return super()._slot(words, end)

    searcher = CountingWuManber([("1", generate_prose(1, 300).encode().split())], 10)
    assert not list(searcher.search(generate_prose(2, 30_000).encode().split()))
    assert searcher.looks < 30_000 / 5


def test_deduplicates_ngrams_within_item():
    assert len(list(WuManber([("1", [b"a"] * 5_000)], 10).search([b"a"] * 100))) == 91


def test_detects_passage_at_end_of_long_text(spark):
    docs = documents(spark, [f"{generate_prose(1, 200_000)} {generate_prose(2, 10)}"])
    result = find_contamination(docs, benchmark(spark, [("7", generate_prose(2))]))
    assert collect_tuples(result.select(*RESULT_COLUMNS)) == [
        (200_010, list(range(200_000, 200_010)), ["7"])
    ]
    assert "Exchange" not in plan_text(result)


def test_handles_duplicates_column_collisions_and_empty_inputs(spark):
    items = benchmark(spark, [("1", generate_prose(1))])
    docs = documents(
        spark,
        [generate_prose(1), generate_prose(2), generate_prose(2), None],
        [None, 1, 1, 2],
    )
    docs = docs.withColumns({name: F.lit("mine") for name in ("row", *RESULT_COLUMNS)})
    clean_docs = drop_contaminated(docs, items)
    assert collect_tuples(clean_docs, "doc_id") == collect_tuples(
        docs.filter("doc_id > 0"), "doc_id"
    )
    assert plan_text(clean_docs).count("ArrowEvalPython") == 1
    assert collect_tuples(
        find_contamination(docs, items).select("item_ids"), "doc_id"
    ) == [(["1"],), ([],), ([],), ([],)]
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_overlap_report_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(queries_sql.BENCHMARK_OVERLAP_SQL, data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
