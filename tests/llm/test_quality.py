"""The low-quality texts in this file are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text, collect_dicts, collect_tuples
from tests.llm.helpers import (
    ASCII_WORD,
    PYTHON_OPERATORS,
    documents,
    generate_prose,
    stored_rows,
)
from tickloom.llm import queries
from tickloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tickloom.llm.quality import drop_low_quality, classify_quality, measure_quality
from tickloom.sources.tables import create_local_dataframe

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_TEXTS = [generate_prose(seed, 60 + 12 * seed) for seed in range(40)]


def reference_counts(text):
    words = ASCII_WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if ASCII_WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é🙂",
        "#",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n \n",
        "a b c",
        "a a a a",
        "x\nx\r\nx \nx",
        generate_prose(1, 60_000) + "\n" + generate_prose(1, 30_000),
    ]
    metrics_df = measure_quality(documents(spark, texts))
    assert collect_tuples(metrics_df.select(*BASE_COUNT_COLUMNS), "doc_id") == [
        reference_counts(text) for text in texts
    ]
    assert not re.search(f"{PYTHON_OPERATORS}|Exchange", plan_text(metrics_df))


def test_expectation_maximization_recovers_accuracies(spark):
    rng = random.Random(0)
    accuracy_on_good = (0.95, 0.9, 0.7, 0.85, 0.6)
    accuracy_on_bad = (0.9, 0.6, 0.95, 0.8, 0.7)

    def sample_votes(true_label):
        accuracies = accuracy_on_good if true_label == GOOD else accuracy_on_bad
        return [
            (
                ABSTAIN
                if rng.random() < 0.3
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]

    votes_df = create_local_dataframe(
        spark,
        [(sample_votes(GOOD if n % 10 < 7 else BAD),) for n in range(30_000)],
        "votes array<int>",
    )
    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    for pattern, probability in collect_tuples(
        votes_df.limit(50).withColumn("p", model.probability_column(F.col("votes")))
    ):
        assert probability == pytest.approx(model.probability(pattern))


def test_rejects_low_quality_text_but_tolerates_single_bad_vote(spark):
    words = generate_prose(99).replace(".", "").split()
    low_quality_texts = [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(f"{n}.{n}%" for n in range(99)),
    ]
    unpunctuated_text = " ".join(words)
    rows = collect_dicts(
        classify_quality(
            measure_quality(
                documents(spark, [*low_quality_texts, unpunctuated_text, *CLEAN_TEXTS])
            )
        ),
        "doc_id",
    )
    assert not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [False] * len(low_quality_texts) + [
        True
    ] * (1 + len(CLEAN_TEXTS))
    assert BAD in rows[len(low_quality_texts)]["votes"]


def test_base_filter_enforces_thresholds_and_clean_corpus_is_retained(spark):
    repeated_text = generate_prose(1, 24) + " " + generate_prose(1, 24)
    texts = [
        generate_prose(2, 49),
        generate_prose(2, 50),
        f"{repeated_text} {generate_prose(3, 47)}",
        f"{repeated_text} {generate_prose(3, 48)}",
        None,
        "",
    ]
    rows = collect_dicts(
        classify_quality(measure_quality(documents(spark, texts))), "doc_id"
    )
    assert [row["base_failed"] for row in rows] == [
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    assert drop_low_quality(documents(spark, CLEAN_TEXTS)).count() == len(CLEAN_TEXTS)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    docs = documents(
        spark,
        [CLEAN_TEXTS[0], CLEAN_TEXTS[0], "short", CLEAN_TEXTS[1], None],
        [1, 1, 1, None, None],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("key", "kept", "votes", "n_words")}
    )
    filtered_df = drop_low_quality(docs)
    assert collect_tuples(filtered_df, "doc_id") == collect_tuples(
        docs.filter(F.length("text") > 5), "doc_id"
    )
    assert not re.search(PYTHON_OPERATORS, plan_text(filtered_df))
    assert classify_quality(measure_quality(docs)).filter("kept").count() == 3
    assert drop_low_quality(docs.limit(0)).count() == 0


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, data_dir))
    }
    for doc in stored_rows(data_dir, "documents"):
        assert tuple(
            rows_by_id[doc["doc_id"]][name] for name in BASE_COUNT_COLUMNS
        ) == reference_counts(doc["text"])
    labels = [
        label
        for label in stored_rows(data_dir, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    for quality in (0, 1):
        verdicts = [
            rows_by_id[label["doc_id"]]["kept"]
            for label in labels
            if label["quality"] == quality
        ]
        assert verdicts.count(bool(quality)) >= 0.98 * len(verdicts) > 0
