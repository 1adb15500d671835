"""All names, addresses, numbers and credentials in this file are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import plan_text, collect_dicts, collect_tuples
from tests.llm.helpers import documents, generate_prose, stored_rows
from tickloom.llm import pii, queries
from tickloom.llm.pii_examples import generate_annotated_examples
from tickloom.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tickloom.llm.skip_chain import Graph, RandomField
from tickloom.sources.tables import create_local_dataframe

CARD = "4111 1111 1111 1111"
TOKEN = "9f8e7d6c5b4a39281706"


def digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(digits(str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


def found(text, tagger=None):
    (spans,) = pii.find_spans([text], tagger or pii.standard_tagger())
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(max_examples=1_000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ (é0",
                "a@b.c",
                "1.",
                "255.",
                "256",
                "0001",
                "+1 555",
                "4242",
                CARD,
            ]
        )
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_invalid_match_is_not_retried():
    assert find_pattern_spans(f"999.1.2.3.4 and 7 {CARD} and +1 234") == []


def test_belief_propagation_is_exact_on_tree_and_approximate_with_cycle():
    rng = np.random.default_rng(0)
    field = RandomField(rng.normal(size=(3, 5)), rng.normal(scale=0.6, size=(3, 3, 2)))
    tree = [(0, 1, 0), (1, 2, 0), (1, 3, 1), (3, 4, 0)]
    for edges, tolerance in [(tree, 1e-9), ([*tree, (2, 4, 1)], 0.02)]:
        exact = np.zeros((3, 5))
        for labels in itertools.product(range(3), repeat=5):
            pairwise_score = sum(
                field.pairwise[labels[a], labels[b], kind] for a, b, kind in edges
            )
            exact[labels, range(5)] += np.exp(
                field.unary[labels, range(5)].sum() + pairwise_score
            )
        marginals, _ = field.marginals(Graph(np.arange(5)[:, None], *np.array(edges).T))
        np.testing.assert_allclose(marginals, exact / exact.sum(axis=0), atol=tolerance)


def test_context_cue_propagates_to_distant_and_similar_mentions():
    mentions = f"Okafor left early. {generate_prose(1, 600)} It was Okafor's idea, so thank @okafor for it."
    assert found(mentions) == []
    assert found(
        f"{mentions} {generate_prose(2)} We spoke to Dr. Ada Okafor today."
    ) == [("name", name) for name in ("Okafor", "Okafor", "okafor", "Ada Okafor")]


def test_context_cue_does_not_leak_across_texts():
    texts = ["We spoke to Dr. Ada Okafor and Mr", "Okafor left early."]
    assert [len(spans) for spans in pii.find_spans(texts, pii.standard_tagger())] == [
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'Set token = "{TOKEN}" and send {TOKEN} on.', [("secret", TOKEN)] * 2),
        ("My phone number is (555) 010-4477.", [("number", "(555) 010-4477")]),
        ("Dear Zoë Müller, thanks for writing.", [("name", "Zoë Müller")]),
        ("Phone: +1 (555) 010-4477", [("phone", "+1 (555) 010-4477")]),
        (
            "🙂 ada@mail.example.org 10.0.0.1",
            [("email", "ada@mail.example.org"), ("ip", "10.0.0.1")],
        ),
        ("Use QX7T9MZ4KD82LPV6WB3N here.", [("secret", "QX7T9MZ4KD82LPV6WB3N")]),
        (
            f"password={TOKEN} Die Katze jagt die Maus, die die Milch mag.",
            [("secret", TOKEN)],
        ),
        (
            "Markets Rally While Central Banks Weigh Further Cuts " * 9
            + "Was " * 99
            + "Y " * 99,
            [],
        ),
        (
            "Under the General Public License, version 3. The key is that 1999 was 4096 times as good.",
            [],
        ),
        (f"The The The The The. He said so. Commit {TOKEN} fixed it.", []),
    ],
)
def test_detects_expected_spans_in_handwritten_examples(text, expected):
    assert found(text) == expected


def test_held_out_precision_and_recall_of_fitted_tagger(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    annotated = create_local_dataframe(
        spark, [*generate_annotated_examples(500, seed=1), (None, None)], schema
    )
    tagger = pii.fit_tagger(annotated, max_examples=400)
    texts, expected = zip(*generate_annotated_examples(300, seed=2))
    predicted = pii.find_spans(texts, tagger)
    true_positives = sum(
        len({*pred_spans} & {*true_spans})
        for pred_spans, true_spans in zip(predicted, expected)
    )
    assert true_positives >= 0.93 * sum(
        map(len, expected)
    ) and true_positives >= 0.93 * sum(map(len, predicted))


def test_scans_long_runs_in_linear_time_without_truncation():
    text = (
        "a" * 400_000
        + "@ "
        + "1" * 400_000
        + " "
        + "Mr Ngata " * 20_000
        + "is at x@y.zz"
    )
    assert found(text)[-1] == ("email", "x@y.zz")


def test_handles_nulls_empty_texts_duplicates_overlapping_spans_and_column_collisions(
    spark,
):
    texts = [None, "", "...", *["10.0.0.1@example.org wrote"] * 2]
    docs = documents(spark, texts, [1, 2, 3, None, None]).withColumn(
        "spans", F.lit("mine")
    )
    overlapping = [
        {"kind": "email", "start": 0, "end": 20},
        {"kind": "ip", "start": 0, "end": 8},
    ]
    assert [row["spans"] for row in collect_dicts(pii.find_pii(docs), "doc_id")] == [
        overlapping,
        overlapping,
        [],
        [],
        [],
    ]
    masked = pii.mask_pii(docs)
    expected = ["[EMAIL] wrote"] * 2 + texts[:3]
    assert collect_tuples(masked.select("text", "spans"), "doc_id") == [
        (text, "mine") for text in expected
    ]
    assert pii.find_pii(docs.limit(0)).count() == 0
    assert "Exchange" not in plan_text(masked)


def test_report_matches_reference_regexes_without_false_positives(spark, data_dir):
    report = {
        row["doc_id"]: row
        for row in collect_dicts(queries.personal_data(spark, data_dir))
    }
    for doc in stored_rows(data_dir, "documents"):
        row, spans = report[doc["doc_id"]], sorted(
            reference_spans(doc["text"]), key=lambda span: span[1]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            [span[0] for span in spans].count(k) for k in PATTERN_KINDS
        ]
        secrets = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', doc["text"])
        ]
        assert sorted(filter(None, row["spans"].split(","))) == sorted(
            serialized_spans + secrets
        )
