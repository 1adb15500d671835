import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text, collect_dicts, collect_tuples
from tests.llm.helpers import documents, stored_rows, write_corpus
from tickloom.llm import language, queries
from tickloom.llm.language import fit_language_model, identify_language
from tickloom.sources.tables import create_local_dataframe

TRAINING_EXAMPLES = [
    ("The weather is nice and the children play outside.", "en"),
    ("Where is the nearest station?", "en"),
    ("Das Wetter ist schön und die Kinder spielen draußen.", "de"),
    ("Погода хорошая, и дети играют на улице.", "ru"),
    (None, "de"),
    ("Nobody labelled this one.", None),
]


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_df(spark, TRAINING_EXAMPLES))


def count_ngrams(text):
    padded = " " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return Counter(
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    )


def test_posteriors_match_naive_bayes_without_hashing(spark, model):
    counts = {
        lang: sum(
            (count_ngrams(text) for text, label in TRAINING_EXAMPLES if label == lang),
            Counter(),
        )
        for lang in ("de", "en", "ru")
    }
    priors = {"de": 2, "en": 2, "ru": 1}
    texts = ["die", "is", "Wet", "st", "и"]
    for text, row in zip(
        texts,
        collect_dicts(identify_language(documents(spark, texts), model), "doc_id"),
    ):
        in_vocab = {
            ngram: n
            for ngram, n in count_ngrams(text).items()
            if any(ngram in freqs for freqs in counts.values())
        }
        joint = dict(priors)
        for lang, freqs in counts.items():
            total = freqs.total() + 0.1 * language.NUM_BUCKETS
            joint[lang] *= math.prod(
                ((freqs[ngram] + 0.1) / total) ** n for ngram, n in in_vocab.items()
            )
        assert row["lang_pred"] == max(joint, key=joint.get)
        assert row["score"] == pytest.approx(
            max(joint.values()) / sum(joint.values()), abs=1e-4
        )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_language(
        documents(spark, [None, "", " 12 € \n", "\u0301", "🙂"]), model
    )
    assert (
        collect_tuples(predictions.select("lang_pred", "score")) == [("und", 0.0)] * 5
    )


def test_long_text_is_not_truncated(spark, model):
    text = (
        "the children play outside " * 12_000 + "die Kinder spielen draußen " * 30_000
    )
    assert (
        collect_dicts(identify_language(documents(spark, [text]), model))[0][
            "lang_pred"
        ]
        == "de"
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_labelled_df(spark, [("abc", "zz"), ("abc", "aa")])
    )
    assert collect_tuples(
        identify_language(documents(spark, ["abc"]), tied_model).select(
            "lang_pred", "score"
        )
    ) == [("aa", 0.5)]


def test_handles_empty_inputs_duplicates_and_column_collisions(spark, model):
    untrained_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_tuples(
        identify_language(documents(spark, ["the"]), untrained_model).select(
            "lang_pred"
        )
    ) == [("und",)]
    assert identify_language(documents(spark, []), model).count() == 0
    docs = documents(spark, ["the weather"] * 2, [None, None]).withColumns(
        {"score": F.lit("old"), "a.b": F.lit(1)}
    )
    predictions = identify_language(docs, model)
    assert predictions.columns == [*docs.drop("score").columns, "lang_pred", "score"]
    assert [row["lang_pred"] for row in collect_dicts(predictions)] == ["en", "en"]
    assert "Exchange" not in plan_text(predictions)


def test_handles_invalid_utf8(spark, model):
    docs = spark.range(1).select(
        F.lit(b"the weather \xff\xfe is nice").cast("string").alias("text")
    )
    assert identify_language(docs, model).select("lang_pred").first()[0] == "en"


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(20)]
    rows = [
        (doc_id, "some text", "leak" if held_out else "en", "web", 9)
        for doc_id, held_out in enumerate(held_out_mask)
    ]
    predictions = queries.document_languages(
        spark, write_corpus(spark, tmp_path, documents=rows)
    )
    assert any(held_out_mask)
    assert collect_tuples(predictions.select("held_out", "lang_pred"), "doc_id") == [
        (held_out, "en") for held_out in held_out_mask
    ]


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored_rows(data_dir, "documents")}
    rows = [
        row
        for row in collect_dicts(queries.document_languages(spark, data_dir))
        if row["held_out"]
    ]
    assert (
        sum(row["lang_pred"] == labels[row["doc_id"]] for row in rows)
        >= 0.97 * len(rows)
        > 0
    )
