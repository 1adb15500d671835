"""Tests for the learned and pretrained headline classifiers. The headlines in this file are synthetic."""

import json
from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest

from tests.helpers import assert_same_rows, column, hour, collect_dicts, run_sql, table
from tickloom.errors import MissingInputError
from tickloom.models.headlines import (
    fit_headline_classifier,
    label_headlines,
    split_headlines,
)
from tickloom.models.pretrained import (
    TextClassifier,
    label_with_pretrained,
    unpack_model,
)
from tickloom.plans import bars_sql, features, features_sql, news, news_sql
from tickloom.sources.tables import create_local_dataframe, read_table


def test_oldest_80_percent_of_labelled_headlines_form_train_split(spark):
    rows = [
        (9, None, "POSITIVE"),
        (5, 1, "NEGATIVE"),
        (4, 1, "POSITIVE"),
        (3, 0, "NEGATIVE"),
    ]
    rows += [(1, 0, "positive"), (2, 0, None)]
    headlines = [
        (
            n,
            None if hour_offset is None else hour(hour_offset),
            "en",
            None,
            "title",
            label,
        )
        for n, hour_offset, label in rows
    ]
    split_df = split_headlines(
        table(spark, "headlines", [*headlines, (0, None, "en", None, "", "POSITIVE")])
    )
    assert column(split_df, "split", "headline_id") == [
        "unlabelled",
        "unlabelled",
        "train",
        "train",
        "test",
        "train",
    ]


def test_predicts_neutral_probability_without_training_labels(spark):
    headlines = table(spark, "headlines", [(1, None, "en", None, "anything", None)])
    (row,) = label_headlines(
        headlines, fit_headline_classifier(headlines.limit(0))
    ).collect()
    assert (row.probability, row.predicted_label) == (0.5, "NEGATIVE")


def test_learned_classifier_agrees_with_held_out_labels(spark, data_dir):
    headlines = read_table(spark, data_dir, "headlines")
    predictions_df = news.train_headline_classifier(spark, data_dir).join(
        headlines, "headline_id"
    )
    test_pdf = (
        predictions_df.where("split = 'test'")
        .select("label", "predicted_label")
        .toPandas()
    )
    assert len(test_pdf) >= 150
    assert (test_pdf.label == test_pdf.predicted_label).mean() >= 0.75


def test_learned_sentiment_correlates_with_lexicon_sentiment(spark, data_dir):
    learned_pdf = news.learned_daily_sentiment(spark, data_dir).toPandas()
    lexicon_pdf = run_sql(news_sql.DAILY_SENTIMENT_SQL, data_dir).to_pandas()
    joined_pdf = learned_pdf.merge(
        lexicon_pdf, on=["ticker", "published_date", "article_count"]
    )
    assert len(joined_pdf) == len(learned_pdf) == len(lexicon_pdf)
    assert joined_pdf.sentiment_x.corr(joined_pdf.sentiment_y) >= 0.5


def test_title_longer_than_context_window_is_not_truncated():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "up": 1, "down": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()

    def run(_, inputs):
        assert inputs["input_ids"].shape[1] <= 4
        positive_logits = (
            np.array([0, 50, -50])[inputs["input_ids"]] * inputs["attention_mask"]
        ).sum(axis=1)
        return [np.column_stack([positive_logits, np.zeros(len(positive_logits))])]

    input_specs = [
        SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
    ]
    session = SimpleNamespace(run=run, get_inputs=lambda: input_specs)
    config = {
        "id2label": {"0": "positive", "1": "negative"},
        "max_position_embeddings": 4,
        "pad_token_id": 2,
    }
    titles = ["up", "down a b", " ", "a b c d " * 99 + "a b c up"]
    assert TextClassifier(tokenizer, session, config).probabilities(
        titles
    ) == pytest.approx([1, 0, 0.5, 0.505])


def test_missing_model_file_raises_error(spark, small_data_dir):
    model_dir = unpack_model(
        read_table(spark, small_data_dir, "text_model").where(
            "file_name <> 'model.onnx'"
        )
    )
    with pytest.raises(MissingInputError, match="model.onnx"):
        features.build_dataset_with_model(spark, small_data_dir, model_dir)


@pytest.fixture(scope="module")
def alone(small_data_dir):
    """Return a function that scores one title with the stored model, adding special tokens but no truncation or padding."""
    onnxruntime, tokenizers = map(pytest.importorskip, ("onnxruntime", "tokenizers"))
    model_files = {
        row["file_name"]: row["content"]
        for row in run_sql("FROM text_model", small_data_dir).to_pylist()
    }
    session = onnxruntime.InferenceSession(
        model_files["model.onnx"], providers=["CPUExecutionProvider"]
    )
    tokenizer = tokenizers.Tokenizer.from_str(model_files["tokenizer.json"].decode())
    positive_index = json.loads(model_files["config.json"])["label2id"]["POSITIVE"]

    @cache
    def predict_probability(title):
        token_ids = tokenizer.encode(title, add_special_tokens=False).ids
        input_ids = np.array(
            [
                [
                    tokenizer.token_to_id("[CLS]"),
                    *token_ids,
                    tokenizer.token_to_id("[SEP]"),
                ]
            ]
        )
        (logits,) = session.run(
            None, {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        )[0]
        return 1 / (1 + np.exp(logits[1 - positive_index] - logits[positive_index]))

    return predict_probability


def test_padding_and_batching_do_not_affect_predictions(spark, small_data_dir, alone):
    texts = [
        " ",
        "Gains",
        "Gains",
        "Shares fall as profit slumps",
        "Größe 🙂 " * 9,
        "stock " * 900 + "gains",
    ]
    titles = create_local_dataframe(spark, enumerate(texts), "n int, title string")
    predictions_df = label_with_pretrained(
        titles, unpack_model(read_table(spark, small_data_dir, "text_model"))
    )
    assert column(predictions_df, "probability", "n") == pytest.approx(
        [alone(text) for text in texts], abs=1e-9
    )


def test_predictions_match_reference_for_all_titled_articles(spark, data_dir, alone):
    rows = collect_dicts(news.pretrained_headline_sentiment(spark, data_dir))
    assert (
        len(rows)
        == run_sql(
            f"FROM ({news_sql.READ_NEWS_SQL}) WHERE title <> ''", data_dir
        ).num_rows
    )
    assert [row["probability"] for row in rows] == pytest.approx(
        [alone(row["title"]) for row in rows], abs=1e-9
    )
    predictions = {
        (row["probability"] > 0.5, row["predicted_label"], row["score"]) for row in rows
    }
    assert predictions == {(True, "POSITIVE", 1), (False, "NEGATIVE", -1)}


def test_dataset_built_with_model_differs_only_in_sentiment(spark, data_dir, alone):
    scores = defaultdict(list)
    for article in run_sql(news_sql.VALID_ARTICLES_SQL, data_dir).to_pylist():
        scores[article["ticker"], article["published_date"]].append(
            1 if alone(article["title"]) > 0.5 else -1
        )
    expected = {
        (bar["ticker"], bar["ts"]): np.mean(
            scores[bar["ticker"], bar["local_date"]] or 0
        )
        for bar in run_sql(bars_sql.CALENDAR_FEATURES_SQL, data_dir).to_pylist()
    }
    dataset = features.build_dataset_with_model(spark, data_dir)
    rows = collect_dicts(dataset)
    lexicon_dataset = run_sql(features_sql.BUILD_FEATURES_SQL, data_dir)
    assert [row["sentiment"] for row in rows] == pytest.approx(
        [expected[row["ticker"], row["ts"]] for row in rows]
    )
    assert sorted(row["sentiment"] for row in rows) != sorted(
        lexicon_dataset["sentiment"].to_pylist()
    )
    assert_same_rows(
        dataset.drop("sentiment"), lexicon_dataset.drop_columns("sentiment")
    )
