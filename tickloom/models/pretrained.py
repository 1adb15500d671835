"""Headline sentiment classification with a user-supplied pretrained language model.

The model directory is an ONNX text classification export: ``model.onnx``, ``tokenizer.json`` and a
``config.json`` whose ``id2label`` has a ``POSITIVE`` class. The executors need ``onnxruntime`` and ``tokenizers``.
"""

import json
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import MissingInputError
from tickloom.models.headlines import with_label_and_score
from tickloom.models.shipping import ship_file, ship_package
from tickloom.operators.joins import salted_join, shuffle_partitions
from tickloom.operators.sentiment import POSITIVE
from tickloom.sources import files
from tickloom.sources.scratch import materialize, new_scratch_path

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
# Attention memory is quadratic in window length, so cap each batch by its number of token pairs.
_BATCH_TOKEN_PAIRS = 1 << 18


class TextClassifier:
    """An ONNX text classifier, loaded once per Python worker."""

    def __init__(self, tokenizer, session, config: dict) -> None:
        self._tokenizer = tokenizer
        self._session = session
        self._positive = {
            label.upper(): int(index) for index, label in config["id2label"].items()
        }[POSITIVE]
        self._pad_id = config.get("pad_token_id") or 0
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if "max_position_embeddings" in config:
            # With truncation enabled, the tokenizer returns the rest of a long text as overflow windows.
            tokenizer.enable_truncation(config["max_position_embeddings"])

    def probabilities(self, titles: Sequence[str]) -> np.ndarray:
        """Return the positive-class probability for each title.

        Titles over the model's maximum length are split into windows and scored by their length-weighted mean.
        """
        encodings = enumerate(map(self._tokenizer.encode, titles))
        # Sort windows by length to minimise padding within each batch.
        windows = sorted(
            (
                (index, window)
                for index, encoding in encodings
                for window in (encoding, *encoding.overflowing)
            ),
            key=lambda entry: -len(entry[1]),
        )
        weighted_sums, title_lengths = np.zeros((2, len(titles)))
        start = 0
        while start < len(windows):
            padded_length = max(len(windows[start][1]), 1)
            title_indices, batch = zip(
                *windows[start : start + max(1, _BATCH_TOKEN_PAIRS // padded_length**2)]
            )
            window_lengths = np.array([max(len(window), 1) for window in batch])
            np.add.at(
                weighted_sums,
                list(title_indices),
                window_lengths * self._classify(batch, padded_length),
            )
            np.add.at(title_lengths, list(title_indices), window_lengths)
            start += len(batch)
        return weighted_sums / title_lengths

    def _classify(self, windows: Sequence, padded_length: int) -> np.ndarray:
        for window in windows:
            window.pad(padded_length, pad_id=self._pad_id)
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        inputs = {
            model_input.name: np.array(
                [
                    getattr(window, encoding_attrs[model_input.name])
                    for window in windows
                ],
                np.int64,
            )
            for model_input in self._session.get_inputs()
        }
        logits = self._session.run(None, inputs)[0].astype(np.float64)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits[:, self._positive] / exp_logits.sum(axis=1)


@lru_cache(maxsize=1)
def _load_classifier(shipped: tuple[str, ...]) -> TextClassifier:
    import onnxruntime
    from tokenizers import Tokenizer

    model_path, tokenizer_path, config_path = (
        Path(SparkFiles.get(name)) for name in shipped
    )
    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        model_path, options, providers=["CPUExecutionProvider"]
    )
    return TextClassifier(
        Tokenizer.from_file(str(tokenizer_path)),
        session,
        json.loads(config_path.read_bytes()),
    )


def unpack_model(model_files: DataFrame) -> str:
    """Write a table of model files (``file_name``, ``content``) to a scratch directory and return its path."""
    spark = model_files.sparkSession
    model_dir = new_scratch_path(spark)
    for row in model_files.filter(F.col("file_name").isin(*MODEL_FILES)).take(
        len(MODEL_FILES)
    ):
        files.write_bytes(spark, f"{model_dir}/{row.file_name}", row.content)
    return model_dir


def label_with_pretrained(headlines: DataFrame, model_dir: str) -> DataFrame:
    """Add ``probability``, ``predicted_label`` and ``score`` to rows with a non-null ``title``.

    Each executor fetches the model once, each Python worker loads it once, and each distinct title is classified once.
    """
    spark = headlines.sparkSession
    missing_files = [
        name for name in MODEL_FILES if not files.exists(spark, f"{model_dir}/{name}")
    ]
    if missing_files:
        raise MissingInputError(
            f"The model folder {model_dir} lacks {', '.join(missing_files)}."
        )
    spark_file_names = tuple(
        ship_file(spark, f"{model_dir}/{name}") for name in MODEL_FILES
    )
    ship_package(spark)

    @F.arrow_udf("double")
    def positive_probability(titles: pa.Array) -> pa.Array:
        return pa.array(
            _load_classifier(spark_file_names).probabilities(titles.to_pylist())
        )

    headlines = materialize(headlines)
    # Titles are small but slow to classify. An explicit partition count stops AQE from coalescing partitions by size.
    titles = (
        headlines.select("title")
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(spark))
    )
    predictions = titles.withColumn("probability", positive_probability("title"))
    scored_df = salted_join(
        headlines, predictions, "title", F.struct(*headlines.columns)
    )
    return with_label_and_score(scored_df.select(*headlines.columns, "probability"))
