"""A headline sentiment classifier trained on manually labelled data."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.sentiment import (
    NEGATIVE,
    POSITIVE,
    sentiment_label,
    sentiment_score,
)
from tickloom.operators.splits import TRAIN, filter_split, global_ordered_split
from tickloom.sources import files
from tickloom.sources.tables import create_local_dataframe

UNLABELLED = "unlabelled"
# Words are hashed into this many features, so the model's size doesn't grow with the vocabulary.
HASHED_FEATURES = 1 << 16
_MIN_TIMESTAMP = -(1 << 63)


def split_headlines(headlines: DataFrame) -> DataFrame:
    """Drop headlines without a title and add a chronological ``split`` column.

    Older labelled rows are assigned to train and newer ones to test. All other rows are marked as unlabelled.
    """
    titled_df = headlines.filter(F.col("title") != "")
    is_labelled = F.col("label").isin(POSITIVE, NEGATIVE)
    published_micros = F.coalesce(F.unix_micros("published_at"), F.lit(_MIN_TIMESTAMP))
    split = global_ordered_split(
        titled_df.filter(is_labelled), published_micros, F.col("headline_id")
    )
    return titled_df.withColumn(
        "split", F.when(is_labelled, split).otherwise(UNLABELLED)
    )


def fit_headline_classifier(labelled_df: DataFrame) -> PipelineModel:
    """Fit logistic regression on binary bag-of-words features. The pipeline accepts any DataFrame with a ``title``."""
    examples = labelled_df.select(
        "title", (F.col("label") == POSITIVE).cast("double").alias("is_positive")
    )
    # Add one empty example per class, as in Laplace smoothing, so fitting succeeds even without labelled rows.
    prior = create_local_dataframe(
        labelled_df.sparkSession,
        [("", 0.0), ("", 1.0)],
        "title string, is_positive double",
    )
    stages = [
        RegexTokenizer(
            inputCol="title", outputCol="words", pattern=r"[\p{L}\p{Nd}]+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(labelCol="is_positive", regParam=0.05, maxIter=20, tol=1e-3),
    ]
    return Pipeline(stages=stages).fit(examples.union(prior))


def train_headline_model(headlines: DataFrame, model_dir: str) -> None:
    """Fit a classifier on the train split from ``split_headlines`` and save it to a new directory."""
    fit_headline_classifier(filter_split(headlines, TRAIN)).save(model_dir)


def is_trained_headline_model(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the directory contains a saved pipeline, as written by ``train_headline_model``."""
    return files.exists(spark, f"{model_dir}/stages")


def load_headline_classifier(model_dir: str) -> PipelineModel:
    return PipelineModel.load(model_dir)


def label_headlines(headlines: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Add the ``probability`` that each title is positive, its ``predicted_label`` and its ``score``."""
    probability = vector_to_array("probability")[1].alias("probability")
    return with_label_and_score(
        classifier.transform(headlines).select(*headlines.columns, probability)
    )


def with_label_and_score(predictions: DataFrame) -> DataFrame:
    """Threshold the positive-class ``probability`` into a label and a score. Neither reflects model confidence."""
    label = sentiment_label(F.col("probability") > 0.5)
    return predictions.withColumns(
        {"predicted_label": label, "score": sentiment_score(label)}
    )
