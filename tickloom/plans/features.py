"""Queries that build the feature dataset and derive training rows, scalers and sequences from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import training
from tickloom.jobs.dataset import build_dataset, build_feature_rows, store_dataset
from tickloom.jobs.forecasting import ForecastSet
from tickloom.jobs.workspace import Workspace
from tickloom.models.pretrained import unpack_model
from tickloom.operators import features, scaling, sequences
from tickloom.operators.sequences import (
    CLASSIFIER_FEATURES,
    CLASSIFIER_LOOKBACK,
    FORECAST_FEATURES,
)
from tickloom.operators.series import Series
from tickloom.operators.splits import TEST, TRAIN, filter_split
from tickloom.sources.dataset import read_dataset
from tickloom.sources.schemas import BAR_KEY, DATASET_COLUMNS
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_local_dataframe, read_table


def workspace_with_dataset(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace containing the feature dataset, for jobs that read it from storage."""
    workspace = Workspace.temporary(spark)
    store_dataset(spark, data_dir, workspace)
    return workspace


def load_labelled_series(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Series]:
    """Build training rows directly from the input tables and return them with their series metadata."""
    dataset, series = build_feature_rows(spark, data_dir)
    return (
        sequences.build_training_rows(
            dataset, read_table(spark, data_dir, "symbols"), series
        ),
        series,
    )


def load_forecast_set(spark: SparkSession, data_dir: str) -> ForecastSet:
    """Build the forecasting rows and scaler directly from the input tables."""
    dataset, series = build_feature_rows(spark, data_dir)
    return ForecastSet.of(dataset, read_table(spark, data_dir, "symbols"), series)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar fields, sentiment and 24 indicators per bar, write them as CSV and read them back."""
    return build_dataset(spark, data_dir, Workspace.temporary(spark, "csv.gz"))


def build_dataset_with_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Like ``build_features``, but score sentiment with the model in ``model_dir`` or the ``text_model`` table."""
    model_dir = model_dir or unpack_model(read_table(spark, data_dir, "text_model"))
    return build_dataset(
        spark, data_dir, Workspace.temporary(spark, "csv.gz"), model_dir
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of rising and non-rising bars in the stored dataset."""
    return features.class_balance(
        read_dataset(spark, workspace_with_dataset(spark, data_dir).dataset)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and shape of the dataset and the train and test sequences, one row each even if empty."""
    dataset = read_dataset(spark, workspace_with_dataset(spark, data_dir).dataset)
    series = Series.measure(dataset)
    labelled_df = sequences.build_training_rows(
        dataset, read_table(spark, data_dir, "symbols"), series
    )
    samples = sequences.sample_labels(labelled_df, series).select(
        F.col("split").alias("dataset"), *BAR_KEY
    )
    sizes = features.summarize_dataset(
        samples.union(dataset.select(F.lit("features"), *BAR_KEY)), by=["dataset"]
    )
    sample_shape = CLASSIFIER_LOOKBACK, len(CLASSIFIER_FEATURES)
    shapes = create_local_dataframe(
        spark,
        [
            ("features", 1, len(DATASET_COLUMNS)),
            (TRAIN, *sample_shape),
            (TEST, *sample_shape),
        ],
        "dataset string, time_steps int, column_count int",
    )
    return (
        shapes.join(sizes, "dataset", "left")
        .select(*sizes.columns, "time_steps", "column_count")
        .fillna(0)
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and ten classifier features, with a global 80/20 train/test split in symbol list order."""
    labelled_df, _ = load_labelled_series(spark, data_dir)
    return labelled_df


def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a scaler with each classifier feature's exact median and IQR on the train split."""
    path = Workspace.temporary(spark).scaler
    scaler = scaling.fit_robust_scaler(
        filter_split(training_rows(spark, data_dir), TRAIN), CLASSIFIER_FEATURES
    )
    scaling.save_scaler(spark, scaler, path)
    return scaling.load_scaler(spark, path).to_frame(spark)


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of the classifier features in a single pass and derive a robust scaler from them."""
    train_df = filter_split(training_rows(spark, data_dir), TRAIN)
    quartiles = scaling.approx_quartiles(train_df, CLASSIFIER_FEATURES)
    row_count = train_df.count()
    scaler = scaling.Scaler.from_spreads(quartiles)
    scaling.save_scaler(spark, scaler, Workspace.temporary(spark).scaler)
    return create_local_dataframe(
        spark,
        [
            (feature, position, row_count, *quartiles[feature], scale)
            for feature, position, _, scale in scaler.rows()
        ],
        "feature string, position int, row_count bigint, lower_quartile double, center double, "
        "upper_quartile double, scale double",
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale both splits using the medians and interquartile ranges of the train split."""
    df = training_rows(spark, data_dir)
    return scaling.fit_robust_scaler(
        filter_split(df, TRAIN), CLASSIFIER_FEATURES
    ).transform(df, CLASSIFIER_FEATURES)


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled, labelled 24-step train and test sequences from the stored dataset."""
    return training.prepare_training(
        spark, data_dir, workspace_with_dataset(spark, data_dir)
    ).samples


def prepare_training_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences with a chronological split, holding out each ticker's latest period for testing."""
    dataset, series = build_feature_rows(spark, data_dir)
    labelled_df = sequences.build_training_rows_by_time(dataset, series)
    return training.build_training_set(
        labelled_df, series, Workspace.temporary(spark)
    ).samples


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the train sequences."""
    labelled_df, series = load_labelled_series(spark, data_dir)
    return sequences.class_weights(
        sequences.sample_labels(filter_split(labelled_df, TRAIN), series)
    )


def fit_minmax_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and range of the five forecasting features over the whole dataset."""
    dataset, _ = build_feature_rows(spark, data_dir)
    return scaling.fit_minmax_scaler(dataset, FORECAST_FEATURES).to_frame(spark)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the five forecasting features to [0, 1] over the whole dataset."""
    dataset, _ = build_feature_rows(spark, data_dir)
    features_df = materialize(dataset.select(*BAR_KEY, *FORECAST_FEATURES))
    return scaling.fit_minmax_scaler(features_df, FORECAST_FEATURES).transform(
        features_df, FORECAST_FEATURES
    )


def forecast_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build min-max scaled 60-step sequences with the next close as target, split 80/20 in symbol list order."""
    return load_forecast_set(spark, data_dir).samples().drop("close")
