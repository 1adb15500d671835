"""Queries that validate requests and run inference with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import metrics
from tickloom.jobs import scoring
from tickloom.jobs.dataset import build_feature_rows
from tickloom.jobs.forecasting import COMPARED_SAMPLES
from tickloom.jobs.workspace import Workspace
from tickloom.models import serving
from tickloom.models.networks import load_networks
from tickloom.operators import requests
from tickloom.operators.scaling import UNSCALED
from tickloom.operators.sequences import (
    build_forecast_rows,
    build_labelled_sequences,
    latest_test_sequences,
)
from tickloom.plans.features import load_labelled_series
from tickloom.sources.schemas import BAR_KEY
from tickloom.sources.tables import read_table

LINEAR_MODEL = "Linear"
SAVED_FORECASTERS = ("Fast", "Slow", "Trend")


def _read_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.parse_requests(read_table(spark, data_dir, "requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of valid requests and quarantine invalid requests."""
    return scoring.validate_requests(
        read_table(spark, data_dir, "requests"), Workspace.temporary(spark)
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid request with the location and type of its first validation error."""
    return requests.rejected_requests(_read_request_records(spark, data_dir))


def history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request is valid and has enough history to be scored."""
    return requests.history_check(_read_request_records(spark, data_dir))


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each scorable request to a scaled input sequence for the served model."""
    histories = requests.request_histories(
        _read_request_records(spark, data_dir),
        serving.saved_predictor(spark, data_dir).scaler,
    )
    return histories.filter(F.col("status") == requests.SUCCESS).select(
        "request_id", "x"
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with the served model and return the stored response for each."""
    predictor = serving.saved_predictor(spark, data_dir)
    return scoring.answer_requests(
        read_table(spark, data_dir, "requests"), predictor, Workspace.temporary(spark)
    )


def predict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listed ticker's probability of a price increase from its latest feature rows."""
    predictor = serving.saved_predictor(spark, data_dir)
    dataset, _ = build_feature_rows(spark, data_dir)
    predictions = serving.score_histories(
        requests.latest_histories(dataset, predictor.scaler), predictor.model
    )
    results = (
        read_table(spark, data_dir, "symbols")
        .join(predictions, "ticker", "left")
        .fillna(requests.TOO_SHORT, "status")
    )
    return results.select("ticker", "last_ts", "status", "probability", "prediction")


def score_sequences(
    spark: SparkSession, data_dir: str, model: str = LINEAR_MODEL
) -> DataFrame:
    """Score all train and test sequences with a saved classifier (the linear model by default)."""
    predictor = serving.saved_predictor(spark, data_dir, model)
    labelled_df, series = load_labelled_series(spark, data_dir)
    return serving.score_sequences(
        build_labelled_sequences(labelled_df, predictor.scaler, series), predictor.model
    )


def score_sequences_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all train and test sequences with the saved bidirectional recurrent network."""
    return score_sequences(spark, data_dir, serving.SERVED_MODEL)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 and log loss per split for both saved classifiers in one pass over the sequences."""
    networks = load_networks(
        read_table(spark, data_dir, "saved_models"),
        [LINEAR_MODEL, serving.SERVED_MODEL],
    )
    labelled_df, series = load_labelled_series(spark, data_dir)
    output_columns = {
        name: network.output(scaler) for name, (network, scaler) in networks.items()
    }
    scored_df = build_labelled_sequences(labelled_df, UNSCALED, series).withColumns(
        output_columns
    )
    label = F.col("label")
    probability = F.col("probability")
    prediction = metrics.threshold_prediction(probability)
    return (
        scored_df.unpivot(["split", "label"], list(networks), "model", "probability")
        .groupBy("model", "split")
        .agg(
            F.count("*").alias("sample_count"),
            metrics.directional_accuracy(label, prediction).alias(
                "directional_accuracy"
            ),
            metrics.f1_score(label, prediction).alias("f1_score"),
            metrics.log_loss(label, probability).alias("log_loss"),
        )
    )


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted prices for the three saved forecasters on each ticker's latest test rows."""
    networks = load_networks(
        read_table(spark, data_dir, "saved_models"), SAVED_FORECASTERS
    )
    dataset, series = build_feature_rows(spark, data_dir)
    forecast_rows = build_forecast_rows(
        dataset, read_table(spark, data_dir, "symbols"), series
    )
    predicted_prices = (
        scaler.inverse_scale("close", network.output(scaler)).alias(
            f"{name.lower()}_close"
        )
        for name, (network, scaler) in networks.items()
    )
    test_sequences = latest_test_sequences(forecast_rows, UNSCALED, COMPARED_SAMPLES)
    return test_sequences.select(
        *BAR_KEY, F.col("close").alias("actual_close"), *predicted_prices
    )
