"""Evaluation of predictions from deployed runs against realized prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import metrics
from tickloom.functions.numeric import is_finite
from tickloom.operators.bars import deduplicate_bars, profile_bars, build_price_series
from tickloom.operators.indicators import add_indicators, forward_label
from tickloom.operators.runs import normalize_runs, with_rank
from tickloom.sources.schemas import BAR_KEY
from tickloom.sources.scratch import materialize


def get_direction_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate logged probabilities in [0, 1] and add the predicted direction as ``prediction``."""
    probability = F.col("probability")
    valid_predictions = (
        predictions.filter(probability.between(0, 1))
        .select("run_id", *BAR_KEY, "probability")
        .distinct()
    )
    return valid_predictions.withColumn(
        "prediction", metrics.threshold_prediction(probability)
    )


def label_direction_predictions(
    predictions: DataFrame, raw_bars: DataFrame
) -> DataFrame:
    """Join direction predictions to their ground-truth ``label``, dropping those with no known outcome yet."""
    series = profile_bars(raw_bars)
    labelled_bars = add_indicators(
        build_price_series(raw_bars, ["close"], series), [forward_label()], series
    )
    outcomes = labelled_bars.filter(F.isnotnull("future_return")).select(
        *BAR_KEY, "label"
    )
    return get_direction_predictions(predictions).join(outcomes, list(BAR_KEY))


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``directional_accuracy``, the fraction of evaluated predictions that were correct."""
    return counts.withColumn(
        "directional_accuracy", F.try_divide("correct_count", "judged_count")
    )


def run_accuracy(labelled_predictions: DataFrame) -> DataFrame:
    """Compute the evaluated count, correct count and accuracy per run."""
    correct_count = F.count_if(F.col("prediction") == F.col("label")).alias(
        "correct_count"
    )
    return with_accuracy(
        labelled_predictions.groupBy("run_id").agg(
            F.count("*").alias("judged_count"), correct_count
        )
    )


def run_f1(labelled_predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix counts and the F1 score of the positive (up) class per run."""
    label = F.col("label")
    prediction = F.col("prediction")
    counts = (
        count.alias(name)
        for name, count in metrics.confusion_counts(label, prediction).items()
    )
    return labelled_predictions.groupBy("run_id").agg(
        *counts, metrics.f1_score(label, prediction).alias("f1_score")
    )


def run_log_loss(labelled_predictions: DataFrame) -> DataFrame:
    """Compute the unweighted and class-balanced log loss per run."""
    label = F.col("label")
    probability = F.col("probability")
    return labelled_predictions.groupBy("run_id").agg(
        F.count("*").alias("judged_count"),
        metrics.log_loss(label, probability).alias("log_loss"),
        metrics.balanced_log_loss(label, probability).alias("balanced_log_loss"),
    )


def run_squared_error(predictions: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Compute the MSE of close forecasts per run, both unscaled and divided by the squared range of all closes."""
    close = F.col("close")
    forecast = F.col("forecast_close")
    # Materialize the actuals: they are read twice, and Spark can split a skewed join only between two plain shuffles.
    actuals = materialize(
        deduplicate_bars(raw_bars, ["close"])
        .filter(is_finite(close))
        .drop("fetched_at")
    )
    forecasts = (
        predictions.filter(is_finite(forecast))
        .select("run_id", *BAR_KEY, "forecast_close")
        .distinct()
    )
    errors = (
        forecasts.join(actuals, list(BAR_KEY))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("judged_count"),
            metrics.mean_squared_error(close, forecast).alias("mse"),
        )
    )
    close_range = F.coalesce(F.nullifzero(F.max(close) - F.min(close)), F.lit(1.0))
    return errors.withColumn(
        "scaled_mse",
        F.try_divide("mse", actuals.select(close_range * close_range).scalar()),
    )


def realized_leaderboard(accuracies: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank each experiment's models by pooled ``run_accuracy``, alongside the mean accuracy logged in training."""
    normalized_runs = normalize_runs(runs).withColumnRenamed(
        "directional_accuracy", "logged"
    )
    models = (
        accuracies.join(normalized_runs, "run_id")
        .groupBy("experiment", "model")
        .agg(
            F.count("*").alias("run_count"),
            F.sum("judged_count").alias("judged_count"),
            (F.sum("correct_count") / F.sum("judged_count")).alias("realized_accuracy"),
            F.avg("logged").alias("logged_accuracy"),
        )
    )
    ranked = with_rank(
        models, normalized_runs, F.desc("realized_accuracy"), F.asc_nulls_last("model")
    )
    return ranked.select("experiment", "place", *models.columns[1:])
