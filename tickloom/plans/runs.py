"""Reports on training runs and the predictions of deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.reporting import report_leaderboard
from tickloom.jobs.workspace import Workspace
from tickloom.operators import monitoring, runs
from tickloom.operators.runs import CURRENT_EXPERIMENT, PREVIOUS_EXPERIMENT
from tickloom.sources import run_store
from tickloom.sources.tables import read_table

# Experiments a deployment can request: the current one and its planned successors.
PREFERRED_EXPERIMENTS = (CURRENT_EXPERIMENT, "direction_v4", "direction_v5")


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all runs twice to simulate a retry after an interruption, and return the run store's entries."""
    path = Workspace.temporary(spark).runs
    for _ in range(2):
        run_store.log_runs(read_table(spark, data_dir, "runs"), path)
    return runs.unpivot_runs(run_store.read_runs(spark, path))


def read_runs(
    spark: SparkSession, data_dir: str, experiment: str = CURRENT_EXPERIMENT
) -> DataFrame:
    """Return the experiment's runs, pivoted to one column per parameter and metric."""
    return runs.pivot_runs(
        runs.filter_by_experiment(read_table(spark, data_dir, "runs"), experiment)
    ).drop("experiment")


def high_accuracy_runs(
    spark: SparkSession, data_dir: str, experiment: str = PREVIOUS_EXPERIMENT
) -> DataFrame:
    """Return the experiment's runs with accuracy above 70%, regardless of status."""
    normalized_runs = runs.normalize_runs(
        runs.filter_by_experiment(read_table(spark, data_dir, "runs"), experiment)
    )
    return runs.high_accuracy_runs(normalized_runs).select(
        "run_id", "model", "directional_accuracy", "start_time"
    )


def _read_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.normalize_runs(runs.finished_runs(read_table(spark, data_dir, "runs")))


def latest_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest finished run per experiment and model type."""
    latest_runs = runs.latest_run_per_model(
        _read_finished_runs(spark, data_dir)
    ).withColumnRenamed("run_count", "finished_runs")
    return latest_runs.select(
        "run_id",
        "experiment",
        "model",
        "start_time",
        "directional_accuracy",
        "f1_score",
        "finished_runs",
    )


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaderboards for all experiments, with unformatted numeric metrics."""
    ranked_runs = runs.rank_models(_read_finished_runs(spark, data_dir))
    return ranked_runs.select(
        "experiment", "place", "run_id", "model", *runs.METRICS, "start_time"
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, experiment: str = CURRENT_EXPERIMENT
) -> DataFrame:
    """Build the experiment's formatted leaderboard, ranking each model's latest finished run by accuracy."""
    return report_leaderboard(
        read_table(spark, data_dir, "runs"), Workspace.temporary(spark), experiment
    )


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the run to serve per preferred experiment. Missing experiments fall back to ``PREVIOUS_EXPERIMENT``."""
    experiments = read_table(spark, data_dir, "experiments")
    resolved_experiments = runs.resolve_experiment(
        experiments, PREFERRED_EXPERIMENTS, PREVIOUS_EXPERIMENT
    )
    is_candidate = F.col("experiment").isin(*PREFERRED_EXPERIMENTS, PREVIOUS_EXPERIMENT)
    candidate_runs = read_table(spark, data_dir, "runs").filter(is_candidate)
    best_runs = resolved_experiments.join(
        runs.best_run(runs.normalize_runs(candidate_runs)), "experiment"
    )
    return best_runs.select(
        "preferred",
        "experiment",
        "run_id",
        "model",
        "status",
        "start_time",
        "directional_accuracy",
    )


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping to find each run's stopping epoch and best epoch."""
    return runs.best_iteration(read_table(spark, data_dir, "runs"))


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.label_direction_predictions(
        read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "bars")
    )


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of correct direction predictions for each deployed run."""
    return monitoring.run_accuracy(_read_labelled_predictions(spark, data_dir))


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and the F1 score of the positive (up) class for each deployed run."""
    return monitoring.run_f1(_read_labelled_predictions(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted and class-balanced log loss for each deployed run."""
    return monitoring.run_log_loss(_read_labelled_predictions(spark, data_dir))


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error of each deployed regressor's close forecasts."""
    return monitoring.run_squared_error(
        read_table(spark, data_dir, "predictions"), read_table(spark, data_dir, "bars")
    )


def realized_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's model types by the realized accuracy of their deployed runs."""
    return monitoring.realized_leaderboard(
        directional_accuracy(spark, data_dir), read_table(spark, data_dir, "runs")
    )
