"""Reports over training runs. String comparisons are exact, and missing or non-finite metrics are null."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formatting import format_metric
from tickloom.functions.numeric import finite_or_null, is_finite
from tickloom.operators.series import Series

FINISHED, FAILED = "FINISHED", "FAILED"
CURRENT_EXPERIMENT = "direction_v3"
PREVIOUS_EXPERIMENT = "direction_v2"

PARAMS = ("model_type", "lookback", "features", "batch_size")
METRICS = ("directional_accuracy", "f1_score", "loss", "val_loss")

# Training stops after this many consecutive epochs without an improvement in validation loss.
PATIENCE = 10


def param(name: str) -> Column:
    """Return a run parameter, or null if it is missing."""
    return F.try_element_at("params", F.lit(name))


def metric(name: str) -> Column:
    """Return a run metric, or null if it is missing or non-finite."""
    return finite_or_null(F.try_element_at("metrics", F.lit(name)))


def filter_by_experiment(runs: DataFrame, experiment: str) -> DataFrame:
    return runs.filter(F.col("experiment") == experiment)


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return finished runs, or all runs if there is no ``status`` column."""
    return (
        runs.filter(F.col("status") == FINISHED) if "status" in runs.columns else runs
    )


def pivot_runs(
    runs: DataFrame, params: Sequence[str] = PARAMS, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Pivot each requested parameter and metric into a column, even if no run has it."""
    return runs.select(
        "run_id",
        "experiment",
        "status",
        "start_time",
        *(param(name).alias(name) for name in params),
        *(metric(name).alias(name) for name in metrics),
    )


def unpivot_runs(runs: DataFrame) -> DataFrame:
    """Unpivot each run to one row per parameter and metric. A run with neither gets one row with ``kind`` "none"."""

    def build_entries(
        column: str, kind: str, to_values: Callable[[Column], tuple[Column, Column]]
    ) -> Column:
        entries = F.transform(
            F.map_entries(column),
            lambda entry: F.struct(
                F.lit(kind), entry["key"], *to_values(entry["value"])
            ),
        )
        typed = entries.cast(
            "array<struct<kind: string, name: string, param_value: string, metric_value: double>>"
        )
        return F.coalesce(typed, F.array())

    all_entries = F.concat(
        build_entries("params", "param", lambda value: (value, F.lit(None))),
        build_entries(
            "metrics", "metric", lambda value: (F.lit(None), finite_or_null(value))
        ),
    )
    exploded = runs.select("*", F.inline_outer(all_entries)).fillna(
        {"kind": "none", "name": ""}
    )
    return exploded.select(
        "run_id",
        "kind",
        "name",
        "experiment",
        "status",
        "start_time",
        "param_value",
        "metric_value",
    )


def normalize_runs(runs: DataFrame) -> DataFrame:
    """Flatten runs to the reporting schema, with the model type as ``model`` and a column for each of ``METRICS``."""
    return pivot_runs(runs, params=["model_type"]).withColumnRenamed(
        "model_type", "model"
    )


def high_accuracy_runs(runs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return runs whose accuracy is strictly above ``threshold``."""
    return runs.filter(F.col("directional_accuracy") > threshold)


def _desc_nulls_last(value: Column) -> list[Column]:
    return [value.isNull(), -value]


def _newest_first() -> list[Column]:
    return [*_desc_nulls_last(F.unix_micros("start_time")), F.col("run_id")]


def _first_per_group(
    runs: DataFrame, group_by: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return each group's first run and ``run_count``. Partial aggregation reduces large groups before the shuffle."""
    first_run = F.min_by(F.struct(*runs.columns), F.struct(*order_by))
    return (
        runs.groupBy(*group_by)
        .agg(first_run.alias("run"), F.count("*").alias("run_count"))
        .select("run.*", "run_count")
    )


def latest_run_per_model(runs: DataFrame) -> DataFrame:
    """Return the latest run for each experiment and model. Runs without a model type form one group."""
    return _first_per_group(runs, ["experiment", "model"], _newest_first())


def best_run(runs: DataFrame) -> DataFrame:
    """Return the most accurate run in each experiment, breaking ties by latest start time."""
    return _first_per_group(
        runs,
        ["experiment"],
        [*_desc_nulls_last(F.col("directional_accuracy")), *_newest_first()],
    )


def resolve_experiment(
    experiments: DataFrame, preferred: Sequence[str], fallback: str
) -> DataFrame:
    """Resolve each ``preferred`` name to that experiment if it exists (even with no runs), else to ``fallback``."""
    candidates = experiments.filter(F.col("experiment").isin(*preferred, fallback))
    choices = candidates.agg(F.collect_set("experiment").alias("known")).withColumn(
        "preferred", F.explode(F.lit(list(preferred)))
    )
    existing = F.array_intersect(
        F.array(F.col("preferred"), F.lit(fallback)), F.col("known")
    )
    return choices.select("preferred", F.get(existing, 0).alias("experiment")).dropna()


def with_rank(models: DataFrame, runs: DataFrame, *order_by: Column) -> DataFrame:
    """Add ``place``, each model's 1-based rank within its experiment.

    ``models`` has one row per model. ``runs`` is profiled to bound the number of models.
    """
    ranked = Series.measure(runs, "experiment", order_by, one_row_per="model").numbered(
        models
    )
    return ranked.withColumn("place", F.col("row_no").cast("int")).drop(
        "row_no", "series_rows"
    )


def rank_models(runs: DataFrame) -> DataFrame:
    """Rank each model's latest run by accuracy, as ``place``. Older runs are ignored even if more accurate."""
    return with_rank(
        latest_run_per_model(runs),
        runs,
        F.desc_nulls_last("directional_accuracy"),
        F.asc("run_id"),
    )


def format_metrics(ranked_runs: DataFrame) -> DataFrame:
    """Format ranked runs for reporting: accuracy as a percentage, other metrics to four decimal places."""
    return ranked_runs.select(
        "place",
        "run_id",
        "model",
        format_metric(F.col("directional_accuracy"), ".2%").alias("accuracy"),
        format_metric(F.col("f1_score"), ".4f").alias("f1_score"),
        format_metric(F.col("loss"), ".4f").alias("train_loss"),
        format_metric(F.col("val_loss"), ".4f").alias("validation_loss"),
        F.col("start_time").alias("last_run"),
    )


def model_leaderboard(runs: DataFrame, experiment: str) -> DataFrame:
    """Build a formatted leaderboard from raw runs, ranking each model's latest finished run in the experiment."""
    return format_metrics(
        rank_models(
            normalize_runs(finished_runs(filter_by_experiment(runs, experiment)))
        )
    )


def best_iteration(runs: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Replay early stopping over each run's ``val_losses`` to find its stop epoch and best epoch.

    Each run's losses are stored in one array, so this is a fold within the row and needs no shuffle.
    """

    def make_state(epoch: Column, best_epoch: Column, best_loss: Column) -> Column:
        return F.struct(
            epoch.alias("epoch"),
            best_epoch.alias("best_epoch"),
            best_loss.alias("best_loss"),
        )

    def has_stopped(state: Column) -> Column:
        return state["epoch"] - state["best_epoch"] >= patience

    def update_state(state: Column, loss: Column) -> Column:
        epoch = state["epoch"] + 1
        return (
            F.when(has_stopped(state), state)
            .when(
                is_finite(loss) & (loss < state["best_loss"]),
                make_state(epoch, epoch, loss),
            )
            .otherwise(make_state(epoch, state["best_epoch"], state["best_loss"]))
        )

    replay = F.aggregate(
        "val_losses", make_state(F.lit(0), F.lit(0), F.lit(float("inf"))), update_state
    )
    final_state = F.col("end")
    return (
        runs.filter(F.size("val_losses") > 0)
        .withColumn("end", replay)
        .select(
            "run_id",
            F.size("val_losses").alias("epoch_count"),
            final_state["epoch"].alias("stop_epoch"),
            has_stopped(final_state).alias("stopped_early"),
            F.nullifzero(final_state["best_epoch"]).alias("best_epoch"),
            finite_or_null(final_state["best_loss"]).alias("best_val_loss"),
        )
    )
