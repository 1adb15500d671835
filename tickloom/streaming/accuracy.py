"""Incrementally update each deployed run's accuracy as predictions and bars arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.workspace import Workspace
from tickloom.operators.bars import build_price_series, union_series
from tickloom.operators.indicators import LABEL_HORIZON, add_indicators, forward_label
from tickloom.operators.monitoring import get_direction_predictions, with_accuracy
from tickloom.operators.series import Series
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.schemas import BAR_KEY
from tickloom.streaming.feeds import process_available_batches, read_feed
from tickloom.streaming.revisions import (
    context_marker,
    filter_newer_fetches,
    upsert_and_recompute,
    open_series_table,
)

_OUTCOME_SCHEMA = "ticker string, ts timestamp, close double, fetched_at timestamp, label int, context_from timestamp"
_PREDICTION_SCHEMA = "run_id string, ticker string, ts timestamp, prediction int"
_ACCURACY_SCHEMA = "run_id string, judged_count bigint, correct_count bigint, directional_accuracy double"


def _with_outcomes(bars: DataFrame, series: Series) -> DataFrame:
    labelled_df = add_indicators(
        bars, [forward_label(), context_marker(LABEL_HORIZON)], series
    )
    return labelled_df.withColumn(
        "label", F.when(F.isnotnull("future_return"), F.col("label"))
    )


def _compute_count_deltas(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each prediction's deltas to its run's counts. An outcome ``sign`` of 1 adds and -1 retracts."""
    labelled_df = predictions.join(outcomes.filter(F.isnotnull("label")), list(BAR_KEY))
    correct_delta = F.when(
        F.col("prediction") == F.col("label"), F.col("sign")
    ).otherwise(0)
    return labelled_df.select(
        "run_id",
        F.col("sign").alias("judged_count"),
        correct_delta.alias("correct_count"),
    )


def _with_sign(outcomes: DataFrame, sign: int) -> DataFrame:
    return outcomes.select(*BAR_KEY, "label", F.lit(sign).alias("sign"))


def _aggregate_run_accuracy(verdicts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("judged_count", "correct_count"))
    return with_accuracy(verdicts.groupBy("run_id").agg(*totals))


def _process_batch(
    batch: DataFrame,
    outcome_table: KeyedTable,
    prediction_table: KeyedTable,
    accuracy_table: KeyedTable,
) -> None:
    """Apply a micro-batch's count deltas without re-evaluating each run's full prediction history.

    New predictions are first evaluated against the existing outcomes. Then, for every prediction on a revised bar,
    the old result is retracted and the new one added. Table reads return the state from before the batch.
    """
    fetched_bars, predictions = (
        batch.filter(F.col("feed") == feed) for feed in ("bars", "predictions")
    )
    changed_bars = filter_newer_fetches(
        build_price_series(fetched_bars, ["close"]), outcome_table
    )
    revised_outcomes = upsert_and_recompute(
        outcome_table, changed_bars, _with_outcomes, looks_ahead=True
    )
    new_predictions = prediction_table.upsert(
        prediction_table.unseen(get_direction_predictions(predictions))
    )

    existing_outcomes = outcome_table.read(
        outcome_table.sharing_keys_with(new_predictions)
    )
    revised_key_filter = outcome_table.sharing_keys_with(revised_outcomes)
    superseded_outcomes = outcome_table.read(revised_key_filter)
    affected_predictions = prediction_table.read(revised_key_filter).unionByName(
        new_predictions
    )
    initial_deltas = _compute_count_deltas(
        new_predictions, _with_sign(existing_outcomes, 1)
    )
    corrections = _compute_count_deltas(
        affected_predictions,
        _with_sign(superseded_outcomes, -1).union(_with_sign(revised_outcomes, 1)),
    )
    accuracy_table.merge(initial_deltas.union(corrections), _aggregate_run_accuracy)


def stream_accuracy(spark: SparkSession, inbox: str, workspace: Workspace) -> DataFrame:
    """Ingest new predictions and bars from ``inbox`` and return the accuracy of each run with an evaluated prediction.

    A prediction is evaluated once its bar and the next six are available, regardless of which feed arrives first.
    """
    folder = workspace.path("live_accuracy")
    outcome_table = open_series_table(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)
    prediction_table = open_series_table(
        spark, f"{folder}/calls", _PREDICTION_SCHEMA, "run_id"
    )
    accuracy_table = KeyedTable(
        spark, f"{folder}/accuracies", _ACCURACY_SCHEMA, ("run_id",)
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        _process_batch(
            batch,
            *(
                table.for_batch(batch_id)
                for table in (outcome_table, prediction_table, accuracy_table)
            ),
        )

    # Read both feeds in one query so that the tables have a single writer and a single sequence of batch IDs.
    combined_stream = union_series(
        bars=read_feed(spark, inbox, "bars").select(*BAR_KEY, "close", "fetched_at"),
        predictions=read_feed(spark, inbox, "predictions").select(
            "run_id", *BAR_KEY, "probability"
        ),
    )
    process_available_batches(combined_stream, folder, ingest_batch)
    return accuracy_table.read().filter(F.col("judged_count") > 0)
