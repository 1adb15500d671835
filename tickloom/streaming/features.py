"""Streaming jobs that incrementally update features and predictions as bars arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.dataset import news_sentiment
from tickloom.jobs.workspace import Workspace
from tickloom.models.serving import Predictor, score_histories
from tickloom.operators.bars import profile_bars, build_price_series
from tickloom.operators.features import (
    build_enriched_bars,
    drop_incomplete,
    is_complete,
)
from tickloom.operators.indicators import add_indicators, standard_indicators
from tickloom.operators.requests import (
    MIN_HISTORY,
    NUMBER_FIELDS,
    WHOLE_FIELDS,
    rolling_histories,
)
from tickloom.operators.series import Series
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.schemas import BAR_KEY, DATASET_SCHEMA
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.streaming.feeds import process_available_batches, read_feed
from tickloom.streaming.revisions import (
    context_marker,
    read_current_rows,
    filter_newer_fetches,
    upsert_and_recompute,
    open_series_table,
)

# Incomplete rows are also stored, because adjacent rows' windows include them and a late bar may complete them.
_FEATURE_SCHEMA = f"{DATASET_SCHEMA}, fetched_at timestamp, ema_9 double, ema_12 double, ema_26 double, context_from timestamp"
_PREDICTION_SCHEMA = ", ".join(
    [
        "ticker string, ts timestamp, probability double, prediction int, complete boolean, context_from timestamp",
        *(f"{name} double" for name in NUMBER_FIELDS),
        *(f"{name} int" for name in WHOLE_FIELDS),
    ]
)


@dataclass(frozen=True)
class MarketContext:
    """Reference data used to enrich incoming bars. Late-arriving news does not update bars already stored."""

    symbols: DataFrame
    daily_sentiment: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> "MarketContext":
        """Load reference data from the input tables, materializing sentiment to avoid rescoring it for each batch."""
        return cls(
            read_table(spark, data_dir, "symbols"),
            materialize(news_sentiment(spark, data_dir, model_dir)),
        )


def _feature_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    return open_series_table(spark, f"{job_dir}/features", _FEATURE_SCHEMA)


def _with_indicators(bars: DataFrame, series: Series) -> DataFrame:
    indicators = standard_indicators(resume=True)
    return add_indicators(
        bars,
        [
            *indicators,
            context_marker(max(indicator.before for indicator in indicators)),
        ],
        series,
    )


def _upsert_features(
    table: KeyedTable, raw_bars: DataFrame, context: MarketContext
) -> DataFrame:
    bars = build_enriched_bars(
        raw_bars, context.symbols, context.daily_sentiment, profile_bars(raw_bars)
    )
    # The EMAs and OBV depend on the full history, so they resume from the first context row's stored values.
    return upsert_and_recompute(
        table,
        filter_newer_fetches(bars, table),
        _with_indicators,
        resumed=["ema_9", "ema_12", "ema_26", "obv"],
    )


def refresh_features(
    spark: SparkSession, context: MarketContext, inbox: str, workspace: Workspace
) -> DataFrame:
    """Ingest new bars from the inbox and return the feature table. The result matches a full rebuild."""
    job_dir = workspace.path("live_features")
    feature_table = _feature_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_features(feature_table.for_batch(batch_id), batch_df, context)

    process_available_batches(read_feed(spark, inbox, "bars"), job_dir, process_batch)
    return drop_incomplete(read_current_rows(feature_table))


def stream_predict(
    spark: SparkSession,
    predictor: Predictor,
    context: MarketContext,
    inbox: str,
    workspace: Workspace,
) -> DataFrame:
    """Ingest new bars from the inbox and return predictions for all feature rows with enough history."""
    job_dir = workspace.path("live_predictions")
    feature_table = _feature_table(spark, job_dir)
    prediction_table = open_series_table(
        spark, f"{job_dir}/predictions", _PREDICTION_SCHEMA
    )

    def predict(features_df: DataFrame, series: Series) -> DataFrame:
        complete_df = add_indicators(
            features_df.filter("complete"), [context_marker(MIN_HISTORY - 1)], series
        )
        scored_df = score_histories(
            rolling_histories(complete_df, predictor.scaler, series), predictor.model
        )
        # Store incomplete rows with a null prediction so that the upsert clears any previous prediction.
        return scored_df.unionByName(
            features_df.filter(~F.col("complete")), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = _upsert_features(
            feature_table.for_batch(batch_id), batch_df, context
        )
        updates_df = upserted_df.select(
            *BAR_KEY, *NUMBER_FIELDS, *WHOLE_FIELDS, is_complete().alias("complete")
        )
        upsert_and_recompute(prediction_table.for_batch(batch_id), updates_df, predict)

    process_available_batches(read_feed(spark, inbox, "bars"), job_dir, process_batch)
    return (
        read_current_rows(prediction_table)
        .filter(F.isnotnull("probability"))
        .select(*BAR_KEY, "probability", "prediction")
    )
