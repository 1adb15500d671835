"""Run a job: ``python -m tickloom COMMAND --input TABLES --output WORKSPACE``."""

import argparse
import importlib
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.errors import MissingInputError
from tickloom.jobs import (
    daily,
    dataset,
    forecasting,
    ingest,
    reporting,
    scoring,
    training,
)
from tickloom.jobs.workspace import Workspace
from tickloom.models import estimators
from tickloom.models.headlines import train_headline_model, split_headlines
from tickloom.models.serving import SERVED_MODEL, Predictor, saved_predictor
from tickloom.operators.runs import CURRENT_EXPERIMENT
from tickloom.plans import news
from tickloom.session import build_session
from tickloom.sources.run_store import read_runs
from tickloom.sources.scratch import scratch_scope
from tickloom.sources.tables import read_table
from tickloom.streaming.accuracy import stream_accuracy
from tickloom.streaming.bars import stream_ohlcv_bars
from tickloom.streaming.features import MarketContext, refresh_features, stream_predict
from tickloom.streaming.requests import stream_requests
from tickloom.streaming.sentiment import stream_daily_sentiment

OPTIONS = {
    "--by-time": {
        "action": "store_true",
        "help": "test on each ticker's latest period, not on the last tickers",
    },
    "--recurrent": {
        "action": "store_true",
        "help": "train recurrent networks instead of linear and tree models",
    },
    "--epochs": {"type": int, "help": "the most epochs for a recurrent network"},
    "--shards": {
        "type": int,
        "help": "how many tasks train a recurrent network at once",
    },
    "--headline-model": {
        "help": "a pretrained or learned model's folder, to score the news in place of the lexicon"
    },
    "--experiment": {"default": CURRENT_EXPERIMENT},
    "--model": {
        "default": SERVED_MODEL,
        "help": "the row of the saved_models table to serve",
    },
    "--best": {
        "action": "store_true",
        "help": "serve the workspace's most accurate run instead",
    },
    "--from-input": {
        "action": "store_true",
        "help": "report on the input table of runs, not the workspace's",
    },
    "--retry-delay": {
        "type": float,
        "default": daily.RETRY_DELAY_SECONDS,
        "help": "seconds before a second try",
    },
    "--inbox": {
        "required": True,
        "help": "the folder in which NAME.parquet/ receives new files",
    },
    "--model-dir": {
        "help": "a folder with model.onnx, tokenizer.json and config.json; else the table text_model"
    },
    "name": {"help": "a function of tickloom.plans, such as indicators.rsi"},
}

Command = Callable[[SparkSession, Namespace, Workspace], None]


def _get_classifiers(args: Namespace) -> list[estimators.Candidate]:
    if args.recurrent:
        return estimators.recurrent_classifiers(args.epochs, args.shards)
    return estimators.standard_classifiers()


def _get_regressors(args: Namespace) -> list[estimators.Candidate]:
    if args.recurrent:
        return estimators.recurrent_regressors(args.epochs, args.shards)
    return estimators.standard_regressors()


def _load_predictor(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> Predictor:
    if args.best:
        return scoring.best_predictor(spark, workspace, args.experiment)
    return saved_predictor(spark, args.input, args.model)


def _import_bars(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Parse the provider's files and upsert both parsed and fetched bars into the current bars table."""
    table = ingest.current_bars(spark, workspace)
    ingest.upsert_fetched_bars(read_table(spark, args.input, "bars"), table)
    ingest.upsert_file_bars(
        ingest.normalize_bars(read_table(spark, args.input, "bar_files"), workspace),
        table,
    )


def _import_news(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Upsert articles from the news responses into the articles table."""
    responses = read_table(spark, args.input, "news_responses")
    ingest.upsert_news_articles(responses, ingest.get_articles_table(spark, workspace))


def _label_news(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Label every news headline with a pretrained language model."""
    workspace.publish(
        "headline_labels",
        news.pretrained_headline_sentiment(spark, args.input, args.model_dir),
    )


def _train_headlines(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> None:
    """Train a sentiment model on the hand-labeled headline archive and save it as headline_model."""
    train_headline_model(
        split_headlines(read_table(spark, args.input, "headlines")),
        workspace.path("headline_model"),
    )


def _build_dataset(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Build the feature dataset from bars and news."""
    dataset.build_dataset(spark, args.input, workspace, args.headline_model)


def _prepare_training(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> None:
    """Export the stored dataset's scaler and train/test sequences for external training."""
    workspace.publish(
        "samples",
        training.prepare_training(spark, args.input, workspace, args.by_time).samples,
    )


def _train(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Train, log and compare three direction classifiers on the stored dataset."""
    data = training.prepare_training(spark, args.input, workspace, args.by_time)
    training.compare_models(
        data, _get_classifiers(args), workspace, args.experiment
    ).show(truncate=False)


def _forecast(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Train three closing price forecasters on the stored dataset and compare actual and predicted prices."""
    forecasting.forecast_prices(spark, args.input, workspace, _get_regressors(args))


def _score(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Run batch inference on all scoring requests."""
    scoring.answer_requests(
        read_table(spark, args.input, "requests"),
        _load_predictor(spark, args, workspace),
        workspace,
    )


def _leaderboard(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Rank each model's latest finished run."""
    if args.from_input:
        runs = read_table(spark, args.input, "runs")
    else:
        runs = read_runs(spark, workspace.runs, args.experiment)
    reporting.report_leaderboard(runs, workspace, args.experiment).orderBy(
        "place"
    ).show(truncate=False)


def _daily(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Rebuild the dataset, retrain and report, skipping up-to-date stages."""
    stages = daily.daily_stages(
        spark, args.input, workspace, _get_classifiers(args), args.headline_model
    )
    daily.run_pipeline(spark, stages, workspace, args.retry_delay).show()


def _stream_features(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> None:
    """Update the live feature table from new bars."""
    refresh_features(
        spark,
        MarketContext.load(spark, args.input, args.headline_model),
        args.inbox,
        workspace,
    )


def _stream_predictions(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> None:
    """Score new bars and recompute predictions affected by late-arriving bars."""
    predictor = _load_predictor(spark, args, workspace)
    stream_predict(
        spark,
        predictor,
        MarketContext.load(spark, args.input, args.headline_model),
        args.inbox,
        workspace,
    )


def _stream_requests(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> None:
    """Run streaming inference on new scoring requests."""
    stream_requests(
        spark, _load_predictor(spark, args, workspace), args.inbox, workspace
    )


def _stream_bars(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Aggregate new trades into the live hourly bars."""
    stream_ohlcv_bars(spark, args.inbox, workspace)


def _stream_sentiment(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> None:
    """Update the live daily sentiment from new news responses."""
    stream_daily_sentiment(
        spark, read_table(spark, args.input, "lexicon"), args.inbox, workspace
    )


def _stream_accuracy(
    spark: SparkSession, args: Namespace, workspace: Workspace
) -> None:
    """Evaluate predictions as their ground-truth bars arrive."""
    stream_accuracy(spark, args.inbox, workspace)


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tickloom.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise MissingInputError(
            f"There is no query {name!r} in tickloom.plans."
        ) from None


def _run_query(spark: SparkSession, args: Namespace, workspace: Workspace) -> None:
    """Run a predefined query and write the result to the workspace under the query's name."""
    workspace.publish(f"queries/{args.name}", _find_query(args.name)(spark, args.input))


_TRAINING_OPTIONS = ("--recurrent", "--epochs", "--shards")
_SERVING_OPTIONS = ("--model", "--best", "--experiment")
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "import-bars": (_import_bars, ()),
    "import-news": (_import_news, ()),
    "label-news": (_label_news, ("--model-dir",)),
    "train-headlines": (_train_headlines, ()),
    "build-dataset": (_build_dataset, ("--headline-model",)),
    "prepare-training": (_prepare_training, ("--by-time",)),
    "train": (_train, ("--by-time", *_TRAINING_OPTIONS, "--experiment")),
    "forecast": (_forecast, _TRAINING_OPTIONS),
    "score": (_score, _SERVING_OPTIONS),
    "leaderboard": (_leaderboard, ("--experiment", "--from-input")),
    "daily": (_daily, (*_TRAINING_OPTIONS, "--headline-model", "--retry-delay")),
    "stream-features": (_stream_features, ("--inbox", "--headline-model")),
    "stream-predictions": (
        _stream_predictions,
        ("--inbox", "--headline-model", *_SERVING_OPTIONS),
    ),
    "stream-requests": (_stream_requests, ("--inbox", *_SERVING_OPTIONS)),
    "stream-bars": (_stream_bars, ("--inbox",)),
    "stream-sentiment": (_stream_sentiment, ("--inbox",)),
    "stream-accuracy": (_stream_accuracy, ("--inbox",)),
    "query": (_run_query, ("name",)),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market features, models and reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", default=".", help="the folder of input tables"
        )
        subparser.add_argument("--output", required=True, help="the workspace folder")
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv", "csv.gz"],
            default="parquet",
            help="of the feature dataset",
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a message and a non-zero status if a dataset, model or scaler is missing."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args, Workspace(args.output, args.format))
    except MissingInputError as exc:
        sys.exit(str(exc))
