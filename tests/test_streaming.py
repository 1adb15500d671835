"""Tests that streaming jobs match their batch counterparts regardless of arrival order or failure point."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    LEXICON,
    START,
    article,
    assert_same_rows,
    make_bar,
    history,
    hour,
    random_bars,
    collect_dicts,
    make_news_response,
    table,
    collect_tuples,
    write_tables,
)
from tickloom.operators import monitoring
from tickloom.operators.bars import aggregate_ohlcv_bars
from tickloom.operators.features import build_features
from tickloom.operators.sentiment import daily_sentiment, score_articles
from tickloom.sources import files
from tickloom.streaming.accuracy import stream_accuracy
from tickloom.streaming.bars import stream_ohlcv_bars
from tickloom.streaming.features import MarketContext, refresh_features, stream_predict
from tickloom.streaming.feeds import FILES_PER_BATCH_SETTING
from tickloom.streaming.requests import stream_requests
from tickloom.streaming.sentiment import stream_daily_sentiment


@pytest.fixture
def deliver(spark, tmp_path):
    return partial(write_tables, spark, tmp_path / "inbox")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that runs a job and injects a failure just before it commits to the given table."""

    def run_with_commit_failure(job, table_name):
        write_text = files.write_text

        def write_or_fail(spark, path, text):
            if f"/{table_name}/commits/" in path:
                raise OSError("stopped by the test")
            write_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(files, "write_text", write_or_fail)
            job()

    return run_with_commit_failure


@pytest.fixture
def context(spark):
    news = table(
        spark,
        "news_responses",
        [make_news_response(1, "A", [article("gains", "2024-03-09T12:00:00Z")])],
    )
    symbols = table(
        spark, "symbols", [("A", 0, None, "Asia/Tokyo"), ("B", 1, None, "UTC")]
    )
    return MarketContext(
        symbols, daily_sentiment(score_articles(news, table(spark, "lexicon", LEXICON)))
    )


def batch_features(spark, context, bars):
    return build_features(
        table(spark, "bars", bars), context.symbols, context.daily_sentiment
    )


def batch_accuracy(spark, predictions, bars):
    labelled_df = monitoring.label_direction_predictions(
        table(spark, "predictions", predictions), table(spark, "bars", bars)
    )
    return monitoring.run_accuracy(labelled_df)


def test_late_and_corrected_bars_update_only_dependent_rows(
    spark, workspace, deliver, context
):
    a = random_bars("A", 200)
    b = random_bars("B", 90, seed=1)
    batches = [
        a[:150] + a[151:180] + b[1:],
        [
            a[150],
            make_bar("A", 160, 0.0, fetched=5),
            make_bar("A", 20, 7.0, fetched=-1),
            b[70],
            *a[180:],
            *random_bars("X", 60),
        ],
        [b[0], make_bar("A", 160, 99.0, fetched=6)],
    ]
    for batch_id, batch in enumerate(batches):
        features_df = refresh_features(spark, context, deliver(bars=batch), workspace)
        if batch_id:
            assert_same_rows(
                features_df,
                batch_features(spark, context, sum(batches[: batch_id + 1], [])),
            )
    written_df = spark.read.parquet(workspace.path("live_features/features/data"))
    second_batch = written_df.filter(F.col("commit").startswith("0000000001"))
    assert collect_tuples(second_batch.groupBy("ticker").agg(F.min("ts"))) == [
        ("A", hour(150))
    ]


def test_late_and_duplicate_trades_are_counted_exactly_once(
    spark, workspace, deliver, configure, stop_before_commit
):
    configure(FILES_PER_BATCH_SETTING, 1)
    trades = [(n, "A", hour(n % 3 + 0.5), float(n), n, START) for n in range(12)]
    future_trade = (99, "A", hour(9999), 1.0, 1, START)
    job = partial(
        stream_ohlcv_bars,
        spark,
        deliver(trades=[*trades[4:8], future_trade]),
        workspace,
    )
    stop_before_commit(job, "bars")
    deliver(trades=trades[:6])
    deliver(trades=trades[5:] * 2)
    assert_same_rows(
        job().filter(F.col("ts") < hour(9)),
        aggregate_ohlcv_bars(table(spark, "trades", trades)),
    )


def test_response_is_counted_exactly_once_after_restart_and_redelivery(
    spark, workspace, deliver, stop_before_commit
):
    first = make_news_response(1, "A", [article("gains")] * 2)
    second = make_news_response(2, "A", [article("falls")], fetched=9999)
    lexicon = table(spark, "lexicon", LEXICON)
    job = partial(
        stream_daily_sentiment,
        spark,
        lexicon,
        deliver(news_responses=[first]),
        workspace,
    )
    job()
    deliver(news_responses=[first, second, second, (3, "A", START, "<html>")])
    stop_before_commit(job, "responses")
    assert [
        (row["article_count"], row["sentiment"]) for row in collect_dicts(job())
    ] == [(3, 1 / 3)]


def test_predictions_are_evaluated_when_bars_arrive_and_reevaluated_after_corrections(
    spark, workspace, deliver, stop_before_commit
):
    bars = random_bars("A", 60)
    predictions = [
        (run, "A", hour(n), n % 5 / 4, None, START)
        for run in ("r", "s")
        for n in range(0, 60, 1 + (run == "s"))
    ]
    invalidated_predictions = [("withdrawn", "A", hour(12), 0.9, None, START)]
    corrections = [
        make_bar("A", 12, 0.0, fetched=2),
        make_bar("A", 35, 500.0, fetched=2),
    ]
    job = partial(
        stream_accuracy,
        spark,
        deliver(bars=[], predictions=predictions[:50] + invalidated_predictions),
        workspace,
    )
    assert job().isEmpty()
    deliver(bars=bars[:20] + bars[21:40])
    assert job().filter("run_id = 'withdrawn'").count() == 1
    deliver(bars=bars[20:] + corrections, predictions=predictions[40:])
    stop_before_commit(job, "accuracies")
    assert_same_rows(
        job(),
        batch_accuracy(
            spark, predictions + invalidated_predictions, bars + corrections
        ),
    )


def test_correction_just_before_earlier_batch_boundary_updates_older_labels(
    spark, workspace, deliver
):
    bars = [make_bar("A", n, 100.0) for n in range(60)]
    deliver(predictions=[("r", "A", hour(n), 0.1, None, START) for n in range(60)])
    for batch in (bars[:40], bars[40:], [make_bar("A", 37, 200.0, fetched=1)]):
        accuracy_df = stream_accuracy(spark, deliver(bars=batch), workspace)
    assert collect_tuples(accuracy_df) == [("r", 54, 53, 53 / 54)]


def make_out_of_order_batches(seed):
    """Generate five batches of bars, with one late bar and two delayed corrections near each batch boundary."""
    rng = random.Random(seed)
    batches = [[] for _ in range(5)]
    # With one bar every two hours, bar 120 starts a new partition in the stored tables.
    bars = [
        make_bar("A", 2 * n, bar[5], bar[6])
        for n, bar in enumerate(random_bars("A", 150, seed))
    ]
    for batch_id, (start, end) in enumerate([(0, 116), (116, 130), (130, 150)]):
        late_index = end - rng.randint(2, 6)
        batches[batch_id] += bars[start:late_index] + bars[late_index + 1 : end]
        rng.choice(batches[batch_id + 1 :]).append(bars[late_index])
        for fetched, batch in enumerate(
            rng.choices(batches[batch_id + 2 :], k=2), start=1
        ):
            batch.append(
                make_bar(
                    "A",
                    2 * (end - rng.randint(1, 7)),
                    rng.uniform(50, 200),
                    fetched=fetched,
                )
            )
    assert all(batches)
    return batches
