from pathlib import Path

import pytest

from tests.helpers import START, column, write_tables
from tickloom import cli


@pytest.fixture
def command(spark, small_data_dir, workspace):
    return lambda *args: cli.main(
        [*args, "--input", small_data_dir, "--output", workspace.root]
    )


def test_build_dataset_logs_zero_rows_for_empty_input(
    empty_data_dir, workspace, caplog
):
    cli.main(["build-dataset", "--input", empty_data_dir, "--output", workspace.root])
    assert "0 rows of 0 tickers" in caplog.text


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["train"], "Build the dataset first"),
        (["forecast"], "Build the dataset first"),
        (["score", "--best"], "Train a model first"),
        (["score", "--model", "Other"], "no saved model 'Other'"),
        (["query", "indicators.other"], "no query"),
    ],
)
def test_job_exits_with_clear_message_on_missing_input(command, words, message):
    with pytest.raises(SystemExit, match=message):
        command(*words)


def test_leaderboard_logs_best_model_or_no_finished_runs(command, caplog):
    command("leaderboard", "--from-input")
    command("leaderboard", "--experiment", "unknown")
    assert "The best model is" in caplog.text
    assert "'unknown' has no finished runs" in caplog.text


@pytest.mark.parametrize(
    ("words", "result"),
    [
        (["score"], "responses"),
        (["import-bars"], "current_bars/data"),
        (["import-news"], "articles/data"),
        (["query", "indicators.rsi"], "queries/indicators.rsi"),
    ],
)
def test_job_writes_output_to_workspace(spark, command, workspace, words, result):
    command(*words)
    assert not spark.read.parquet(workspace.path(result)).isEmpty()


def test_stream_command_ingests_only_new_data(spark, command, workspace, tmp_path):
    inbox = write_tables(
        spark, tmp_path / "inbox", trades=[(1, "A", START, 2.0, 5, START)]
    )
    for _ in range(2):
        command("stream-bars", "--inbox", inbox)
    assert column(
        spark.read.parquet(workspace.path("live_bars/bars/data")), "volume"
    ) == [5]
