"""Daily pipeline that rebuilds the dataset, retrains and reports. Can be run from any scheduler."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.dataset import build_dataset
from tickloom.jobs.reporting import LEADERBOARD, report_leaderboard
from tickloom.jobs.training import prepare_training, train_candidates
from tickloom.jobs.workspace import Workspace
from tickloom.models.estimators import Candidate
from tickloom.operators.runs import CURRENT_EXPERIMENT, FAILED
from tickloom.sources import files
from tickloom.sources.dataset import read_dataset
from tickloom.sources.run_store import read_runs
from tickloom.sources.scratch import scratch_scope
from tickloom.sources.tables import create_local_dataframe, table_path

log = logging.getLogger(__name__)

RAN, SKIPPED = "ran", "skipped"
RETRY_DELAY_SECONDS = 300
_DATASET_INPUTS = ("bars", "symbols", "news_responses")


@dataclass(frozen=True)
class Stage:
    """A pipeline stage.

    A stage that declares ``inputs`` is skipped if its ``inputs``, ``outputs`` and ``settings`` are unchanged
    since its last successful run. A stage without ``inputs`` always runs.
    """

    name: str
    run: Callable[[], object]
    stored_rows: Callable[[], DataFrame]
    inputs: Sequence[str] = ()
    outputs: Sequence[str] = ()
    settings: str = ""


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every file under ``paths`` without opening any."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    if not existing_paths:
        return "absent"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, {digest}"


def _run_with_retry(spark: SparkSession, stage: Stage, delay_seconds: float) -> None:
    with scratch_scope(spark):
        try:
            stage.run()
        except Exception:
            log.exception(
                "The stage %r failed; trying once more in %s seconds",
                stage.name,
                delay_seconds,
            )
            time.sleep(delay_seconds)
            stage.run()


def run_stage(
    spark: SparkSession, stage: Stage, workspace: Workspace, retry_delay_seconds: float
) -> str:
    """Run a stage unless it is up to date. The success marker is written last, so an interrupted stage reruns."""
    if not stage.inputs:
        _run_with_retry(spark, stage, retry_delay_seconds)
        return RAN
    marker_path = workspace.path(f"receipts/{stage.name}.txt")
    input_digest = fingerprint(spark, stage.inputs)

    def build_marker() -> str:
        return f"settings: {stage.settings}\ninputs: {input_digest}\noutputs: {fingerprint(spark, stage.outputs)}\n"

    if (
        files.exists(spark, marker_path)
        and files.read_text(spark, marker_path) == build_marker()
    ):
        return SKIPPED
    _run_with_retry(spark, stage, retry_delay_seconds)
    files.write_text(spark, marker_path, build_marker())
    return RAN


def daily_stages(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    candidates: Sequence[Candidate],
    model_dir: str | None = None,
) -> list[Stage]:
    """Return the three pipeline stages: build the dataset, train the candidates, and report on their runs."""

    def read_logged_runs() -> DataFrame:
        return read_runs(spark, workspace.runs, CURRENT_EXPERIMENT)

    def train() -> None:
        data = prepare_training(spark, data_dir, workspace)
        runs = train_candidates(data, candidates, workspace)
        if data.train_samples and all(run.status == FAILED for run in runs):
            raise RuntimeError("Every candidate failed.")

    table_paths = [table_path(data_dir, name) for name in _DATASET_INPUTS]
    return [
        Stage(
            "prepare",
            run=lambda: build_dataset(spark, data_dir, workspace, model_dir),
            stored_rows=lambda: read_dataset(spark, workspace.dataset),
            inputs=[*table_paths, model_dir or table_path(data_dir, "lexicon")],
            outputs=[workspace.dataset],
        ),
        Stage(
            "train",
            run=train,
            stored_rows=read_logged_runs,
            inputs=[workspace.dataset],
            outputs=[workspace.scaler, workspace.models, workspace.runs],
            settings=str(
                [
                    (candidate.model_type, dict(candidate.params))
                    for candidate in candidates
                ]
            ),
        ),
        Stage(
            "report",
            run=lambda: report_leaderboard(read_logged_runs(), workspace),
            stored_rows=lambda: spark.read.parquet(workspace.path(LEADERBOARD)),
        ),
    ]


def run_pipeline(
    spark: SparkSession,
    stages: Sequence[Stage],
    workspace: Workspace,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Run or skip each stage in order and return the outcomes. A stage that fails twice aborts the pipeline."""
    outcomes = [
        (
            stage.name,
            run_stage(spark, stage, workspace, retry_delay_seconds),
            stage.stored_rows().count(),
        )
        for stage in stages
    ]
    return create_local_dataframe(
        spark, outcomes, "stage string, outcome string, row_count bigint"
    )
