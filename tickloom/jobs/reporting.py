"""The leaderboard report."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.jobs.workspace import Workspace
from tickloom.operators.runs import CURRENT_EXPERIMENT, model_leaderboard

log = logging.getLogger(__name__)

LEADERBOARD = "leaderboard"


def report_leaderboard(
    runs: DataFrame, workspace: Workspace, experiment: str = CURRENT_EXPERIMENT
) -> DataFrame:
    """Write the experiment's leaderboard to ``leaderboard`` and log its best model. ``runs`` may be empty."""
    leaderboard = workspace.publish(LEADERBOARD, model_leaderboard(runs, experiment))
    best = leaderboard.filter(F.col("place") == 1).first()
    if best is None:
        log.info("The experiment %r has no finished runs", experiment)
    else:
        log.info(
            "The best model is %s, with accuracy %s and F1 %s",
            best.model,
            best.accuracy,
            best.f1_score,
        )
    return leaderboard
