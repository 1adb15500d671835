"""Tests for the daily pipeline."""

from pathlib import Path

import pytest

from tests.helpers import collect_tuples
from tickloom.jobs.daily import Stage, run_pipeline


class CopyPipeline:
    """Two-stage pipeline that copies ``source`` to ``first`` to ``second``, with optional failure injection."""

    def __init__(self, spark, workspace):
        self.spark, self.workspace = spark, workspace
        self.calls, self.failures = [], {}
        Path(workspace.root).mkdir()
        self.file("source").write_text("one")

    def file(self, name):
        return Path(self.workspace.path(name))

    def stage(self, source, name):
        def run():
            self.calls.append(name)
            self.file(name).write_text("half written")
            if self.failures.get(name):
                self.failures[name] -= 1
                raise OSError("failed on purpose")
            self.file(name).write_text(self.file(source).read_text())

        return Stage(
            name,
            run,
            lambda: self.spark.range(1),
            [str(self.file(source))],
            [str(self.file(name))],
        )

    def run(self):
        self.calls.clear()
        stages = [self.stage("source", "first"), self.stage("first", "second")]
        return [
            row.outcome
            for row in run_pipeline(
                self.spark, stages, self.workspace, retry_delay_seconds=0
            ).collect()
        ]


@pytest.fixture
def chain(spark, workspace):
    return CopyPipeline(spark, workspace)


def test_stage_reruns_when_input_or_output_changes(chain):
    assert chain.run() == ["ran", "ran"]
    assert chain.run() == ["skipped", "skipped"]
    chain.file("second").write_text("damaged")
    assert chain.run() == ["skipped", "ran"]
    chain.file("source").write_text("three")
    assert chain.run() == ["ran", "ran"]
    assert chain.file("second").read_text() == "three"


def test_stage_is_retried_once_before_pipeline_fails(chain):
    chain.failures["first"] = 3
    with pytest.raises(OSError, match="on purpose"):
        chain.run()
    assert chain.calls == ["first", "first"]
    chain.run()
    assert chain.calls == ["first", "first", "second"]


def test_pipeline_resumes_from_first_incomplete_stage(chain):
    chain.failures["second"] = 2
    with pytest.raises(OSError, match="on purpose"):
        chain.run()
    assert chain.run() == ["skipped", "ran"]
