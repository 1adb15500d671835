"""Exact Viterbi decoding of sequences of any length, without loading a long sequence into a single task.

Sequences are split into segments. Each segment reduces to a single step: a matrix of the best score from each entry
state to each exit state. The segments of a long sequence therefore form a shorter sequence, which is decoded
recursively to find the entry and exit state of every segment.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import salted_join
from tickloom.sources.scratch import materialize

START = 0
FAN_IN = 256
KEY = ["sequence", "segment"]
_STEP = pa.struct({"scores": pa.binary(), "events": pa.binary()})
_SEGMENT_BOUNDARY = pa.struct(
    {"entry": pa.int32(), "exit": pa.int32(), "earlier": pa.int64()}
)


class Step(NamedTuple):
    """Log probability and event count of the best path, each indexed by (entry state, exit state)."""

    scores: np.ndarray
    events: np.ndarray


StepReader = Callable[[list[Any]], Iterable[Step]]


def compose_steps(steps: Iterable[Step]) -> Step:
    """Compose one or more consecutive steps into a single equivalent step."""
    steps = iter(steps)
    scores, events = next(steps)
    states = np.arange(len(scores))
    for step in steps:
        path_scores = scores[:, :, None] + step.scores
        via = path_scores.argmax(axis=1)
        scores = path_scores.max(axis=1)
        events = events[states[:, None], via] + step.events[via, states]
    return Step(scores, events)


def best_path(
    steps: Iterable[Step], entry_state: int = START, exit_state: int | None = None
) -> list[tuple[int, int, int]]:
    """Return the most likely path as one (previous state, next state, event count) tuple per step.

    The path starts in ``entry_state`` and ends in ``exit_state``, or in any state if that is None.
    """
    best_scores, history = None, []
    for step in steps:
        if best_scores is None:
            best_scores = np.where(
                np.arange(len(step.scores)) == entry_state, 0.0, -np.inf
            )
        path_scores = best_scores[:, None] + step.scores
        best_scores = path_scores.max(axis=0)
        history.append((path_scores.argmax(axis=0), step.events))
    state = int(best_scores.argmax()) if exit_state is None else exit_state
    path = []
    for backpointers, events in reversed(history):
        prev_state = int(backpointers[state])
        path.append((prev_state, state, int(events[prev_state, state])))
        state = prev_state
    return path[::-1]


def _deserialize_steps(items: list[dict]) -> Iterator[Step]:
    for item in items:
        scores = np.frombuffer(item["step"]["scores"])
        events = np.frombuffer(item["step"]["events"], np.int64)
        num_states = round(len(scores) ** 0.5)
        yield Step(
            scores.reshape(num_states, num_states),
            events.reshape(num_states, num_states),
        )


def _compute_segment_boundaries(
    segments: DataFrame, read_steps: StepReader, fan_in: int
) -> DataFrame:
    """Return each segment's entry state, exit state and prior event count on the full sequence's best path."""

    @F.arrow_udf("scores binary, events binary")
    def compose_segment(item_lists: pa.Array) -> pa.Array:
        steps = (compose_steps(read_steps(items.as_py())) for items in item_lists)
        return pa.array(
            [(step.scores.tobytes(), step.events.tobytes()) for step in steps], _STEP
        )

    steps = segments.select(
        "sequence",
        F.col("segment").alias("part"),
        compose_segment("items").alias("step"),
    )
    groups = steps.groupBy(
        "sequence", F.call_function("div", "part", F.lit(fan_in)).alias("segment")
    )
    parent_segments = materialize(
        groups.agg(
            F.sort_array(F.collect_list(F.struct("part", "step"))).alias("items")
        )
    )
    boundaries = F.arrays_zip(
        F.col("items.part").alias("segment"), F.col("path").alias("visit")
    )
    return decode(parent_segments, _deserialize_steps, fan_in).select(
        "sequence", F.inline(boundaries)
    )


def _with_paths(
    segments: DataFrame, read_steps: StepReader, boundary_col: Column
) -> DataFrame:
    @F.arrow_udf("array<struct<entry: int, exit: int, earlier: bigint>>")
    def decode_paths(item_lists: pa.Array, boundaries: pa.Array) -> pa.Array:
        paths = []
        for items, boundary in zip(item_lists, boundaries.to_pylist()):
            entry_state, exit_state, prior_events = (
                boundary.values() if boundary else (START, None, 0)
            )
            paths.append([])
            for prev_state, next_state, events in best_path(
                read_steps(items.as_py()), entry_state, exit_state
            ):
                paths[-1].append((prev_state, next_state, prior_events))
                prior_events += events
        return pa.array(paths, pa.list_(_SEGMENT_BOUNDARY))

    return segments.withColumn("path", decode_paths("items", boundary_col))


def find_long_sequence_segments(df: DataFrame) -> DataFrame:
    """Materialize the distinct (``sequence``, ``segment``) keys of sequences with more than one segment."""
    keys = materialize(df.select(*KEY).distinct())
    long_sequences = (
        keys.groupBy("sequence").count().filter(F.col("count") > 1).select("sequence")
    )
    return materialize(salted_join(keys, long_sequences, "sequence", F.col("segment")))


def decode_single_segment(sequences: DataFrame, read_steps: StepReader) -> DataFrame:
    """Decode sequences known to have a single segment each, without a shuffle. See ``decode``."""
    return _with_paths(sequences, read_steps, F.lit(None).cast("int"))


def decode(
    segments: DataFrame, read_steps: StepReader, fan_in: int = FAN_IN
) -> DataFrame:
    """Add a ``path`` column with each item's ``entry`` and ``exit`` states and its count of ``earlier`` events.

    The input needs ``sequence``, ``segment`` (a numeric sort key) and ``items``, a non-empty array that
    ``read_steps`` converts to steps. Every sequence begins in state ``START``. Ties go to the lower state.
    """
    multi_segment_keys = find_long_sequence_segments(segments)
    if multi_segment_keys.isEmpty():
        return decode_single_segment(segments, read_steps)
    boundaries = materialize(
        _compute_segment_boundaries(
            segments.join(multi_segment_keys, KEY, "left_semi"), read_steps, fan_in
        )
    )
    return _with_paths(
        segments.join(boundaries, KEY, "left"), read_steps, F.col("visit")
    ).drop("visit")
