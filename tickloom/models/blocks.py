"""Pack samples into binary blocks for iterative training, and aggregate over those blocks.

Training reads every sample many times, so samples are packed once into float32 blocks in which overlapping sequences
share their time steps. A block is about the size of its source rows regardless of the lookback, and a task only
expands the block it is currently processing.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.models.networks import Task
from tickloom.models.shipping import ship_package
from tickloom.operators.splits import TRAIN, filter_split
from tickloom.session import with_settings
from tickloom.sources.scratch import cached, materialize

_BLOCK_SAMPLES = 1_024
# Buffer this many samples before splitting them into blocks, so that most train and test blocks are full.
_CHUNK_SAMPLES = 10_000
# Spark's default batch sizes suit narrow rows, but a sequence takes 2 kB and a block 50 kB. Each task holds several
# copies of a batch in off-heap memory, which can't spill to disk.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "32",
}
# Limit the blocks per file because a scan loads a whole row group into memory.
_BLOCKS_PER_FILE = 256
# Vectors are shuffled in slices of this many values, with one column per value.
_LANES = 16
# Partitions need enough samples to justify the task overhead, but few enough to keep tasks short.
_FEWEST_SAMPLES, _MOST_SAMPLES = 1_024, 100_000
# Maximum number of training samples to cache with fully expanded sequences, at a few kilobytes each.
SMALL_DATASET_SETTING = "spark.tickloom.fewSamples"
DEFAULT_SMALL_DATASET_SAMPLES = 250_000


def is_small_dataset(samples: DataFrame, num_samples: int) -> bool:
    """Return whether ``num_samples`` is small enough for the executors to hold every sequence fully expanded."""
    return num_samples <= int(
        samples.sparkSession.conf.get(
            SMALL_DATASET_SETTING, str(DEFAULT_SMALL_DATASET_SAMPLES)
        )
    )


def cache_if_small(
    samples: DataFrame, num_samples: int
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches ``samples`` only if small. Large datasets are cheaper to recompute."""
    return (
        cached(samples)
        if is_small_dataset(samples, num_samples)
        else nullcontext(samples)
    )


def merge_small_partitions(samples: DataFrame, num_samples: int) -> DataFrame:
    """Coalesce to a partition count suited to ``num_samples``. Spark doesn't do this automatically for cached tables."""
    parallelism = samples.sparkSession.sparkContext.defaultParallelism
    return samples.coalesce(
        max(
            1,
            min(parallelism, num_samples // _FEWEST_SAMPLES),
            math.ceil(num_samples / _MOST_SAMPLES),
        )
    )


def with_small_arrow_batches(samples: DataFrame) -> DataFrame:
    """Limit the Arrow batches sent to Python to about 2 MB, for ``samples`` and any blocks derived from them."""
    return with_settings(samples, _SMALL_BATCH_CONF)


class Block(NamedTuple):
    """Samples from one split, with ``x`` shaped (sample, step, feature)."""

    is_train: bool
    x: np.ndarray
    truth: np.ndarray
    weight: np.ndarray


class Packed(NamedTuple):
    """Samples stored as windows into ``steps``, shaped (step, feature), at the offsets in ``starts``."""

    starts: np.ndarray
    truth: np.ndarray
    weight: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, task: Task) -> "Packed":
        """Build from ``_pack_rows`` output. A sequence that shifts the previous one by a step stores only the new step."""
        x = rows[:, :-2].reshape(-1, *task.input_shape)
        is_new = np.ones(x.shape[:2], bool)
        is_new[1:, :-1] = (x[1:, :-1] != x[:-1, 1:]).any(axis=(1, 2))[:, None]
        starts = is_new.sum(axis=1).cumsum() - task.lookback
        return cls(starts.astype(np.int32), rows[:, -2], rows[:, -1], x[is_new])

    @classmethod
    def from_bytes(cls, block: pa.Buffer, task: Task) -> "Packed":
        words = np.frombuffer(block, np.int32)
        starts, targets, weights, steps = np.split(
            words[1:].view(np.float32), words[0] * np.arange(1, 4)
        )
        return cls(
            starts.view(np.int32),
            targets,
            weights,
            steps.reshape(-1, len(task.features)),
        )

    def to_bytes(self) -> bytes:
        return b"".join(part.tobytes() for part in (np.int32(len(self.starts)), *self))

    def sequences(self, task: Task) -> np.ndarray:
        """Return the fully expanded sequences, shaped (sample, step, feature)."""
        return sliding_window_view(self.steps, task.input_shape)[self.starts, 0]


@dataclass(frozen=True)
class Blocks:
    """A distributed table of packed blocks."""

    frame: DataFrame
    task: Task

    def total(
        self, partition_fn: Callable[[Iterator[Block]], np.ndarray]
    ) -> np.ndarray:
        """Apply ``partition_fn`` to each partition's blocks and sum the resulting vectors.

        Spark sums the vectors slice by slice, so the driver collects only one regardless of the partition count.
        """
        task = self.task
        lane_cols = [f"lane_{lane}" for lane in range(_LANES)]

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                for is_train, block in zip(
                    batch["is_train"].to_pylist(), batch["block"]
                ):
                    packed = Packed.from_bytes(block.as_buffer(), task)
                    yield Block(
                        is_train, packed.sequences(task), packed.truth, packed.weight
                    )

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vector = partition_fn(unpack(batches)).astype(np.float64)
            lanes = np.pad(vector, (0, -len(vector) % _LANES)).reshape(-1, _LANES).T
            slice_ends = np.minimum(
                _LANES * np.arange(1, lanes.shape[1] + 1), len(vector)
            )
            yield pa.record_batch({"end": slice_ends, **dict(zip(lane_cols, lanes))})

        schema = ", ".join(["end bigint", *(f"{name} double" for name in lane_cols)])
        sums = (
            self.frame.mapInArrow(aggregate_partition, schema)
            .groupBy("end")
            .sum(*lane_cols)
            .toArrow()
            .sort_by("end")
        )
        return np.column_stack(sums.columns[1:]).ravel()[: sums["end"][-1].as_py()]


def _packed_columns(samples: DataFrame, task: Task) -> list[Column | str]:
    is_train = F.col("split") == TRAIN
    weight = (
        F.when(is_train, F.col("weight")).otherwise(1.0)
        if "weight" in samples.columns
        else F.lit(1.0)
    )
    return [is_train.alias("is_train"), "x", task.truth, weight.alias("weight")]


def _pack_rows(batch: pa.RecordBatch, task: Task) -> np.ndarray:
    inputs = task.unpack(batch["x"]).reshape(len(batch), -1)
    return np.column_stack([inputs, batch[task.truth], batch["weight"]]).astype(
        np.float32
    )


def _iter_packed_chunks(
    batches: Iterable[pa.RecordBatch], task: Task
) -> Iterator[tuple[bool, np.ndarray]]:
    """Buffer ``_pack_rows`` output into chunks, yielding each chunk's training rows and then its remaining rows."""
    batch_iter = iter(batches)
    while True:
        train, test, num_rows = [], [], 0
        while (
            num_rows < _CHUNK_SAMPLES and (batch := next(batch_iter, None)) is not None
        ):
            rows = _pack_rows(batch, task)
            is_train = batch["is_train"].to_numpy(zero_copy_only=False)
            train.append(rows[is_train])
            test.append(rows[~is_train])
            num_rows += len(rows)
        if not num_rows:
            return
        yield True, np.concatenate(train)
        yield False, np.concatenate(test)


def pack(samples: DataFrame, task: Task) -> Blocks:
    """Pack samples into blocks by split. Test samples get weight 1, as do all samples if ``weight`` is missing."""
    ship_package(samples.sparkSession)

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_train, rows in _iter_packed_chunks(batches, task):
            for start in range(0, len(rows), _BLOCK_SAMPLES):
                block = Packed.of(rows[start : start + _BLOCK_SAMPLES], task)
                size = len(block.starts)
                yield pa.record_batch(
                    {
                        "is_train": [is_train],
                        "samples": [size],
                        "block": [block.to_bytes()],
                    }
                )

    projected = with_small_arrow_batches(samples.select(_packed_columns(samples, task)))
    return Blocks(
        projected.mapInArrow(
            to_blocks, "is_train boolean, samples bigint, block binary"
        ),
        task,
    )


def store_blocks(samples: DataFrame, task: Task) -> Blocks:
    """Pack samples and materialize the blocks to a scratch table, so they use no memory between passes."""
    return Blocks(
        materialize(pack(samples, task).frame, maxRecordsPerFile=_BLOCKS_PER_FILE), task
    )


def store_train_blocks(samples: DataFrame, task: Task) -> Blocks:
    """Apply ``store_blocks`` to the training split only."""
    return store_blocks(filter_split(samples, TRAIN), task)


def pack_shards(samples: DataFrame, task: Task, num_shards: int) -> DataFrame:
    """Like ``pack``, but build one block per split and shard (``portion``), each drawn from all tickers and times.

    Shard assignment and row order are hash-based, so the blocks are identical on any cluster.
    """
    ship_package(samples.sparkSession)

    def to_block(shard: pa.Table) -> pa.Table:
        rows = np.concatenate([_pack_rows(batch, task) for batch in shard.to_batches()])
        block = Packed.of(rows[np.argsort(shard["lot"].to_numpy())], task).to_bytes()
        return (
            shard.select(["is_train", "portion"])
            .slice(0, 1)
            .append_column("block", [[block]])
        )

    projected = samples.select(
        *_packed_columns(samples, task), F.xxhash64("ticker", "ts").alias("lot")
    )
    groups = projected.withColumn("portion", F.pmod("lot", F.lit(num_shards))).groupBy(
        "is_train", "portion"
    )
    return groups.applyInArrow(
        to_block, "is_train boolean, portion bigint, block binary"
    )


@contextmanager
def cached_blocks(samples: DataFrame, task: Task) -> Iterator[Blocks]:
    """Pack samples and cache the blocks on the executors until the context exits."""
    blocks = pack(samples, task)
    with cached(blocks.frame):
        yield blocks
