"""Tests that samples and blocks are passed to Python in bounded batches, regardless of partition size."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import plan_text
from tickloom.jobs import training
from tickloom.models.blocks import pack, store_blocks
from tickloom.models.networks import DIRECTION, Task
from tickloom.operators.scaling import UNSCALED
from tickloom.sources.scratch import cached

SAMPLES, MOST_BYTES = 12_000, 4 << 20


@pytest.fixture
def samples(spark):
    """Return a single partition of non-overlapping sequences, with every fourth in the test split."""
    x = F.array_repeat(
        F.array_repeat(F.col("id").cast("double"), len(DIRECTION.features)),
        DIRECTION.lookback,
    )
    split = F.when(F.col("id") % 4 == 0, "test").otherwise("train")
    return spark.range(0, SAMPLES, 1, 1).withColumns(
        {"x": x, "split": split, "label": (F.col("id") % 2).cast("int")}
    )


def test_samples_are_packed_from_small_batches(samples):
    class SizeLimitedTask(Task):
        def unpack(self, x):
            if x.nbytes > MOST_BYTES:
                raise MemoryError(f"A batch of {x.nbytes} bytes.")
            return super().unpack(x)

    blocks = pack(samples, SizeLimitedTask(**vars(DIRECTION)))
    assert blocks.frame.agg(F.sum("samples")).first()[0] == SAMPLES


def test_small_batches_fill_blocks_and_preserve_all_samples(samples):
    blocks = pack(samples, DIRECTION)
    sizes = [row.samples for row in blocks.frame.collect()]
    assert sizes == [1_024] * 7 + [332] + [1_024] * 2 + [452] + [1_024, 476, 500]

    def count_occurrences(partition):
        signed_counts = np.zeros(SAMPLES)
        for block in partition:
            np.add.at(
                signed_counts, block.x[:, 0, 0].astype(int), 1 if block.is_train else -1
            )
        return signed_counts

    assert blocks.total(count_occurrences).tolist() == [-1, 1, 1, 1] * (SAMPLES // 4)


def test_stored_blocks_are_read_in_small_batches(samples):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    sizes = [
        size
        for (size,) in store_blocks(samples, DIRECTION)
        .frame.mapInArrow(measure_batch_sizes, "size bigint")
        .collect()
    ]
    assert max(sizes) <= MOST_BYTES < sum(sizes)


def test_model_is_evaluated_in_small_batches(samples):
    class BatchSizeSensitiveModel:
        def predict(self, df, output_col):
            @F.arrow_udf("double")
            def predict_probability(x: pa.Array) -> pa.Array:
                return pa.array(np.full(len(x), 0.9 if x.nbytes > MOST_BYTES else 0.1))

            return df.withColumn(output_col, predict_probability("x"))

    training_set = training.TrainingSet(
        samples, UNSCALED, 3 * SAMPLES // 4, SAMPLES // 4
    )
    assert (
        training._evaluate(BatchSizeSensitiveModel(), training_set)[
            "directional_accuracy"
        ]
        == 1
    )


def test_packing_uses_cache_and_preserves_session_state(spark, samples):
    original_conf = spark.conf.getAll
    with cached(samples):
        assert "InMemoryTableScan" in plan_text(pack(samples, DIRECTION).frame)
        assert samples.storageLevel.useMemory
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.listTables("global_temp", "tickloom_*")
