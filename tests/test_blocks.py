"""Tests that packed samples use about as much space as their source rows and round-trip losslessly."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_sliding_window_samples
from tickloom.models.blocks import Packed, pack
from tickloom.models.networks import DIRECTION


def test_packing_deduplicates_overlapping_timesteps(spark):
    blocks = pack(make_sliding_window_samples(spark, DIRECTION, 1_500), DIRECTION)
    (total_bytes,) = blocks.frame.agg(F.sum(F.length("block"))).first()
    assert total_bytes < 1_500 * 60


@pytest.mark.parametrize("starts", [[0], [0, 1, 2, 40, 41, 41, 3, 2], [9, 5, 70]])
def test_packing_round_trips_for_any_sequence_overlap(starts):
    timesteps = np.random.default_rng(0).normal(size=(100, 10)).astype(np.float32)
    x = np.array([timesteps[start : start + 24] for start in starts])
    rows = np.column_stack(
        [x.reshape(len(x), -1), starts, np.full(len(x), 0.5)]
    ).astype(np.float32)
    packed = Packed.from_bytes(Packed.of(rows, DIRECTION).to_bytes(), DIRECTION)
    np.testing.assert_array_equal(packed.sequences(DIRECTION), x)
    assert (packed.truth.tolist(), set(packed.weight)) == (starts, {0.5})
