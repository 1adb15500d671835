from fractions import Fraction

import numpy as np
import pytest

from tickloom.operators.selection import exact_quantiles, row_at_fraction
from tickloom.sources.tables import create_local_dataframe


@pytest.mark.parametrize("cells", [8, 16_384])
def test_exact_quantiles_match_numpy(spark, cells):
    rng, size = np.random.default_rng(0), 3002
    columns = {
        "heavy_tails": rng.standard_cauchy(size),
        "mostly_zero": np.where(
            rng.random(size) < 0.6, rng.choice([0.0, -0.0], size), rng.normal(size=size)
        ),
        "ulps_apart": 1 + rng.integers(0, 40, size) * 2.0**-52,
        "extreme": rng.choice([-1.7e308, -5e-324, 1e-323, 3.0, 1.7e308], size),
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    quantiles = exact_quantiles(df, list(columns), probabilities, cells)
    for name, values in columns.items():
        assert quantiles[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-15, abs=0
        ), name


def test_quantiles_skip_nulls_and_all_null_columns(spark):
    df = create_local_dataframe(
        spark, [(1, None), (None, None), (4, None)], "a int, b double"
    )
    assert exact_quantiles(df, ["a", "b"], [0.5]) == {"a": [2.5]}


@pytest.mark.parametrize(
    ("fraction", "cells"),
    [(Fraction(0), 3), (Fraction(4, 5), 3), (Fraction(1, 2), 16_384)],
)
def test_row_at_fraction_breaks_ties_in_column_order(spark, fraction, cells):
    ordinals = [-(2**63), 2**62, 2**62 + 1]
    rows = [
        (ordinal, name, 10**15 + n)
        for ordinal in ordinals
        for name in ("", "AB", "ABC", "AÉ", "😀")
        for n in range(7)
    ]
    df = create_local_dataframe(
        spark, rows[::-1], "place bigint, name string, time bigint"
    )
    assert (
        tuple(row_at_fraction(df, fraction, cells))
        == sorted(rows)[int(fraction * len(rows))]
    )


def test_row_at_fraction_returns_none_for_empty_dataframe(spark):
    assert (
        row_at_fraction(create_local_dataframe(spark, [], "a bigint"), Fraction(1, 2))
        is None
    )
