"""Feature scalers: fitted over all rows by Spark, applied as plain arithmetic, stored as a small JSON Lines file."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.errors import MissingInputError
from tickloom.operators.selection import exact_quantiles
from tickloom.sources import files
from tickloom.sources.tables import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)
_FIELDS = {
    "feature": "string",
    "position": "int",
    "center": "double",
    "scale": "double",
}


@dataclass(frozen=True)
class Scaler:
    """``statistics`` maps each feature, in input order, to its center and scale. It is empty if fitted on no rows."""

    statistics: Mapping[str, tuple[float, float]]

    @classmethod
    def from_spreads(cls, feature_stats: Mapping[str, Sequence[float]]) -> "Scaler":
        """Build a scaler from (low, center, high) per feature. Zero-range features are centered with a scale of 1."""
        return cls(
            {
                feature: (center, (high - low) or 1.0)
                for feature, (low, center, high) in feature_stats.items()
            }
        )

    def _of(self, feature: str) -> tuple[float, float]:
        # A scaler fitted on no rows is the identity transform, so jobs do not fail on an empty dataset.
        return self.statistics[feature] if self.statistics else (0.0, 1.0)

    def scaled(self, feature: str) -> Column:
        """Return ``(feature - center) / scale``, without clipping."""
        center, scale = self._of(feature)
        return (F.col(feature) - center) / scale

    def inverse_scale(self, feature: str, value: Column) -> Column:
        """Convert a scaled value, such as a forecast, back to the feature's original units."""
        center, scale = self._of(feature)
        return value * scale + center

    def transform(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace each column in ``features`` with its scaled value."""
        return df.withColumns({feature: self.scaled(feature) for feature in features})

    def vector(self, features: Sequence[str]) -> Column:
        """Assemble a row's scaled features into an array, forming one time step of model input."""
        return F.array(*map(self.scaled, features))

    def rows(self) -> list[tuple[str, int, float, float]]:
        """Return (feature, position, center, scale) tuples in input order."""
        return [
            (feature, position, *stats)
            for position, (feature, stats) in enumerate(self.statistics.items())
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark,
            self.rows(),
            ", ".join(f"{name} {dtype}" for name, dtype in _FIELDS.items()),
        )


UNSCALED = Scaler({})


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Write the statistics and feature order as JSON Lines, one line per feature."""
    files.write_text(
        spark,
        path,
        "".join(json.dumps(dict(zip(_FIELDS, row))) + "\n" for row in scaler.rows()),
    )


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a scaler written by ``save_scaler``. Raise ``MissingInputError`` if it does not exist."""
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no scaler at {path}. Train a model first.")
    entries = sorted(
        map(json.loads, files.read_text(spark, path).splitlines()),
        key=lambda entry: entry["position"],
    )
    return Scaler(
        {entry["feature"]: (entry["center"], entry["scale"]) for entry in entries}
    )


def fit_robust_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler that centers on the exact median and scales by the exact interquartile range."""
    return Scaler.from_spreads(exact_quantiles(df, features, QUARTILES))


def approx_quartiles(
    df: DataFrame, features: Sequence[str], relative_error: float = 0.0005
) -> dict[str, list[float]]:
    """Estimate quartiles in one pass using mergeable sketches, with a rank error of at most ``relative_error * n``."""
    estimates = df.approxQuantile(list(features), list(QUARTILES), relative_error)
    return {
        feature: quartiles
        for feature, quartiles in zip(features, estimates)
        if quartiles
    }


def fit_minmax_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each feature's minimum to 0 and its maximum to 1."""
    bounds = df.agg(
        *(F.array(F.min(name), F.max(name)).cast("array<double>") for name in features)
    ).first()
    return Scaler.from_spreads(
        {
            feature: (low, low, high)
            for feature, (low, high) in zip(features, bounds)
            if low is not None
        }
    )
