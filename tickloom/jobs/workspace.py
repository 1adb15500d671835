"""Output directory layout shared by the jobs."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import files
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.tables import write_parquet


def new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Workspace:
    """An output directory. Jobs write only to fixed paths under it, which downstream jobs read as inputs."""

    root: str
    dataset_format: str = "parquet"

    @classmethod
    def temporary(
        cls, spark: SparkSession, dataset_format: str = "parquet"
    ) -> "Workspace":
        """Return an empty workspace under the shared checkpoint directory."""
        return cls(new_scratch_path(spark), dataset_format)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def dataset(self) -> str:
        return self.path(f"features.{self.dataset_format}")

    @property
    def scaler(self) -> str:
        return self.path("scaler.json")

    @property
    def runs(self) -> str:
        return self.path("runs")

    @property
    def models(self) -> str:
        return self.path("models")

    def model(self, run_id: str) -> str:
        return f"{self.models}/{run_id}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result table, replacing any previous version, and read it back."""
        with files.replacing(df.sparkSession, self.path(name)) as staging_path:
            write_parquet(df, staging_path)
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))
