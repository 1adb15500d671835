"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import salted_join
from tickloom.sources.scratch import materialize


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node itself."""
    min_neighbour_df = edges_df.groupBy(F.col("node").alias("parent")).agg(
        F.min("root").alias("least")
    )
    joined_df = salted_join(
        edges_df.withColumnRenamed("root", "parent"),
        min_neighbour_df,
        "parent",
        F.col("node"),
        "left",
    )
    return joined_df.select("node", F.coalesce("least", "parent").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges_df.join(min_neighbour_df, "node")
        .select(source.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees_df.filter("is_leaf = 1 AND links > 1").count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to its ``root``, the minimum node in its component.

    Roots have no row of their own. The edge count never grows, and the number of iterations is roughly logarithmic
    in the longest path. Each iteration is materialized, so losing an executor recomputes at most one.
    """
    oriented_df = edges_df.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b"), F.least("a", "b")
    )
    stars_df = materialize(oriented_df.toDF("node", "root").distinct())
    while not _is_star_forest(stars_df):
        stars_df = materialize(_small_star(_large_star(stars_df)))
    return stars_df
