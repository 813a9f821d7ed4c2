"""Connected components using alternating large-star and small-star iterations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import lookup_join
from closebook.sources.folders import Location, materialize


def connected_components(pairs_df: DataFrame, scratch: Location) -> DataFrame:
    """Return (node, root) for each non-root node in the (left, right) pairs; root is its component's smallest node.

    The number of iterations is logarithmic in component size. Each is materialized under `scratch`, so losing an
    executor recomputes only part of one iteration. Minimums are pre-aggregated and joins distribute skewed keys.
    """
    edges_df = pairs_df.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    )
    edges_df = materialize(edges_df.filter("node != parent").distinct(), scratch)
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), scratch)
    return edges_df.withColumnRenamed("parent", "root")


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined_df = lookup_join(
        edges_df,
        _get_min_parents(edges_df).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = lookup_join(edges_df, _get_min_parents(edges_df), ["node"])
    return joined_df.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_child = 1 AND edges > 1").count() == 0
