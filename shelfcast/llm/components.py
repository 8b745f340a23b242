"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.runtime import staged


def find_connected_components(edges: DataFrame, stack: ExitStack) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` holds pairs with ``root < node``. Adjacency lists are never collected: minima are
    aggregated map-side, and the joins split skewed keys from high-degree nodes. Each iteration is
    staged as a table, which remains available until ``stack`` is closed.
    """
    edges = stack.enter_context(staged(edges.select("node", "root").distinct()))
    while not _has_converged(edges):
        edges = stack.enter_context(staged(_small_star(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").count() == 0
