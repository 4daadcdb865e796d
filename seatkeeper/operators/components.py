"""Distributed connected components using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.operators.joins import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node in that component.

    Edges have columns ``high`` and ``low``, where ``low <= high``. A path of n nodes takes about
    log n iterations; there is no iteration limit.
    """
    edges = session.checkpoint(input_edges.filter(F.col("high") != F.col("low")))
    while not _has_converged(edges):
        edges = session.checkpoint(_small_star(_large_star(edges)))
    node = F.explode(F.array("high", "low")).alias("node")
    return edges.select(node, F.col("low").alias("component")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _get_min_neighbours(edges), ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.bool_or(F.col("end") == "high").alias("is_leaf"),
            F.count("*").alias("links"),
        )
        .filter(F.col("is_leaf") & (F.col("links") > 1))
        .isEmpty()
    )
