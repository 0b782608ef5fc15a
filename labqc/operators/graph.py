"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from labqc.errors import ConvergenceError
from labqc.operators.joins import join_derived
from labqc.sources.workspace import pin

MAX_STEPS = 64


def with_connected_components(
    nodes: DataFrame, key: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum node id in the connected component of each row's ``key``.

    ``edges`` is a two-column, undirected edge list. An isolated node forms its own
    component.
    """
    roots = _contract_to_stars(edges).select(
        col("high").alias(key), col("low").alias(output_col)
    )
    labelled = nodes.join(roots, key, "left")
    return labelled.select(*nodes.columns, coalesce(output_col, key).alias(output_col))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract the graph until every node links directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Iterations are logarithmic in path length, the edge count never
    grows, and the edges of a high-degree node are neither collected nor shuffled to a single task.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    for _ in range(MAX_STEPS):
        oriented_edges = pin(
            oriented_edges.filter(col("high") != col("low")).distinct()
        )
        if _is_star_forest(oriented_edges):
            return oriented_edges
        oriented_edges = _small_star(_large_star(oriented_edges))
    raise ConvergenceError(f"connected components did not settle in {MAX_STEPS} steps")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_derived(edges, min_neighbours, ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_derived(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
