"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from salestrata.llm.support.jobs import store
from salestrata.operators.joins import lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to `root`, its component's minimum node.

    Roots themselves get no row. Every step is an aggregation and a join, so no task ever holds a
    node's adjacency list, and the number of steps is logarithmic in the component size.
    """
    directed = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = store(directed.filter(col("node") != col("root")))
    while not _has_converged(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(source.alias("node"), col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node either is a root or is a leaf with exactly one root."""
    nodes = edges.select(posexplode(array("root", "node")).alias("hangs", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("degree")
    )
    return degrees.filter((col("hangs") == 1) & (col("degree") > 1)).isEmpty()
