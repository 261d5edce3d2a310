"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly
halves the length of every path, and no step increases the edge count or collects an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from smeltery.operators.skew import join_summary
from smeltery.storage.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting that smallest node."""
    oriented_edges = edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    oriented_edges = materialize(oriented_edges.distinct(), "links")
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)), "links")
    return oriented_edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = join_summary(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = join_summary(edges, _min_neighbours(edges), ["high"])
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), count_if(col("end") == "high").alias("downward")
    )
    return degrees.where("downward > 0 AND links > 1").isEmpty()
