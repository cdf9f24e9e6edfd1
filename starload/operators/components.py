"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.columns import stack
from starload.operators.groups import with_group_totals
from starload.session import checkpoint, materialize_to_parquet

# A checkpoint inherits the planner's size estimate, and each iteration raises it to the fourth power. After a dozen
# iterations, just multiplying the estimates would take hours; writing to Parquet resets the statistics.
_ITERATIONS_PER_WRITE = 4


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    pairs = edges.where(F.col(src_col) != F.col(dst_col))
    pairs = pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    graph = checkpoint(pairs.distinct())
    for iteration in count(1):
        if _has_converged(graph):
            return graph
        graph = _small_star(checkpoint(_large_star(graph)))
        graph = (
            checkpoint(graph)
            if iteration % _ITERATIONS_PER_WRITE
            else materialize_to_parquet(graph, "links")
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional = stack(
        edges,
        [{"centre": "node", "other": "root"}, {"centre": "root", "other": "node"}],
    )
    neighbours = with_group_totals(
        bidirectional, ["centre"], {"least": F.min("other")}, spread_by=["other"]
    )
    larger_neighbours = neighbours.where(F.col("other") > F.col("centre"))
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_totals(
        edges, ["node"], {"least": F.min("root")}, spread_by=["root"]
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return smaller_neighbours.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = stack(
        edges, [{"id": "node", "up": F.lit(1)}, {"id": "root", "up": F.lit(0)}]
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("up").alias("up"), F.count("*").alias("links")
    )
    return degrees.where((F.col("up") > 0) & (F.col("links") > 1)).isEmpty()
