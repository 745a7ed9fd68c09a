"""Connected components using alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Each step is an aggregation plus a join and
never increases the edge count. Adjacency lists are never collected, and long chains converge in few iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlebook.operators.joins import lookup_join
from spindlebook.storage import materialize


def connected_components(
    edges: DataFrame, graph_keys: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its connected component.

    `graph_keys` identify independent graphs, which are processed together and may reuse node ids.
    """
    keys = list(graph_keys)
    # Orient each edge from the larger node to the smaller, then drop self-loops and duplicates.
    graph = edges.select(
        *keys,
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root")
    )
    graph = materialize(graph.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(graph, keys):
        graph = materialize(_small_star(_large_star(graph, keys), keys))
    return graph


def _min_neighbours(edges: DataFrame, keys: list[str]) -> DataFrame:
    return edges.groupBy(*keys, "node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    root_neighbours = _min_neighbours(edges, keys).withColumnRenamed("node", "root")
    joined = lookup_join(edges, root_neighbours, [*keys, "root"], "left")
    return joined.select(*keys, "node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, keys), [*keys, "node"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        *keys, node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        *keys, F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy(*keys, "end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()
