"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import join_skewed
from millwright.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns; self-loops and duplicates are allowed. Each iteration is a few
    min aggregations and joins, so adjacency lists are never collected, and a chain converges in a
    logarithmic number of iterations.
    """
    node_columns = edges.columns
    edges = edges.select(
        F.greatest(*node_columns).alias("node"), F.least(*node_columns).alias("root")
    )
    edges = materialize(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    child = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_skewed(edges, _get_min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("least").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = join_skewed(
        edges, _get_min_parents(edges).toDF("root", "least"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.where("is_child = 1 AND n > 1").isEmpty()
