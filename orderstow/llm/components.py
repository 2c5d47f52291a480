"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.llm.shuffles import salted_join, materialize


def connected_components(id_pairs: DataFrame, scratch_dir: str) -> DataFrame:
    """Given a two-column edge list, return ``(doc_id, component_id)`` for each id connected to a smaller one.

    ``component_id`` is the minimum id in the component. A path of n edges takes about log n iterations, each
    materialized in ``scratch_dir``.
    """
    src_col, dst_col = id_pairs.columns
    edges = _materialize_edges(
        id_pairs.select(F.greatest(src_col, dst_col), F.least(src_col, dst_col)),
        scratch_dir,
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(
            _small_star(materialize(_large_star(edges), scratch_dir)), scratch_dir
        )
    return edges.toDF("doc_id", "component_id")


def _materialize_edges(edges: DataFrame, scratch_dir: str) -> DataFrame:
    return materialize(
        edges.toDF("high", "low").filter("high <> low").distinct(), scratch_dir
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = salted_join(edges, min_neighbours, ["low"], "high", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return (
        salted_join(edges, min_neighbours, ["high"], "low")
        .select("low", "smallest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()
