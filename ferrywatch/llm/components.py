"""Connected components of an edge list, computed using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrywatch.llm.staging import Stage
from ferrywatch.operators.relational import skew_aware_join


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.count_if(F.col("end") == "high").alias("down")
    )
    return degrees.filter("down > 0 AND edges > 1").count() == 0


def connected_components(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) pairs to its ``component``, the smallest reachable node.

    That root node is omitted from the output. Each iteration hooks both endpoints of every edge to their
    minimum neighbours and connects those, which halves path lengths and never increases a node's out-degree.
    Edges of high-degree nodes are pre-aggregated or joined in split partitions, never collected in one task.
    """
    oriented_edges = pairs.select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges = oriented_edges.filter("high > low")
    while not _is_forest_of_stars(edges):
        parents = edges.groupBy("high").agg(F.min("low").alias("least"))
        with_parents = skew_aware_join(
            skew_aware_join(edges, parents, ["high"]),
            parents.toDF("low", "further"),
            ["low"],
        )
        parent_cols = F.col("least"), F.coalesce("further", "low")
        rewired_edges = with_parents.select(
            F.explode(F.array("high", F.greatest(*parent_cols))).alias("high"),
            F.least(*parent_cols).alias("low"),
        )
        edges = stage(rewired_edges.filter("high > low").distinct())
    return edges.toDF("node", "component")


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``; an isolated node is its own component."""
    labelled = skew_aware_join(df, components.toDF(node_col, "component"), [node_col])
    return labelled.withColumn("component", F.coalesce("component", node_col))
