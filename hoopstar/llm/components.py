"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no task collects a node's adjacency list. Long paths
shrink by a constant factor per iteration.
"""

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

from hoopstar.llm.frames import allow_skew_join
from hoopstar.runtime.scratch import IterationCheckpointer


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id``.

    The component id is the smallest id in the component, and that node is omitted from the output.
    Edges with a null endpoint are ignored.
    """
    checkpointer = IterationCheckpointer()
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges = checkpointer.store(edges.filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return allow_skew_join(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    nodes = edges.select(posexplode(array("parent", "node")).alias("has_parent", "id"))
    stats = nodes.groupBy("id").agg(
        F.max("has_parent").alias("child"), count("*").alias("edges")
    )
    return stats.filter("child = 1 AND edges > 1").count() == 0
