"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Edges point from a node to a smaller one. Each iteration redirects them towards the smallest node,
preserving connectivity, until every component is a star. The iteration count is logarithmic in
component size, the edge count never grows, and each iteration is materialized to shared storage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.corpus import materialize


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `pairs` is a two-column edge list. Edge direction, duplicate edges and self-loops are ignored.
    """
    raw_edges = pairs.toDF("a", "b").filter("a != b").withColumn("moved", F.lit(True))
    edges = _materialize_edges(
        raw_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent", "moved")
    )
    while not edges.filter("moved").isEmpty():
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges.select("node", F.col("parent").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one.

    Both join sides are read directly from storage, so Spark can split skewed partitions.
    """
    grandparents = edges.filter("parent = lowest").selectExpr(
        "node AS parent", "lowest AS above"
    )
    return edges.join(grandparents, "parent", "left").selectExpr(
        "node", "coalesce(above, parent) AS parent", "above IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    return edges.withColumn("lowest", _min_parent()).selectExpr(
        "if(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "moved OR parent != lowest AS moved",
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
    return materialize(distinct_edges.withColumn("lowest", _min_parent()), "components")


def _min_parent() -> Column:
    return F.min("parent").over(Window.partitionBy("node"))
