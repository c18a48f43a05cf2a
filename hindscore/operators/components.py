"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves every path and never adds edges, and no component is collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindscore.operators.frames import lookup_join
from hindscore.session import materialize


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbor."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("node", "smaller")
    return lookup_join(edges, min_neighbors, ["smaller"], "left").select(
        "node",
        F.coalesce("smallest", "smaller").alias("smaller"),
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor, and reconnect its other neighbors to that minimum."""
    is_non_min = F.col("smaller") != F.col("smallest")
    return (
        lookup_join(edges, _get_min_neighbors(edges), ["node"])
        .groupBy(
            F.when(is_non_min, F.col("smaller")).otherwise(F.col("node")), "smallest"
        )
        .agg(F.bool_or(F.col("moved") | is_non_min))
        .toDF("node", "smaller", "moved")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from ``node`` to a ``smaller`` node.

    The minimum node has no output row of its own. Iterates until no edge changes.
    """
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select("node", "smaller")
