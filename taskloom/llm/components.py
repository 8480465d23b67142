"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is polylogarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.operators.joins import join_lookup
from taskloom.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `pairs_df` is an edge list with two node columns. Neighbours are only aggregated with `min` and
    never collected, so there is no limit on component size.
    """
    high = F.greatest(*pairs_df.columns).alias("high")
    low = F.least(*pairs_df.columns).alias("low")
    edges = materialize(pairs_df.select(high, low).where("high != low"))
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree 1."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("n"), F.bool_or(F.col("end") == "high").alias("is_high")
    )
    return degrees.where("is_high AND n > 1").isEmpty()
