"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.corpus import materialize_to_parquet
from evenkeel.operators.skew import skew_aware_left_join


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``pairs_df`` to its ``root``, the smallest node in its component.

    Root nodes have no output row of their own. The edge count never grows, and long chains halve on each iteration.
    """
    src, dst = (pairs_df[name] for name in pairs_df.columns)
    directed_df = pairs_df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("to")
    )
    edges_df = materialize_to_parquet(directed_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize_to_parquet(
            _small_star(materialize_to_parquet(_large_star(edges_df)))
        )
    return edges_df.withColumnRenamed("to", "root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, to, false) AS (node, points)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def _min_neighbors(edges_df: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        edges_df.groupBy("node").agg(F.min("to").alias("lowest"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = skew_aware_left_join(
        edges_df,
        _min_neighbors(edges_df).withColumnRenamed("node", "to"),
        ["to"],
        F.col("node"),
    )
    return joined_df.select("node", F.coalesce("lowest", "to").alias("to"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    node = (
        F.when(F.col("to") == F.col("lowest"), F.col("node"))
        .otherwise(F.col("to"))
        .alias("node")
    )
    return (
        skew_aware_left_join(edges_df, _min_neighbors(edges_df), ["node"], F.col("to"))
        .select(node, F.col("lowest").alias("to"))
        .distinct()
    )
