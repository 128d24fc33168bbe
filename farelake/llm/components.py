"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.corpus import materialize_to_parquet
from farelake.llm.hot_keys import join_salted
from farelake.session import get_shared_dir
from farelake.sources.files import WorkDir


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's smallest node.

    Large-star and small-star steps alternate until every component is a star, which takes a roughly
    logarithmic number of iterations even for a long chain. Each node's minimum neighbour is
    aggregated and joined back with a salted join, so no task receives all edges of a high-degree
    node. Each iteration is materialised in the shared directory.
    """
    spark = pairs_df.sparkSession
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    previous_dir = None
    while True:
        current_dir = WorkDir(spark, get_shared_dir(spark), "components-")
        edges_df = materialize_to_parquet(
            edges_df.where("high != low").distinct(), f"{current_dir.path}/edges"
        )
        if previous_dir:
            previous_dir.remove()
        if _is_star_forest(edges_df):
            break
        edges_df = _small_star(_large_star(edges_df))
        previous_dir = current_dir
    return edges_df.union(edges_df.select("low", "low").distinct()).toDF("node", "root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).toDF("low", "least")
    joined_df = join_salted(edges_df, min_neighbours_df, ["low"], "high", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined_df = join_salted(edges_df, _min_neighbours(edges_df), ["high"], "low")
    return joined_df.select(node, "least").toDF("high", "low")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees_df.where("is_leaf = 1 AND links > 1").isEmpty()
