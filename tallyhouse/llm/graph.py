"""Connected components over numeric node ids, using only joins and aggregations.

Each iteration links every node to its smallest neighbour, flattens the trees by pointer doubling,
and relabels the edges with their roots. The number of roots halves at least every two iterations.
Join inputs are materialised so that adaptive query execution can split a skewed root across tasks.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.folders import Scratch

_EDGES_PER_TASK = 250_000


def find_roots(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    edges_df = scratch.keep(_canonicalize_edges(edges_df))
    num_partitions = max(math.ceil(edges_df.count() / _EDGES_PER_TASK), 1)

    def checkpoint(df: DataFrame) -> DataFrame:
        return scratch.keep(df.coalesce(num_partitions))

    roots_df = edges_df.toDF("node", "root").limit(0)
    while not edges_df.isEmpty():
        parents_df = edges_df.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        merges_df = _compress_paths(checkpoint(parents_df), checkpoint)
        roots_df = checkpoint(compose_roots(roots_df, merges_df))
        edges_df = checkpoint(
            _canonicalize_edges(
                relabel_nodes(relabel_nodes(edges_df, "a", merges_df), "b", merges_df)
            ).distinct()
        )
    return roots_df


def relabel_nodes(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined_df = df.join(
        roots_df.select("node", "root").toDF(column, "new_label"), column, "left"
    )
    return joined_df.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def compose_roots(roots_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Compose two node-to-root mappings, applying ``roots_df`` first and then ``merges_df``."""
    return relabel_nodes(roots_df, "root", merges_df).unionByName(merges_df)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    no_self_loops_df = edges_df.filter(F.col("a") != F.col("b"))
    return no_self_loops_df.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )


def _compress_paths(
    parents_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    while True:
        compressed_df = relabel_nodes(parents_df, "root", parents_df).withColumn(
            "before", F.col("root")
        )
        compressed_df = checkpoint(relabel_nodes(compressed_df, "root", parents_df))
        parents_df = compressed_df.drop("before")
        if compressed_df.filter(F.col("root") != F.col("before")).isEmpty():
            return parents_df
