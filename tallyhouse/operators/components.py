"""Connected components of nodes that share link values, directly or transitively.

Links are never expanded into all pairs: each node gets one edge to the link's smallest node.
The graph is then contracted until no edges remain. Each iteration merges every node into the
neighbour with the best random priority, removing a constant fraction of the nodes regardless of
topology (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). This
takes a logarithmic number of iterations, each on a smaller graph.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup_join, materialize_if_large
from tallyhouse.sources.folders import Scratch, materialize


def star_edges(links: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all ``node``s with the same non-null ``link``."""
    links = materialize_if_large(links).dropna()
    bounds = links.groupBy("link").agg(
        F.min("node").alias("b"), F.max("node").alias("last")
    )
    centres = materialize_if_large(
        bounds.where(F.col("b") != F.col("last")).select("link", "b")
    )
    return lookup_join(links, centres, ["link"], "inner").select(
        F.col("node").alias("a"), "b"
    )


def assign_clusters(
    items: DataFrame, edges: DataFrame, label: str = "node"
) -> DataFrame:
    """Add ``cluster`` (the minimum label in each connected component) and ``cluster_size``.

    ``items`` has one row per ``node``, a string ID referenced by edge columns ``a`` and ``b``.
    Items without edges form singleton clusters and are excluded from the iterations.
    """
    members = connected_components(edges)
    labelled = (
        members
        if label == "node"
        else members.join(items.select("node", label), "node")
    )
    clusters = labelled.groupBy("component").agg(
        F.min(label).alias("cluster"), F.count("*").alias("cluster_size")
    )
    assignments = lookup_join(members, clusters, ["component"]).drop("component")
    return items.join(assignments, "node", "left").withColumns(
        {
            "cluster": F.coalesce("cluster", label),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` ID of each ``node`` that has an edge to another node."""
    with Scratch(edges.sparkSession) as scratch:
        merges = []
        for seed in count():
            edges = scratch.keep(_contract_to_stars(edges, seed))
            if merges and edges.isEmpty():
                return materialize(_compose_merges(merges, scratch))
            merges.append(scratch.keep(_best_neighbours(edges, seed)))
            # Only centres can be hot keys: a node appears as a leaf at most once per batch.
            relabelled = _rename(edges, "b", merges[-1]).withColumnRenamed("a", "node")
            edges = relabelled.join(merges[-1], "node").select(
                F.col("component").alias("a"), "b"
            )


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each component within an Arrow batch with a star, preserving connectivity.

    Edges point from a leaf ``a`` to the centre ``b``. The centre is the node with the best
    priority (lowest hash), so an entire chain can merge in one iteration.
    """

    def build_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = np.concatenate([batch["a"], batch["b"]])
            priority_order = np.argsort(
                np.concatenate([batch["a_priority"], batch["b_priority"]])
            )
            nodes = pd.Index(pd.unique(endpoints[priority_order]))
            a, b = np.split(nodes.get_indexer(endpoints), 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = root != np.arange(len(nodes))
            yield pd.DataFrame({"a": nodes[is_leaf], "b": nodes[root[is_leaf]]})

    oriented = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    distinct_edges = oriented.where(F.col("a") != F.col("b")).distinct()
    priorities = {
        f"{column}_priority": F.xxhash64(F.lit(seed), column) for column in ("a", "b")
    }
    return distinct_edges.withColumns(priorities).mapInPandas(
        build_stars, "a string, b string"
    )


def _best_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("priority"),
            F.col(column).alias("node"),
        )
        for column in ("a", "b")
    ]
    candidates = edges.select(F.explode(F.array("a", "b")), F.least(*ranked)).toDF(
        "node", "best"
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _rename(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with the IDs of the nodes they were merged into."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    renamed = lookup_join(df, targets, [column]).withColumn(
        column, F.coalesce("_target", column)
    )
    return renamed.select(*df.columns)


def _compose_merges(merges: list[DataFrame], scratch: Scratch) -> DataFrame:
    """Map each node to its final component, composing merges from the last (smallest) backwards."""
    first, *remaining = merges
    if not remaining:
        return first
    composed = remaining.pop()
    for mapping in reversed(remaining):
        composed = scratch.keep(_rename(mapping, "component", composed))
    return _rename(first, "component", composed)
