"""Cluster 64-bit fingerprints into connected components by Hamming distance.

Each fingerprint is indexed in a few buckets and probes a few, so two close ones always collide.
Many near-duplicates in one bucket would produce a quadratic number of pairs. To avoid this, the
members of a hot bucket are first linked to their neighbours in sort order, which merges most of
them into one group. The full search then skips intra-group pairs, as they add no connectivity.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.graph import find_roots, compose_roots, relabel_nodes
from tallyhouse.llm.passes import ALL_KEYS, KeyPartition
from tallyhouse.operators.skew import shuffle_partitions
from tallyhouse.sources.folders import Scratch

# A bucket is hot when its size exceeds this base count plus this multiple of its expected size.
_CROWD, _CROWD_OVER_CHANCE = 32, 4
_RESIDENTS_PER_LANE = 250


@dataclass(frozen=True)
class BucketingScheme:
    """Index and probe bucket IDs, as array expressions over ``fingerprint``.

    If two fingerprints differ by at most ``max_distance`` bits, the probe buckets (``visits``) of
    each include one of the other's index buckets (``homes``).
    ``chance_load`` is the expected bucket size for random fingerprints.
    """

    homes: Column
    visits: Column
    max_distance: int
    chance_load: float

    def are_close(self, left: Column, right: Column) -> Column:
        """Check whether two fingerprints differ by at most ``max_distance`` bits."""
        return F.bit_count(left.bitwiseXOR(right)) <= self.max_distance


def cluster_fingerprints(
    items: DataFrame,
    buckets: BucketingScheme,
    scratch: Scratch,
    verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Cluster items, each a unique ``node`` with a ``fingerprint``, and return their roots.

    ``verify`` takes distinct candidate pairs ``a``, ``b`` and returns those to keep as edges.
    The result equals :func:`~tallyhouse.llm.graph.find_roots` applied to all edges.
    """
    indexed = items.select(
        "node", "fingerprint", F.explode(buckets.homes).alias("bucket")
    )
    bucket_size = F.col("count")
    num_partitions = shuffle_partitions(items.sparkSession)
    num_salts = F.least(
        F.ceil(bucket_size / _RESIDENTS_PER_LANE), F.lit(num_partitions)
    )
    hot_buckets = scratch.keep(
        indexed.groupBy("bucket")
        .count()
        .filter(bucket_size > _CROWD + _CROWD_OVER_CHANCE * buckets.chance_load)
        .select("bucket", num_salts.alias("lanes"))
    )
    hot_rows = scratch.keep(indexed.join(hot_buckets, "bucket"))
    initial_roots = find_roots(
        verify(_find_sorted_neighbour_pairs(hot_rows, buckets)), scratch
    )

    dominant_groups = scratch.keep(
        find_dominant_groups(with_group(hot_rows, initial_roots))
    )
    edges = verify(
        find_cross_group_pairs(
            with_group(items, initial_roots), dominant_groups, buckets
        )
    )
    return merge_links(initial_roots, edges, scratch)


def with_group(items: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the root of each ``node`` as its ``group``."""
    return relabel_nodes(items.withColumn("group", F.col("node")), "group", roots)


def merge_links(roots: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the updated component roots after adding the edges ``a``, ``b``."""
    new_roots = find_roots(
        relabel_nodes(relabel_nodes(edges, "a", roots), "b", roots), scratch
    )
    return scratch.keep(compose_roots(roots, new_roots))


def find_dominant_groups(hot_rows: DataFrame) -> DataFrame:
    """Return each ``bucket`` with its salt count (``lanes``) and largest group (``leader``).

    ``copies`` is the number of salted rows :func:`find_cross_group_pairs` generates for the
    bucket's members, assuming they also probe it.
    """
    group_sizes = hot_rows.groupBy("bucket", "lanes", "group").count()
    dominant_count = F.max("count")
    other_count = F.sum("count") - F.max("count")
    return group_sizes.groupBy("bucket", "lanes").agg(
        F.max_by("group", "count").alias("leader"),
        (2 * dominant_count + (2 * F.col("lanes") + 1) * other_count).alias("copies"),
    )


def _find_sorted_neighbour_pairs(
    hot_rows: DataFrame, buckets: BucketingScheme
) -> DataFrame:
    """Find close pairs that are adjacent when sorted by either of two bit rotations."""
    rotation = F.pmod(F.xxhash64("bucket"), F.lit(32)).cast("int")
    rotated = F.expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    salt = F.pmod(F.xxhash64("node", "turn"), F.col("lanes"))
    window = Window.partitionBy("bucket", "turn", salt).orderBy(rotated, "node")
    is_close = buckets.are_close(
        F.col("fingerprint"), F.lag("fingerprint").over(window)
    )
    return (
        hot_rows.withColumn("turn", F.explode(F.array(rotation, rotation + 32)))
        .select(
            "node",
            F.lag("node").over(window).alias("before"),
            is_close.alias("is_close"),
        )
        .filter("is_close")
        .select(
            F.least("node", "before").alias("a"),
            F.greatest("node", "before").alias("b"),
        )
        .distinct()
    )


def find_cross_group_pairs(
    items: DataFrame,
    dominant_groups: DataFrame,
    buckets: BucketingScheme,
    key_partition: KeyPartition = ALL_KEYS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Find close pairs from different groups, optionally within one partition of the join keys.

    Spark sizes tasks by bytes. Set ``num_partitions`` to fix the task count when comparisons are
    expensive.
    """
    probe_side, index_side = (
        side.select("seat", "node", "fingerprint", "group")
        for side in salt_join_sides(items, dominant_groups, buckets, key_partition)
    )
    if num_partitions:
        probe_side, index_side = (
            side.repartition(num_partitions, "seat")
            for side in (probe_side, index_side)
        )
    is_cross_group = (F.col("a") < F.col("b")) & (F.col("a_group") != F.col("b_group"))
    return (
        probe_side.toDF("seat", "a", "a_print", "a_group")
        .join(index_side.toDF("seat", "b", "b_print", "b_group").hint("merge"), "seat")
        .filter(is_cross_group & buckets.are_close(F.col("a_print"), F.col("b_print")))
        .select("a", "b")
        .distinct()
    )


def salt_join_sides(
    items: DataFrame,
    dominant_groups: DataFrame,
    buckets: BucketingScheme,
    key_partition: KeyPartition,
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and index sides of a self-join on the salted key ``seat``.

    Hot buckets are salted so that the dominant group is never compared with itself. Indexed rows
    are hashed across the non-negative salts, which the other groups probe. Probe rows of the
    dominant group are hashed across the negative salts, where only the other groups are indexed.
    """
    num_salts = F.col("lanes")
    salt = F.pmod(F.xxhash64("node"), "lanes")

    def salt_side(
        bucket_ids: Column, dominant_salts: Column, other_salts: Column
    ) -> DataFrame:
        is_dominant = F.col("group") == F.col("leader")
        salts = (
            F.when(num_salts.isNull(), F.lit([0]))
            .when(is_dominant, dominant_salts)
            .otherwise(other_salts)
        )
        return (
            items.withColumn("bucket", F.explode(bucket_ids))
            .join(dominant_groups, "bucket", "left")
            .withColumn("lane", F.explode(salts))
            .withColumn("seat", F.xxhash64("bucket", "lane"))
            .filter(key_partition.holds("seat"))
        )

    negative_salts = F.sequence(-num_salts, F.lit(-1))
    non_negative_salts = F.sequence(F.lit(0), num_salts - 1)
    index_side = salt_side(
        buckets.homes, F.array(salt), F.array_append(negative_salts, salt)
    )
    probe_side = salt_side(
        buckets.visits, F.array(salt - num_salts), non_negative_salts
    )
    return probe_side, index_side
