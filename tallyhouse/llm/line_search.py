"""Candidate pair generation for fuzzy line matching by edit distance.

Lines shorter than 15 characters are bucketed by their variants with up to two characters deleted.
At a similarity threshold of 0.8 or more, this finds every matching pair.

Longer lines are bucketed with MinHash LSH over byte n-grams. An edit only changes the n-grams that
overlap it, so near-duplicates share many. This search is probabilistic: it rarely misses lines that
share half their n-grams, but often misses those that share under a quarter, as when nearly every
word has a typo.

Random band collisions grow quadratically with corpus size. Each line's signature is therefore sent
to every bucket it shares with a line of compatible length, so false positives are filtered within
the bucket and never shuffled. Candidate pairs are materialized only for small buckets, in batches.

Lines that only share a passage create hot buckets, where only edit distance can tell them apart.
Their text is sent with the signature and compared within the bucket. Runtime is proportional to
the number of pairs, but only matching pairs are ever shuffled or stored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce
from itertools import zip_longest
from operator import or_
from random import Random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.graph import find_roots, relabel_nodes
from tallyhouse.llm.hamming import (
    BucketingScheme,
    find_cross_group_pairs,
    salt_join_sides,
    find_dominant_groups,
    with_group,
    merge_links,
)
from tallyhouse.llm.passes import Passes, KeyPartition, total
from tallyhouse.operators.skew import shuffle_partitions
from tallyhouse.sources.folders import PartitionedTempTable, Scratch

# Minimum length of a pair's longer line -> n-gram bytes. Long lines share short n-grams by chance.
_GRAM_SIZES = {15: 5, 60: 6, 150: 8}
_SIGNATURE_COLUMNS = [f"hashes_{gram_size}" for gram_size in _GRAM_SIZES.values()]

_NUM_HASHES = 64
_MULTIPLIERS = Random(0).sample(range(1, 2**32, 2), _NUM_HASHES)

# Updating a min aggregate costs more than hashing, so each update covers several n-grams.
_GRAMS_PER_ROW = 8

# One band starts at each MinHash. With these offsets, no two bands share more than one MinHash.
_BAND_STEPS = (0, 1, 3)

# Band collisions between lines that share fewer MinHashes are treated as false positives.
_MIN_COMMON_HASHES = 10

# Before the full search, neighbours are linked in every nth band and in buckets above this size.
_EARLY_BAND_STEP, _CROWD = 8, 32
_RESIDENTS_PER_LANE = 1_000

# Text comparison across all hot buckets is split into this many similar-sized slices per core.
_SALTS_PER_CORE = 4

# Estimated shuffle bytes for a signature, a bare bucket membership and a line's deletion variants.
SKETCH_BYTES = 170
_RESIDENT_BYTES = 16
_DELETIONS_BYTES = 3_000

# Estimated bytes on disk per candidate pair during verification.
_PAIR_BYTES = 32


@dataclass(frozen=True)
class _LineBuckets(BucketingScheme):
    """Bucketing scheme whose ``fingerprint`` is a struct of line length and MinHash signatures."""

    min_similarity: float

    def are_close(self, left: Column, right: Column) -> Column:
        """Check for compatible lengths and, unless both lines are short, enough shared hashes."""
        max_length = F.greatest(left["length"], right["length"])
        compatible = _lengths_compatible(
            left["length"], right["length"], self.min_similarity
        )
        overlaps = [
            F.size(F.array_intersect(left[name], right[name]))
            for name in _SIGNATURE_COLUMNS
        ]
        overlap_checks = [count >= _MIN_COMMON_HASHES for count in overlaps]
        return compatible & reduce(or_, overlap_checks, max_length < min(_GRAM_SIZES))


@dataclass(frozen=True)
class _TextBuckets(_LineBuckets):
    """Bucketing scheme whose ``fingerprint`` also has ``line``, ``crowds`` and ``bucket``."""

    are_similar: Callable[[Column, Column], Column]

    def are_close(self, left: Column, right: Column) -> Column:
        """Check whether two lines match, comparing them in only one of their shared hot buckets."""
        shared_buckets = F.array_intersect(left["crowds"], right["crowds"])
        bucket_index = F.pmod(
            left["length"] + right["length"],
            F.greatest(F.size(shared_buckets), F.lit(1)),
        )
        return (
            _lengths_compatible(left["length"], right["length"], self.min_similarity)
            & (F.get(shared_buckets, bucket_index) == left["bucket"])
            & super().are_close(left, right)
            & self.are_similar(left["line"], right["line"])
        )


def max_edit_distance(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance for a match, given the length of the longer line."""
    return (length * F.lit(1 - Decimal(str(min_similarity)))).cast("int")


def link_similar_lines(
    lines: DataFrame,
    min_similarity: float,
    passes: Passes,
    scratch: Scratch,
    verify: Callable[[DataFrame], DataFrame],
    are_similar: Callable[[Column, Column], Column],
) -> DataFrame:
    """Cluster similar lines, given rows with a unique ``node``, a ``line`` and its ``length``.

    Each line is compared with one neighbour, then its other neighbours, then all other candidates.
    Pairs that are already connected are skipped, so each near-duplicate costs about one comparison.
    See :func:`~tallyhouse.llm.hamming.cluster_fingerprints` for ``verify`` and the return value.
    ``are_similar`` applies the same check as ``verify`` to the texts of a single pair.
    """
    buckets = _LineBuckets(F.array("bucket"), F.array("bucket"), 0, 0, min_similarity)
    sized_lines = _with_gram_sizes(lines, min_similarity)
    count = sized_lines.count()
    partitions = passes.shares(2 * SKETCH_BYTES * count)
    short = lines.filter(F.col("length") < min(_GRAM_SIZES))
    # Signatures take as much space as the lines, so each step overwrites them instead of copying.
    with PartitionedTempTable(scratch) as items:
        for partition in partitions:
            items.add(_min_hashes(sized_lines.filter(partition.holds("node"))))
        with PartitionedTempTable(scratch) as membership_table:
            for members in _bucket_members_by_pass(
                items.scan(), count, short, min_similarity, passes
            ):
                membership_table.add(_candidate_memberships(members, min_similarity))
            memberships = membership_table.scan()
            conditions = (
                _is_early(),
                ~_is_hot_bucket(),
                _is_hot_bucket() & ~_is_salted(),
                _is_salted(),
            )
            n_early, n_small, n_unsalted, n_salted = memberships.agg(
                *map(F.count_if, conditions)
            ).first()
            items.rewrite(
                lambda signatures, i: _candidate_items(
                    signatures, short, memberships, partitions[i]
                )
            )

        neighbours = _neighbours(items.scan(), n_early, buckets, passes, scratch)
        initial_pairs = _canonicalize_pairs(
            neighbours.groupBy("b").agg(F.min("a").alias("a"))
        )
        roots = find_roots(verify(initial_pairs), scratch)
        neighbour_pairs = _canonicalize_pairs(neighbours)
        roots = merge_links(
            roots,
            verify(
                _filter_unconnected_pairs(
                    neighbour_pairs.subtract(initial_pairs), roots
                )
            ),
            scratch,
        )

        items.rewrite(lambda part, _: with_group(part, roots))
        candidate_pairs = _pairs_in_small_buckets(
            items.scan(), n_small, buckets, passes
        )
        batches = passes.batches(scratch, candidate_pairs, _PAIR_BYTES)
        links = [verify(pairs.subtract(neighbour_pairs)) for pairs in batches]

        if n_unsalted or n_salted:
            with PartitionedTempTable(scratch) as candidates:
                for hot_members in _hot_bucket_candidates(
                    items.scan(), n_unsalted, n_salted, buckets, passes, scratch
                ):
                    candidates.add(_collect_buckets_per_node(hot_members))
                text_buckets = _TextBuckets(**vars(buckets), are_similar=are_similar)
                links.append(
                    _links_in_hot_buckets(
                        candidates.scan(), lines, text_buckets, passes, scratch
                    )
                )
    return merge_links(roots, reduce(DataFrame.union, links), scratch)


def _lengths_compatible(left: Column, right: Column, min_similarity: float) -> Column:
    return F.abs(left - right) <= max_edit_distance(
        F.greatest(left, right), min_similarity
    )


def _with_gram_sizes(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Explode each line by the n-gram ``kind`` and ``size`` it or a longer match would use."""
    length, kinds = F.col("length"), []
    for kind, (start, end) in enumerate(
        zip_longest(_GRAM_SIZES, list(_GRAM_SIZES)[1:])
    ):
        long_enough = length >= start - max_edit_distance(F.lit(start), min_similarity)
        kinds.append(F.when(long_enough & (length < end) if end else long_enough, kind))
    return (
        lines.withColumn("kind", F.explode(F.array(*kinds)))
        .filter(F.isnotnull("kind"))
        .withColumn("size", F.get(F.lit(list(_GRAM_SIZES.values())), "kind"))
    )


def _min_hashes(lines: DataFrame) -> DataFrame:
    """Compute a signature per line and n-gram size, keeping the low 16 bits of each MinHash."""
    padded = F.concat(F.lit("  "), "line", F.lit("  ")).cast("binary")
    gram_size = F.col("size")
    last_start = F.length("bytes") - gram_size + 1
    ngrams = [
        F.substring("bytes", F.least(F.col("at") + offset, last_start), gram_size)
        for offset in range(_GRAMS_PER_ROW)
    ]
    # Truncate hashes to 31 bits so the products cannot overflow.
    hashes = {
        f"hash_{n}": F.shiftrightunsigned(F.xxhash64(g), 33)
        for n, g in enumerate(ngrams)
    }
    products = [
        ", ".join(f"({name} * {multiplier}) & {2**32 - 1}" for name in hashes)
        for multiplier in _MULTIPLIERS
    ]
    min_hashes = [F.expr(f"min(least({args}))") for args in products]
    low_bits = F.transform(
        F.array(*min_hashes), lambda x: x.bitwiseAND(2**16 - 1) - 2**15
    )
    return (
        lines.select("node", "length", "kind", "size", padded.alias("bytes"))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(1), last_start, F.lit(_GRAMS_PER_ROW)))
        )
        .withColumns(hashes)
        .groupBy("node", "length", "kind")
        .agg(low_bits.cast("array<smallint>").alias("hashes"))
    )


def _bucket_members_by_pass(
    signatures: DataFrame,
    count: int,
    short: DataFrame,
    min_similarity: float,
    passes: Passes,
) -> Iterator[DataFrame]:
    """Yield ``node`` to ``bucket`` assignments per pass, for ``count`` signatures and short lines.

    Bands are numbered consecutively across n-gram sizes.
    """
    band = F.col("kind") * _NUM_HASHES + F.col("start")
    bucket = _band_bucket(F.col("hashes"), band).alias("bucket")
    for partition in passes.shares(
        _RESIDENT_BYTES * _NUM_HASHES * count, most=_NUM_HASHES
    ):
        starts = F.lit(list(range(partition.number, _NUM_HASHES, partition.count)))
        yield signatures.withColumn("start", F.explode(starts)).select(
            "node", "length", bucket
        )
    for partition in passes.shares(_DELETIONS_BYTES * short.count()):
        yield _deletion_buckets(short, min_similarity).filter(partition.holds("bucket"))


def _band_bucket(hashes: Column, band: Column) -> Column:
    """Pack the band number and its 16-bit MinHashes into a bucket id."""
    bucket = band.cast("long")
    for offset in _BAND_STEPS:
        bucket = (
            F.shiftleft(bucket, 16)
            + F.get(hashes, (band + offset) % _NUM_HASHES)
            + 2**15
        )
    return bucket


def _deletion_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Bucket lines by their deletion variants.

    Similar lines share a subsequence that each can reach within its own edit budget. These bucket
    ids are negative, unlike those of LSH bands.
    """
    line = F.col("line")
    max_edits = max_edit_distance(F.col("length"), min_similarity)
    # The position past the end deletes nothing, which keeps the original line.
    positions = F.sequence(F.lit(1), F.length(line) + 1)
    deletions = F.transform(positions, lambda pos: F.overlay(line, F.lit(""), pos, 1))
    for n_deleted in range(2):
        variants = F.when(max_edits > n_deleted, deletions).otherwise(F.array(line))
        lines = lines.select("node", "length", F.explode(variants).alias("line"))
    bucket = F.xxhash64(line).bitwiseOR(-(2**63)).alias("bucket")
    return lines.select("node", "length", bucket).distinct()


def _candidate_memberships(members: DataFrame, min_similarity: float) -> DataFrame:
    """Keep memberships whose bucket contains another line of compatible length.

    ``lanes`` is the salt count: at least 1 for hot buckets, otherwise 0. For LSH buckets, ``key``
    stores only the band number, since the rest can be rebuilt from the signature.
    """
    bucket, size = F.col("bucket"), F.col("size")
    n_partitions = shuffle_partitions(members.sparkSession)
    key = F.when(bucket < 0, bucket).otherwise(
        F.shiftright(bucket, 16 * len(_BAND_STEPS))
    )
    n_salts = F.when(
        size > _CROWD, F.least(F.ceil(size / _RESIDENTS_PER_LANE), F.lit(n_partitions))
    )
    # Checking adjacent rows is enough: if any length is compatible, so is the nearest on that side.
    window = Window.partitionBy("bucket").orderBy("length")
    prev_compatible, next_compatible = (
        _lengths_compatible(
            F.col("length"), offset_fn("length").over(window), min_similarity
        )
        for offset_fn in (F.lag, F.lead)
    )
    return (
        members.withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
        .filter(size > 1)
        .withColumn("fits", prev_compatible | next_compatible)
        .filter("fits")
        .select("node", key.alias("key"), n_salts.otherwise(0).alias("lanes"))
        # Larger corpora have fewer singleton buckets to drop. Cluster by node to compress well.
        .repartition(F.shiftright("node", 10))
        .sortWithinPartitions("node")
    )


def _is_early() -> Column:
    return (F.col("key") % _EARLY_BAND_STEP == 0) | _is_hot_bucket()


def _is_hot_bucket() -> Column:
    return F.col("lanes") > 0


def _is_salted() -> Column:
    return F.col("lanes") > 1


def _candidate_items(
    signatures: DataFrame,
    short: DataFrame,
    memberships: DataFrame,
    partition: KeyPartition,
) -> DataFrame:
    """Collect ``fingerprint`` and memberships (``seats``) for each ``node`` sharing a bucket."""
    tables = [signatures, short.select("node", "length"), memberships]
    membership_list = F.collect_list(
        F.when(F.isnotnull("key"), F.struct("key", "lanes"))
    )
    hashes = [
        F.first(F.when(F.col("kind") == kind, F.col("hashes")), ignorenulls=True).alias(
            name
        )
        for kind, name in enumerate(_SIGNATURE_COLUMNS)
    ]
    fingerprint = F.struct(F.max("length").alias("length"), *hashes)
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
        .filter(partition.holds("node"))
        .groupBy("node")
        .agg(membership_list.alias("seats"), fingerprint.alias("fingerprint"))
        .filter(F.size("seats") > 0)
    )


def _explode_memberships(items: DataFrame, partition: KeyPartition) -> DataFrame:
    """Return one row per bucket membership, with its ``key``, ``lanes`` and ``bucket``."""
    exploded = items.select("*", F.inline("seats")).drop("seats")
    return exploded.filter(partition.holds("key")).withColumn(
        "bucket", _bucket(F.col("key"))
    )


def _bucket(key: Column) -> Column:
    """Rebuild the bucket id from a membership key and the item's fingerprint."""
    bucket = F.when(key < 0, key)
    for kind, name in enumerate(_SIGNATURE_COLUMNS, start=1):
        hashes = F.col("fingerprint")[name]
        bucket = bucket.when(
            key < kind * _NUM_HASHES, _band_bucket(hashes, key.cast("int"))
        )
    return bucket


def _neighbours(
    items: DataFrame,
    n_memberships: int,
    buckets: BucketingScheme,
    passes: Passes,
    scratch: Scratch,
) -> DataFrame:
    """Find candidate pairs where ``b`` follows ``a`` by length in an early band or hot bucket."""
    salt = F.pmod(F.xxhash64("node", "bucket"), F.greatest("lanes", F.lit(1)))
    window = Window.partitionBy("bucket", salt).orderBy("fingerprint.length", "node")
    lag_columns = {
        "a": F.lag("node").over(window),
        "before": F.lag("fingerprint").over(window),
    }

    def find_adjacent_pairs(partition: KeyPartition) -> DataFrame:
        return (
            _explode_memberships(items, partition)
            .filter(_is_early())
            .withColumns(lag_columns)
            .filter(buckets.are_close(F.col("fingerprint"), F.col("before")))
            .select("a", F.col("node").alias("b"))
            .distinct()
        )

    return passes.keep(
        scratch, SKETCH_BYTES * n_memberships, find_adjacent_pairs, most=_NUM_HASHES
    )


def _pairs_in_small_buckets(
    items: DataFrame, n_memberships: int, buckets: BucketingScheme, passes: Passes
) -> Iterator[DataFrame]:
    """Yield, per pass, cross-group candidate pairs that share a small bucket but no hot bucket."""
    hot_memberships = F.filter("seats", lambda m: m["lanes"] > 0)
    items = items.withColumn(
        "crowds", F.transform(hot_memberships, lambda m: _bucket(m["key"]))
    )
    is_eligible = (F.col("a") < F.col("b")) & (F.col("a_group") != F.col("b_group"))
    is_eligible &= ~F.arrays_overlap("a_crowds", "b_crowds")
    for partition in passes.shares(SKETCH_BYTES * n_memberships, most=_NUM_HASHES):
        members = _explode_memberships(items, partition).filter(~_is_hot_bucket())
        members = members.select("bucket", "node", "fingerprint", "group", "crowds")
        right = members.toDF("bucket", "b", "b_print", "b_group", "b_crowds")
        yield (
            members.toDF("bucket", "a", "a_print", "a_group", "a_crowds")
            .join(right.hint("merge"), "bucket")
            .filter(is_eligible & buckets.are_close(F.col("a_print"), F.col("b_print")))
            .select("a", "b")
            .distinct()
        )


def _hot_bucket_candidates(
    items: DataFrame,
    n_unsalted: int,
    n_salted: int,
    buckets: BucketingScheme,
    passes: Passes,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield, per pass, hot bucket members with a cross-group candidate match in the same bucket.

    ``n_unsalted`` and ``n_salted`` count the memberships in unsalted and salted hot buckets. Salted
    memberships are replicated to every salt and may need several passes.
    """

    def filter_cross_group_matches(
        left: DataFrame, right: DataFrame, join_key: str
    ) -> DataFrame:
        prefixed = right.toDF(*[f"other_{name}" for name in right.columns])
        condition = (F.col(join_key) == F.col(f"other_{join_key}")) & (
            F.col("group") != F.col("other_group")
        )
        is_close = buckets.are_close(F.col("fingerprint"), F.col("other_fingerprint"))
        return left.join(prefixed.hint("merge"), condition & is_close, "semi")

    for partition in (
        passes.shares(2 * SKETCH_BYTES * n_unsalted, most=_NUM_HASHES)
        if n_unsalted
        else []
    ):
        members = _explode_memberships(items, partition).filter(
            _is_hot_bucket() & ~_is_salted()
        )
        yield filter_cross_group_matches(members, members, "bucket")
    for partition in (
        passes.shares(2 * SKETCH_BYTES * n_salted, most=_NUM_HASHES) if n_salted else []
    ):
        members = _explode_memberships(items, partition).filter(_is_salted())
        dominant_groups = scratch.keep(find_dominant_groups(members))
        for salt_partition in passes.shares(
            SKETCH_BYTES * total(dominant_groups, F.col("copies"))
        ):
            yield filter_cross_group_matches(
                *salt_join_sides(
                    members.drop("lanes"), dominant_groups, buckets, salt_partition
                ),
                "seat",
            )


def _collect_buckets_per_node(members: DataFrame) -> DataFrame:
    """Aggregate to one row per ``node``, with its sorted bucket ids in ``crowds``."""
    bucket_ids = F.sort_array(F.collect_set("bucket")).alias("crowds")
    node_columns = [F.first(name).alias(name) for name in ("fingerprint", "group")]
    return members.groupBy("node").agg(*node_columns, bucket_ids)


def _links_in_hot_buckets(
    candidates: DataFrame,
    lines: DataFrame,
    buckets: _TextBuckets,
    passes: Passes,
    scratch: Scratch,
) -> DataFrame:
    """Find similar cross-group pairs among candidates that share a hot bucket."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.explode("crowds"))

    def join_line_text(partition: KeyPartition) -> DataFrame:
        batch = candidates.filter(partition.holds("node"))
        batch_lines = lines.filter(partition.holds("node")).join(
            batch.select("node"), "node", "semi"
        )
        return _collect_buckets_per_node(explode_buckets(batch)).join(
            batch_lines.select("node", "line"), "node"
        )

    fingerprint = F.col("fingerprint")
    for name in ("line", "crowds", "bucket"):
        fingerprint = fingerprint.withField(name, F.col(name))
    links = PartitionedTempTable(scratch)
    n_partitions = shuffle_partitions(lines.sparkSession)
    with scratch.nested() as nested_scratch:
        members = explode_buckets(
            passes.keep(nested_scratch, total(lines, F.col("length")), join_line_text)
        )
        bucket_stats = _estimate_bucket_salts(members, nested_scratch)
        dominant_groups = find_dominant_groups(members.join(bucket_stats, "bucket"))
        dominant_groups = nested_scratch.keep(
            dominant_groups.join(bucket_stats.drop("lanes"), "bucket")
        )
        items = members.select(
            "node", "group", "bucket", fingerprint.alias("fingerprint")
        )
        for salt_partition in passes.shares(
            total(dominant_groups, F.col("copies") * F.col("bytes"))
        ):
            links.add(
                find_cross_group_pairs(
                    items, dominant_groups, buckets, salt_partition, n_partitions
                )
            )
    return links.scan()


def _estimate_bucket_salts(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Estimate the salt count (``lanes``) and mean row ``bytes``, text included, per ``bucket``.

    The cost of comparing two lines is roughly the product of their lengths.
    """
    row_bytes = SKETCH_BYTES + F.octet_length("line") + 8 * F.size("crowds")
    total_length = F.sum("fingerprint.length").cast("double").alias("length")
    cost = F.sum("length") * (F.sum("length") - F.max("length"))
    bucket_stats = scratch.keep(
        members.groupBy("bucket", "group")
        .agg(total_length, F.sum(row_bytes).alias("bytes"), F.count("*").alias("count"))
        .groupBy("bucket")
        .agg(cost.alias("work"), F.ceil(F.sum("bytes") / F.sum("count")).alias("bytes"))
    )
    target_salts = (
        _SALTS_PER_CORE * members.sparkSession.sparkContext.defaultParallelism
    )
    n_salts = (
        F.floor(F.col("work") * target_salts / (total(bucket_stats, F.col("work")) + 1))
        + 1
    )
    return bucket_stats.select("bucket", n_salts.alias("lanes"), "bytes")


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _filter_unconnected_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = relabel_nodes(
            pairs.withColumn(f"{side}_group", F.col(side)), f"{side}_group", roots
        )
    return pairs.filter(F.col("a_group") != F.col("b_group")).select("a", "b")
