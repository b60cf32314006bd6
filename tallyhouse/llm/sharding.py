"""Uniformly shuffle rows into exactly sized shards using only built-in Spark functions.

Hash partitioning gives only roughly equal shards, and exact sizes would normally need a global
sort. Instead, a communication matrix specifies how many rows each partition sends to each shard.
It is sampled from the distribution induced by a uniform permutation (Gustedt, "Randomized
permutations in a coarse grained parallel environment", 2003). Senders permute their rows and assign
them to shards using the matrix, the rows are shuffled once, and receivers permute them again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import get_unused_column_name
from tallyhouse.llm.hypergeometric import sample_counts
from tallyhouse.operators.skew import lookup_join, shuffle_partitions
from tallyhouse.sources.folders import Scratch, materialize

# The low bits of monotonically_increasing_id hold the row index within a partition.
_ROW_MASK = 2**33 - 1
_PARTS_PER_TASK = 8


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row, with the larger shards first, and all such assignments
    are equally likely. Row values are never inspected, so nulls, long texts and duplicate rows are
    treated like any others. The result is deterministic for a given seed and input partitions.

    The permuted partitions are materialized before they are counted, so the matrix stays
    consistent with them even if the input is non-deterministic or tasks are retried.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    base_names = ("sender", "rank", "ends", "receiver", "key", "part", "offset")
    sender, rank, ends, shard, sort_key, bucket, offset = temp_columns = [
        get_unused_column_name(df, x) for x in base_names
    ]

    row_id = F.monotonically_increasing_id()
    permuted_df = materialize(
        df.withColumn(rank, F.xxhash64(F.lit(seed), row_id))
        .sortWithinPartitions(rank)
        .withColumns(
            {sender: F.spark_partition_id(), rank: row_id.bitwiseAND(_ROW_MASK)}
        )
    )
    partition_sizes = permuted_df.groupBy(sender).count().toDF("sender", "size")
    matrix = communication_matrix(partition_sizes, num_shards, seed)
    prefix_sums = F.aggregate(
        "counts",
        F.array(F.lit(0).cast("long")),
        lambda acc, count: F.array_append(acc, F.element_at(acc, -1) + count),
    )
    shard_bounds = materialize(
        matrix.select(F.col("sender").alias(sender), prefix_sums.alias(ends))
    )

    # Split each shard into buckets by the leading bits of the second permutation's sort key.
    buckets_per_shard = (
        _PARTS_PER_TASK * shuffle_partitions(df.sparkSession) // num_shards
    )
    assigned_df = (
        lookup_join(permuted_df, shard_bounds, [sender], "inner")
        .withColumn(shard, F.size(F.filter(ends, lambda end: end <= F.col(rank))) - 1)
        .withColumn(sort_key, F.xxhash64(F.lit(seed), sender, rank))
        .withColumn(
            bucket, F.shiftright(sort_key, 64 - max(buckets_per_shard.bit_length(), 1))
        )
    )
    running_total = F.sum("count").over(Window.partitionBy(shard).orderBy(bucket))
    bucket_sizes = assigned_df.groupBy(shard, bucket).count()
    bucket_offsets = materialize(
        bucket_sizes.select(
            shard, bucket, (running_total - F.col("count")).alias(offset)
        )
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(shard, bucket).orderBy(sort_key, sender, rank)
    )
    ranked_df = assigned_df.withColumn(rank, rank_in_bucket - 1).join(
        bucket_offsets, [shard, bucket]
    )
    output_columns = {"shard": F.col(shard), "slot": F.col(offset) + F.col(rank)}
    return ranked_df.withColumns(output_columns).drop(*temp_columns)


def communication_matrix(
    partition_sizes: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Sample the per-shard row ``counts`` for each ``sender`` partition of a given ``size``.

    A multivariate hypergeometric draw splits the shard sizes between the lower and upper half of
    the senders, then recursively within each half. The draws at each level run in parallel, and
    the matrix is never collected on a single node.
    """
    spark = partition_sizes.sparkSession
    with Scratch(spark) as scratch:
        partition_sizes = scratch.keep(partition_sizes)
        total_rows, max_sender = (
            value or 0
            for value in partition_sizes.agg(F.sum("size"), F.max("sender")).first()
        )
        base_size, remainder = divmod(total_rows, num_shards)
        shard_sizes = F.concat(
            F.array_repeat(F.lit(base_size + 1), remainder),
            F.array_repeat(F.lit(base_size), num_shards - remainder),
        )
        groups = spark.range(1, numPartitions=1).withColumn(
            "counts", shard_sizes.cast("array<long>")
        )

        for depth, bit in enumerate(reversed(range(max_sender.bit_length()))):
            lower_half_sizes = (
                partition_sizes.filter(F.getbit("sender", F.lit(bit)) == 0)
                .groupBy(F.shiftright("sender", bit + 1).alias("id"))
                .agg(F.sum("size").alias("size"))
            )
            group_seed = F.xxhash64(F.lit(seed), F.lit("matrix"), F.lit(bit), "id")
            lower_counts = sample_counts(
                F.col("counts"), F.coalesce("size", F.lit(0)), group_seed
            )
            upper_counts = F.zip_with(
                "counts", "lower", lambda total, lower: total - lower
            )
            groups = (
                groups.join(lower_half_sizes, "id", "left")
                .repartition(min(2**depth, shuffle_partitions(spark)))
                .withColumn("lower", lower_counts)
                .select(
                    "id",
                    F.posexplode(F.array("lower", upper_counts)).alias(
                        "half", "counts"
                    ),
                )
                .select((2 * F.col("id") + F.col("half")).alias("id"), "counts")
            )
        return materialize(
            groups.select(F.col("id").cast("int").alias("sender"), "counts")
        )
