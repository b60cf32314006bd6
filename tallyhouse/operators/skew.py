"""Hot key detection and salted joins for skewed data.

Adaptive query execution cannot split a skewed join whose other side is aggregated on the join key,
which is the common case here. Hot keys are therefore detected up front: their rows are distributed
across salts, and matching rows are replicated to each of those salts. All other keys use salt 0.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.folders import materialize

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of keys with too many rows for one task, each mapped to its salt count."""

    columns: Sequence[str]
    salts: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.salts)

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key; never null."""
        return F.xxhash64(*self.columns).isin(list(self.salts))

    def deal(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values.

        Hashing the partition ID distributes exact duplicates and, unlike a random number, is
        stable across task retries.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        salt = F.when(self.holds(), F.pmod(row_hash, self._salt_count()).cast("int"))
        return df.withColumn(salt_col, salt.otherwise(0))

    def copy(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        max_salt = F.when(self.holds(), self._salt_count() - 1).otherwise(0)
        return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))

    def collapse(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate rows with hot keys, for a shuffle that has no map-side combine."""
        if not self:
            return df
        return df.filter(~self.holds()).unionByName(aggregate(df.filter(self.holds())))

    def _salt_count(self) -> Column:
        counts = F.map_from_arrays(
            F.lit(list(self.salts)), F.lit(list(self.salts.values()))
        )
        return F.try_element_at(counts, F.xxhash64(*self.columns))


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> HotKeys:
    """Detect hot keys by total weight, including nulls. Only hashes and partial sums are shuffled.

    A composite key can be hot only if its first column is. That column is checked first, since
    the check is cheap and usually rules out skew.
    """
    if len(columns) > 1:
        hot_prefixes = find_hot_keys(df, columns[:1], weight)
        if not hot_prefixes:
            return hot_prefixes
        df = df.filter(hot_prefixes.holds())
    return hot_keys_from_loads(key_loads(df, columns, weight), columns)


def key_loads(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Return the total weight (``load``) per key hash (``key``)."""
    return df.groupBy(F.xxhash64(*columns).alias("key")).agg(
        F.sum(F.lit(weight)).alias("load")
    )


def hot_keys_from_loads(loads: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Select the hot keys from the :func:`key_loads` result for ``columns``."""
    spark = loads.sparkSession
    return HotKeys(
        columns,
        {row.key: _salts_for(spark, row.load) for row in _collect_heavy_hitters(loads)},
    )


def join_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the ``left`` and ``right`` rows per join key, including null keys."""
    return (
        left.select(*keys, F.lit(True).alias("is_left"))
        .union(right.select(*keys, F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Check if the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is broadcastable, so that the planner knows its actual size.

    The planner assumes an aggregate of a large table is also large and shuffles both join sides.
    Once materialized, the result is computed only once and is broadcast if it is small enough.
    """
    return df if is_broadcastable(df) else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame, which has few splits, to parallelize costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if is_broadcastable(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Spark broadcasts a small lookup
    table automatically; above the threshold, a shuffle join with salted hot keys is used. Hot keys
    are detected unless ``hot`` is provided.
    """
    if is_broadcastable(lookup_df) or not (
        hot := find_hot_keys(df, keys) if hot is None else hot
    ):
        return df.join(lookup_df, list(keys), how)
    salted = hot.deal(df, "_salt").join(
        hot.copy(lookup_df, "_salt"), [*keys, "_salt"], how
    )
    return salted.drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both contain duplicate keys.

    Hot keys are detected by output row count. For each one, the larger side is salted and the
    smaller side is replicated.
    """
    hot_on_left, hot_on_right = _hot_keys_by_larger_side(left, right, keys)
    salt_cols = []
    if hot_on_left:
        salt_cols.append(salt_col := "_left_salt")
        left, right = hot_on_left.deal(left, salt_col), hot_on_left.copy(
            right, salt_col
        )
    if hot_on_right:
        salt_cols.append(salt_col := "_right_salt")
        left, right = hot_on_right.copy(left, salt_col), hot_on_right.deal(
            right, salt_col
        )
    if not salt_cols:
        return left.join(right, list(keys))

    # Small inputs can produce a huge result, so prevent broadcasting and partition coalescing.
    num_partitions = shuffle_partitions(left.sparkSession)
    left, right = (
        side.repartition(num_partitions, *keys, *salt_cols) for side in (left, right)
    )
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hot_keys_by_larger_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    left_count = F.col("left").cast("double")
    right_count = F.col("right")
    counts = join_key_counts(left, right, keys).dropna()
    loads = counts.select(
        F.xxhash64(*keys), left_count * right_count, left_count >= right_count
    )
    salts_by_side = {True: {}, False: {}}
    for row in _collect_heavy_hitters(loads.toDF("key", "load", "on_left")):
        salts_by_side[row.on_left][row.key] = _salts_for(left.sparkSession, row.load)
    return HotKeys(keys, salts_by_side[True]), HotKeys(keys, salts_by_side[False])


def _collect_heavy_hitters(loads: DataFrame) -> list[Row]:
    """Collect the heaviest keys above the hot key threshold, up to four per shuffle partition.

    Regardless of data size, no more keys than that can exceed a quarter of the average task load.
    """
    spark = loads.sparkSession
    hot = loads.filter(F.col("load") > _hot_key_rows(spark))
    return hot.orderBy(F.desc("load")).take(
        _SALTS_PER_PARTITION * shuffle_partitions(spark)
    )


def _salts_for(spark: SparkSession, load: float) -> int:
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(spark)
    return min(_SALTS_PER_PARTITION * math.ceil(load / _hot_key_rows(spark)), max_salts)


def _hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
