"""Split a large shuffle into smaller passes so that only one is on disk at a time."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.folders import PartitionedTempTable, Scratch

PASS_BYTES_SETTING = "spark.tallyhouse.passBytes"

_PASSES_PER_TABLE = 8

# Each pass adds query planning, codegen and tracking overhead, which small shuffles don't justify.
_MIN_PASS_BYTES = 2**28


@dataclass(frozen=True)
class KeyPartition:
    """The keys processed in one pass: those where ``pmod(key, count) == number``."""

    number: int
    count: int

    def holds(self, key: Column | str) -> Column:
        """Check whether an integer key belongs to this partition."""
        if self.count == 1:
            return F.lit(True)
        # A scalar literal would be inlined in the generated code, forcing a recompile per pass.
        return F.array_contains(F.lit([self.number]), F.pmod(key, F.lit(self.count)))


ALL_KEYS = KeyPartition(0, 1)


@dataclass(frozen=True)
class Passes:
    """Splits steps into passes that shuffle up to about ``limit`` bytes. Results are unaffected."""

    limit: int

    @classmethod
    def for_table(cls, spark: SparkSession, size: int) -> Self:
        """Size passes relative to a table of ``size`` bytes, unless overridden in Spark config."""
        default = max(size // _PASSES_PER_TABLE, _MIN_PASS_BYTES)
        return cls(int(spark.conf.get(PASS_BYTES_SETTING, str(default))))

    def shares(self, size: int, most: float = math.inf) -> list[KeyPartition]:
        """Split a shuffle of ``size`` bytes into up to ``most`` key partitions, one per pass."""
        n_passes = max(min(math.ceil(size / self.limit), most), 1)
        return [KeyPartition(index, n_passes) for index in range(n_passes)]

    def keep(
        self,
        scratch: Scratch,
        size: int,
        step: Callable[[KeyPartition], DataFrame],
        most: float = math.inf,
    ) -> DataFrame:
        """Materialize a step that shuffles ``size`` bytes in total, one key partition at a time."""
        table = PartitionedTempTable(scratch)
        for partition in self.shares(size, most):
            table.add(step(partition))
        return table.scan()

    def batches(
        self, scratch: Scratch, parts: Iterator[DataFrame], row_bytes: int
    ) -> Iterator[DataFrame]:
        """Materialize ``parts`` in pass-sized batches, deleting each batch before the next."""
        for first_part in parts:
            with PartitionedTempTable(scratch) as batch:
                batch_bytes = row_bytes * batch.add(first_part).count()
                while (
                    batch_bytes < self.limit and (part := next(parts, None)) is not None
                ):
                    batch_bytes += row_bytes * batch.add(part).count()
                yield batch.scan()


def total(df: DataFrame, amount: Column) -> int:
    """Sum ``amount`` over all rows, returning 0 for an empty DataFrame."""
    return df.agg(F.sum(amount)).first()[0] or 0
