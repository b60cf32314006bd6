"""A ``foreachBatch`` sink for streams that maintain a catalog table.

Late data is always accepted, so no job here sets a watermark. On restart Spark replays the
uncommitted micro-batch, so every job's batch write is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.folders import temporary_results
from tallyhouse.sources.tables import Namespace


@dataclass(frozen=True)
class Sink:
    """The target table of a streaming query.

    Set ``every`` to a trigger interval such as ``"5 minutes"`` to keep the query running.
    Otherwise it processes all available input and stops, which suits a scheduled job.

    Jobs that update existing rows hash their keys into ``buckets`` and rewrite only the buckets a
    batch affects. The count is fixed on the first run, so choose it for the table's final size.
    """

    namespace: Namespace
    table: str
    every: str | None = None
    buckets: int = 4

    def start(
        self,
        stream: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start or resume the query, passing each micro-batch and its ID to ``write_batch``."""

        def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_results(self.namespace.spark):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch_with_cleanup)
            .trigger(**trigger)
            .option("checkpointLocation", self.namespace.stream_checkpoint(self.table))
            .start()
        )

    def fixed_buckets(self) -> int:
        """Return the table's bucket count, storing it as a table property on first use."""
        return int(self.namespace.fixed_setting(self.table, "buckets", self.buckets))

    def rows(self) -> DataFrame:
        """Read the current contents of the target table."""
        return self.namespace.read(self.table)
