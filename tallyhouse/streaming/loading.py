"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.lines import as_lines, stream_text
from tallyhouse.sources.loading import (
    Feed,
    load_batch,
    note_unreadable_files,
    prepare_batches,
)
from tallyhouse.sources.tables import Namespace
from tallyhouse.streaming.sink import Sink


def start_file_ingestion(
    namespace: Namespace,
    feed: Feed,
    folder: str,
    interval: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Load each new file in the folder into the feed's table once, quarantining invalid lines.

    File-level failures are recorded in the feed's failures table. With ``strict``, any invalid
    line fails the whole file. The stream never reprocesses a path, so a corrected file needs a
    new name.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_batch(namespace, feed, as_lines(batch_df), batch_id, strict)
        note_unreadable_files(namespace, feed, folder)

    prepare_batches(namespace, feed)
    note_unreadable_files(namespace, feed, folder)
    text_stream = stream_text(namespace.spark, folder, feed.form)
    return Sink(namespace, feed.table, interval).start(
        text_stream, "append", write_batch
    )
