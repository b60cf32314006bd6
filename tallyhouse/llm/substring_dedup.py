"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A suffix array over the whole corpus would not fit on one machine. Texts are therefore split into
chunks whose anchors route equal substrings to the same shard, with one suffix array per shard.

Chunks are counted by hash before any text is shuffled. A chunk with a unique anchor cannot be a
duplicate, so its text is not shuffled. Identical chunks are duplicates in full, and only one
representative goes to the shard. A hot anchor that still has too many distinct chunks, such as one
in a widely quoted passage, is split by re-chunking with longer anchors.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import SLICE_BYTES, flatten_bytes, with_computed_columns
from tallyhouse.llm.columns import document_key, get_unused_column_name, utf8
from tallyhouse.llm.intervals import merge_intervals
from tallyhouse.llm.pieces import split_into_chunks
from tallyhouse.llm.suffix_array import permuted_lcp, suffix_array
from tallyhouse.operators.skew import shuffle_partitions
from tallyhouse.sources.folders import Scratch, materialize

MIN_BYTES = 200
MAX_CHUNKS_PER_ANCHOR = 2_000

# This byte never occurs in UTF-8. As a chunk separator, it keeps runs and common prefixes short.
_SEPARATOR = 0xFF

_OUTPUT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = MIN_BYTES,
    pieces_per_anchor: int = MAX_CHUNKS_PER_ANCHOR,
) -> DataFrame:
    """Add a copy of each text with duplicate substrings of at least ``min_bytes`` removed.

    All occurrences are removed, including the first and any that overlap within a document.
    ``spans`` holds the maximal removed ranges as zero-based, end-exclusive UTF-8 byte offsets.
    ``kept`` holds the remaining bytes; it is binary because a span may end inside a character.
    ``n_bytes`` and ``n_removed`` are the original and removed byte counts.

    Every row is returned, with an empty ``kept`` for null and empty texts. Duplicate rows count as
    separate occurrences. IDs may be null or non-unique. ``pieces_per_anchor`` limits the shard size
    and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte.")
    doc_key = document_key(id_column, text_column)
    origin = F.lit(0).cast("long")
    texts = docs.select(doc_key, origin, utf8(text_column)).toDF(
        "document", "origin", "data"
    )
    with Scratch(docs.sparkSession) as scratch:
        matches = _find_duplicate_spans(texts, min_bytes, pieces_per_anchor, scratch)
        spans = reduce(DataFrame.unionByName, matches).groupBy("document")
        spans = materialize(
            spans.agg(F.collect_set(F.struct("start", "size")).alias("found"))
        )

    join_key = get_unused_column_name(docs, "document")
    matches = get_unused_column_name(docs, "found")
    joined_df = docs.withColumn(join_key, doc_key).join(
        spans.toDF(join_key, matches), join_key, "left"
    )
    inputs = [utf8(text_column), F.col(matches)["start"], F.col(matches)["size"]]
    return with_computed_columns(
        joined_df, inputs, _OUTPUT_SCHEMA, lambda: _remove_spans
    ).drop(join_key, matches)


def _find_duplicate_spans(
    texts: DataFrame, window: int, max_chunks: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield DataFrames of duplicate spans, using longer anchors on each pass.

    The final pass uses whole windows as anchors, so none are treated as hot. Both sides of each
    join are materialized so that adaptive query execution can split skewed partitions.
    """
    row_count = F.count("*")
    chunk_keys = ["anchor", "digest"]
    representative = F.min(F.struct("document", "origin", "start", "size")).alias(
        "sample"
    )
    for anchor_length in sorted({window // 3 + 1, window * 9 // 10 + 1, window}):
        candidates = _filter_shared_anchors(
            split_into_chunks(texts, window, anchor_length), scratch
        )
        distinct_chunks = scratch.keep(
            candidates.groupBy(chunk_keys).agg(
                representative, row_count.alias("copies")
            )
        )
        duplicate_chunks = candidates.join(
            distinct_chunks.filter(F.col("copies") > 1), chunk_keys, "left_semi"
        )
        yield duplicate_chunks.select("document", "start", "size")

        is_hot_anchor = (
            (row_count > max_chunks) & F.lit(anchor_length < window)
        ).alias("crowded")
        anchor_stats = distinct_chunks.groupBy("anchor").agg(
            F.min("copies").alias("fewest"), is_hot_anchor
        )
        unresolved_chunks = distinct_chunks.join(
            scratch.keep(anchor_stats.filter(F.col("fewest") == 1)), "anchor"
        )
        chunks_to_load = unresolved_chunks.select("sample.*", "anchor", "crowded")
        loaded_chunks = scratch.keep(_with_chunk_bytes(chunks_to_load, texts, scratch))
        yield _search_shards(loaded_chunks.filter(~F.col("crowded")), window)

        texts = loaded_chunks.filter("crowded")
        if texts.isEmpty():
            return


def _filter_shared_anchors(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    with Scratch(chunks.sparkSession) as inner_scratch:
        chunks = inner_scratch.keep(chunks)
        anchor_counts = chunks.groupBy("anchor").agg(
            (F.count("*") + F.count_if("periodic")).alias("uses")
        )
        shared_anchors = inner_scratch.keep(
            anchor_counts.filter(F.col("uses") > 1).select("anchor")
        )
        return scratch.keep(chunks.join(shared_anchors, "anchor", "left_semi"))


def _with_chunk_bytes(
    chunks: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each chunk as a standalone text row with its ``anchor`` and ``crowded`` flag."""

    def extract_chunks(
        data: pa.Array, starts: pa.Array, sizes: pa.Array
    ) -> dict[str, list]:
        rows = zip(data.to_pylist(), starts.to_pylist(), sizes.to_pylist())
        return {
            "data": [
                [text[start : start + size] for start, size in zip(*ranges)]
                for text, *ranges in rows
            ]
        }

    offset = (F.col("start") - F.col("origin")).alias("offset")
    chunk_list = F.collect_list(
        F.struct(offset, "start", "size", "anchor", "crowded")
    ).alias("piece")
    chunks_by_text = scratch.keep(chunks.groupBy("document", "origin").agg(chunk_list))
    inputs = [F.col("data"), F.col("piece.offset"), F.col("piece.size")]
    joined_df = texts.select("document", "origin", "data").join(
        chunks_by_text, ["document", "origin"]
    )
    return (
        with_computed_columns(
            joined_df, inputs, "data array<binary>", lambda: extract_chunks
        )
        .select("document", F.inline(F.arrays_zip("piece", "data")))
        .select("document", "piece.start", "data", "piece.anchor", "piece.crowded")
        .withColumnRenamed("start", "origin")
        # Duplicate rows of a document each produce the same chunks.
        .distinct()
    )


def _search_shards(chunks: DataFrame, window: int) -> DataFrame:
    num_partitions = shuffle_partitions(chunks.sparkSession)
    partitioned_df = chunks.repartition(num_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    schema = (
        chunks.select("document", "origin", "origin")
        .toDF("document", "start", "size")
        .schema
    )
    return partitioned_df.mapInArrow(
        lambda batches: map(partial(_search, window), _iter_shards(batches)), schema
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted chunks into shards, keeping each anchor within one shard."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (offsets := flatten_bytes(buffer["data"])[1])[-1] > SLICE_BYTES:
            anchors = buffer["anchor"].to_numpy()
            split_index = anchors.searchsorted(
                anchors[offsets.searchsorted(SLICE_BYTES) - 1], "right"
            )
            if split_index == len(buffer):
                break
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer:
        yield buffer


def _search(window: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the spans of a shard's chunks that are covered by duplicate windows."""
    data, offsets = flatten_bytes(shard["data"])
    text = np.insert(data, offsets[1:], _SEPARATOR)
    starts = offsets + np.arange(len(offsets))
    has_full_window = (
        np.repeat(starts[1:], np.diff(starts)) - np.arange(len(text)) > window
    )

    suffixes = suffix_array(text)
    window_ids = np.cumsum(permuted_lcp(text, suffixes)[suffixes] < window)[
        has_full_window[suffixes]
    ]
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes[has_full_window[suffixes]]] = (
        np.bincount(window_ids)[window_ids] > 1
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    chunk_indices = starts.searchsorted(run_starts, "right") - 1
    return pa.record_batch(
        {
            "document": shard["document"].take(chunk_indices),
            "start": shard["origin"].to_numpy()[chunk_indices]
            + run_starts
            - starts[chunk_indices],
            "size": run_ends - run_starts + window - 1,
        }
    )


def _remove_spans(
    texts: pa.Array, starts: pa.Array, sizes: pa.Array
) -> dict[str, Sequence]:
    result = {"n_bytes": [], "n_removed": [], "spans": [], "kept": []}
    for text, *matches in zip(texts.to_pylist(), starts.to_pylist(), sizes.to_pylist()):
        spans = (
            merge_intervals((start, start + size) for start, size in zip(*matches))
            if matches[0]
            else []
        )
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        for column, value in zip(
            result.values(), (len(text), len(text) - len(kept_bytes), spans, kept_bytes)
        ):
            column.append(value)
    return result
