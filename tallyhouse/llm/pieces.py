"""Content-defined chunking that gives identical substrings the same anchor at any offset.

A window is a substring of the target match length. Its anchor is its minimizer, the smallest hash
of the shorter substrings inside it, and so depends only on the window's content. Adjacent windows
usually share an anchor; a chunk is the span of text covered by a run of such windows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import flatten_bytes, expand_ranges

# Windows are hashed in blocks that fit in the CPU cache. Chunks end at block boundaries and have a
# maximum window count, which keeps them short even for periodic text.
_WINDOWS_PER_BLOCK = 2**16
_WINDOWS_PER_PIECE = 512

_CHUNK_FIELDS = "start long, size long, anchor long, digest long, periodic boolean"


def split_into_chunks(
    texts: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Return chunk metadata for ``data``, which starts at byte ``origin`` of its ``document``.

    Every window belongs to exactly one chunk. Each chunk has a ``start`` offset in the document, a
    ``size``, an ``anchor`` and a ``digest`` of its bytes. Its windows are all distinct unless it is
    flagged ``periodic``.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten_bytes(batch["data"])
            origins = batch["origin"].to_numpy()
            for offset in range(0, len(data) - window_size + 1, _WINDOWS_PER_BLOCK):
                block = data[offset : offset + _WINDOWS_PER_BLOCK + window_size - 1]
                row_idx, starts, *rest = _chunk_block(
                    block, bounds - offset, window_size, anchor_length
                )
                location_columns = [
                    batch["document"].take(row_idx),
                    origins[row_idx],
                    origins[row_idx] + starts,
                ]
                yield pa.record_batch([*location_columns, *rest], schema.names)

    schema = StructType(
        [*texts.select("document", "origin").schema, *StructType.fromDDL(_CHUNK_FIELDS)]
    )
    return texts.select("document", "origin", "data").mapInArrow(chunk_batches, schema)


def _chunk_block(
    data: np.ndarray, bounds: np.ndarray, window_size: int, anchor_length: int
) -> tuple:
    hashes = _sliding_reduce(data.astype(np.uint64), anchor_length, _combine_hashes)
    anchors = _sliding_reduce(hashes, window_size - anchor_length + 1, np.minimum)

    is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    split_points = np.concatenate([bounds, bounds - window_size + 1])
    is_run_start[split_points[(split_points >= 0) & (split_points < len(anchors))]] = (
        True
    )
    run_starts = np.flatnonzero(is_run_start)
    n_chunks = -(-np.diff(run_starts, append=len(anchors)) // _WINDOWS_PER_PIECE)
    starts = np.repeat(run_starts, n_chunks) + _WINDOWS_PER_PIECE * expand_ranges(
        0 * n_chunks, n_chunks
    )
    ends = np.append(starts[1:], len(anchors)) + window_size - 1

    # Between two identical windows in a chunk, the anchor must recur at a window's right edge.
    anchor_recurs = (hashes[window_size - anchor_length :] == anchors) & ~is_run_start
    periodic = np.logical_or.reduceat(anchor_recurs, starts)

    row_idx = np.searchsorted(bounds, starts, "right") - 1
    within_row = ends <= bounds[row_idx + 1]
    row_idx, starts, ends, periodic = (
        x[within_row] for x in (row_idx, starts, ends, periodic)
    )
    raw = data.tobytes()
    digests = [
        xxh3_64_intdigest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    keys = anchors[starts].view(np.int64), np.array(digests, np.uint64).view(np.int64)
    return row_idx, starts - bounds[row_idx], ends - starts, *keys, periodic


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # The odd multipliers come from the SplitMix64 generator.
    mixed = left * 0xBF58476D1CE4E5B9
    mixed += right
    mixed ^= mixed >> 29
    mixed *= 0x94D049BB133111EB
    return mixed
