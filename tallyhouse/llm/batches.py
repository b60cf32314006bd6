"""Helpers for running vectorised kernels on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import get_unused_column_name

# Takes one Arrow array per input and returns the values of each output column by name.
Kernel = Callable[..., Mapping[str, Sequence]]

# Kernels use tens of bytes of memory per input byte.
SLICE_BYTES = 2**20


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[Column],
    output_schema: str,
    kernel_factory: Callable[[], Kernel],
) -> DataFrame:
    """Add the columns in ``output_schema``, computed by a kernel that is created once per task.

    Only the input columns leave the JVM, and there is no shuffle. The kernel receives complete
    rows, in slices sized by the first input column.
    """
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_type(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in bounded_slices(columns[0]):
                outputs = kernel(*[column[row_slice] for column in columns])
                arrays = [pa.array(outputs[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark as nondeterministic so that a downstream filter on an output does not rerun the kernel.
    udf = F.arrow_udf(compute, schema).asNondeterministic()
    result_column = get_unused_column_name(df, "computed")
    computed_df = df.withColumn(result_column, udf(F.struct(*input_columns)))
    return computed_df.withColumns(
        {name: F.col(result_column)[name] for name in schema.names}
    ).drop(result_column)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], output_schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the results into output rows.

    Results are streamed in batches, so a single row's output may exceed available memory.
    """
    schema = StructType.fromDDL(output_schema)
    arrow_type = to_arrow_type(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                for output_row in func(*[value.as_py() for value in row]):
                    buffer.append(output_row)
                    buffer_bytes += sum(
                        len(field) if isinstance(field, bytes) else 8
                        for field in output_row
                    )
                    if buffer_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(buffer, arrow_type)
                        )
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(flat_map_batches, schema)


def bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings or lists into slices whose total length exceeds ``limit`` by at most one value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1] // limit
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of all the given ranges, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
