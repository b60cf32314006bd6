"""Shared I/O helpers for ARC and WARC: files of length-prefixed records, often gzipped."""

import gzip
import io
import re
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.datasets import escape_glob_path

_HTTP_HEAD = re.compile(rb"HTTP/[0-9.]+ +[0-9]{3}.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_READ_CHUNK_BYTES = 2**24


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read files as ``path`` and ``content``. Each file must fit in a task's memory."""
    files_df = spark.read.load(
        escape_glob_path(input_dir), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.select("path", "content")


def open_stream(content: bytes | None) -> BinaryIO:
    """Open ``content`` as a binary stream, decompressing on read if it is gzipped."""
    stream = io.BytesIO(content or b"")
    is_gzipped = content and content.startswith(b"\x1f\x8b")
    return gzip.GzipFile(fileobj=stream) if is_gzipped else stream


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an overstated length does not over-allocate."""
    chunks = []
    while chunk := stream.read(min(length, _READ_CHUNK_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head, including the trailing blank line, and its payload.

    A non-HTTP block is returned as the payload, with an empty head.
    """
    match = _HTTP_HEAD.match(block)
    return (match[0], block[match.end() :]) if match else (b"", block)
