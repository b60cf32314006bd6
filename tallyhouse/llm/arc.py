"""Parser for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A file starts with a ``filedesc:`` record whose block declares the version. Each record consists of
a header line, a block of the length declared in the header, and a line feed.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import DataFrame

from tallyhouse.llm.archives import open_stream, read_block, split_http
from tallyhouse.llm.batches import flat_map_rows

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the date field.
_START = r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>[0-9]{12,17})(?: (?P<type>.*?))?"
_LENGTH = r" (?P<length>[0-9]{1,18})"
_HEADER_PATTERNS = {
    1: re.compile(_START + _LENGTH),
    2: re.compile(
        _START
        + r" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) [0-9]+ \S+"
        + _LENGTH
    ),
}
_MAX_HEADER_BYTES = 2**16

_RECORD_SCHEMA = (
    "version_offset long, version int, url string, ip_address string, date timestamp_ntz, "
    "content_type string, status string, checksum string, location string, "
    "http_head binary, payload binary"
)
_NULL_RECORD = (None,) * len(_RECORD_SCHEMA.split(","))


def parse_arc(files_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files (``path``, ``content``) into one row per record.

    Each row has the ``archive`` path, the ``offset`` in the decompressed file and the header
    fields. Fields that the version lacks or that are set to ``-`` are null. Dates are in UTC. The
    block is split into ``http_head`` and ``payload``. ``version_offset`` is the offset of the
    version block that applies to the record.

    Each corrupt section produces one row with only ``archive``, ``offset`` and ``error`` set, and
    parsing resumes at the next header line. Null and empty files produce no rows. Other input
    columns are ignored.
    """
    output_schema = f"archive string, offset long, {_RECORD_SCHEMA}, error string"
    return flat_map_rows(
        files_df.select("path", "content"), _iter_records, output_schema
    )


def _iter_records(path: str | None, content: bytes | None) -> Iterator[tuple]:
    stream = open_stream(content)
    offset = 0
    in_corrupt_section = False
    version = version_offset = None
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            try:
                if not line.isspace():
                    record = _parse_record(line, stream, version)
                    if line.startswith(b"filedesc:"):
                        version, version_offset = record[0], offset
                    in_corrupt_section = False
                    yield path, offset, version_offset, *record, None
            except ValueError as error:
                if not in_corrupt_section:
                    yield path, offset, *_NULL_RECORD, str(error)
                in_corrupt_section = True
            offset = stream.tell()
    except (EOFError, OSError, zlib.error):
        yield path, offset, *_NULL_RECORD, "broken compression"


def _parse_record(line: bytes, stream: BinaryIO, version: int | None) -> tuple:
    header = line.decode(errors="backslashreplace").rstrip("\r\n")
    is_version_block = header.startswith("filedesc:")
    # Headers end with the length in both versions, so the v1 pattern can read any version block.
    fields = _parse_header(header, 1 if is_version_block else version)
    block = read_block(stream, int(fields["length"]))
    if len(block) < int(fields["length"]):
        raise ValueError("the file ends inside a record")
    if is_version_block:
        version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
        fields = _parse_header(header, version)
    elif stream.read(1) not in (b"\n", b"\r", b""):
        raise ValueError("the record does not end at its declared length")

    date_digits = fields["date"].ljust(14, "0")
    date = datetime.fromisoformat(f"{date_digits[:8]}T{date_digits[8:14]}")
    nullable_fields = ("ip", "type", "status", "checksum", "location")
    ip, *other_values = [
        None if fields.get(name) == "-" else fields.get(name)
        for name in nullable_fields
    ]
    return version, fields["url"], ip, date, *other_values, *split_http(block)


def _parse_header(header: str, version: int | None) -> dict[str, str | None]:
    if version is None:
        raise ValueError("no known version is declared")
    if not (match := _HEADER_PATTERNS[version].fullmatch(header)):
        raise ValueError(f"not a header line of version {version}")
    return match.groupdict()
