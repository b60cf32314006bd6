"""Read and write WARC 1.1 files (ISO 28500) with per-record gzip compression."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.archives import open_stream, read_block, split_http
from tallyhouse.llm.batches import flat_map_rows
from tallyhouse.sources.folders import change_file_extensions

# Maps the string columns of a records DataFrame to their WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
}
COLUMNS = ["http_head", "payload", *HEADER_FIELDS]

RECORDS_PER_FILE = 10_000

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_LINE_BREAK = re.compile(r"[\r\n]")
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})", re.IGNORECASE)


def write_warc(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = RECORDS_PER_FILE,
    compression_level: int = 3,
) -> None:
    """Write records with the :data:`COLUMNS` as ``.warc.gz`` files to a new directory.

    A record's block is its ``http_head`` followed by its ``payload``. Null fields are omitted.
    ``payload_digest`` is a hex-encoded SHA-1; the block's length and digest are computed here.

    Spark's own writer commits the files, so any file system it supports works and task retries
    leave no duplicates. Fails if the directory already exists.
    """

    def to_gzip_member(
        http_head: bytes | None, payload: bytes | None, *header_values: str | None
    ) -> Iterator[tuple]:
        block = (http_head or b"") + (payload or b"")
        record = _serialize_record(
            dict(zip(HEADER_FIELDS.values(), header_values)), block
        )
        compressed = zlib.compress(record, compression_level, _GZIP_FORMAT)
        # The writer's NUL line separator supplies the gzip member's last byte. That is the high
        # byte of the uncompressed size, so zero below 16 MB; otherwise, append an empty member.
        yield (
            (
                compressed + zlib.compress(b"", compression_level, _GZIP_FORMAT)
                if compressed[-1]
                else compressed
            )[:-1],
        )

    gzip_members = flat_map_rows(
        records.select(*COLUMNS), to_gzip_member, "value binary"
    )
    writer = gzip_members.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    change_file_extensions(records.sparkSession, output_dir, ".txt", ".warc.gz")


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files, given as ``path`` and ``content`` columns, into records.

    Each record has its source ``archive`` and the :data:`COLUMNS`. A malformed record or a SHA-1
    block digest mismatch fails the job. Null and empty files yield no records. Other input columns
    are ignored.
    """
    header_schema = ", ".join(f"{name} string" for name in HEADER_FIELDS)
    output_schema = f"archive string, http_head binary, payload binary, {header_schema}"
    return flat_map_rows(files.select("path", "content"), _parse_records, output_schema)


def _serialize_record(fields: dict[str, str | None], block: bytes) -> bytes:
    if digest := fields["WARC-Payload-Digest"]:
        fields["WARC-Payload-Digest"] = _format_sha1_digest(bytes.fromhex(digest))
    fields["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    fields["Content-Length"] = str(len(block))
    lines = [
        _LINE_BREAK.sub(" ", f"{name}: {value}")
        for name, value in fields.items()
        if value
    ]
    return b"\r\n".join([b"WARC/1.1", *map(str.encode, lines), b"", block, b"", b""])


def _parse_records(path: str | None, content: bytes | None) -> Iterator[tuple]:
    stream = open_stream(content)
    field_names = [name.lower() for name in HEADER_FIELDS.values()]
    while line := stream.readline():
        if line.isspace():
            continue
        fields = _parse_header_fields(stream)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{path} has a malformed record header.")
        length = int(fields["content-length"])
        expected_digest = _parse_sha1_digest(fields.get("warc-block-digest"))
        block = read_block(stream, length)
        if len(block) < length or expected_digest not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} of {path} is damaged."
            )

        fields["warc-payload-digest"] = _parse_sha1_digest(
            fields.get("warc-payload-digest")
        )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield path, *(split_http(block) if is_http else (b"", block)), *map(
            fields.get, field_names
        )


def _parse_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse headers up to the next blank line, lowercasing names and joining folded lines."""
    fields, name = {"": ""}, ""
    for line in lines:
        if line.isspace():
            break
        text = line.decode(errors="replace")
        if text[0] in " \t":
            fields[name.lower()] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name.lower()] = value.strip()
    return fields


def _format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_sha1_digest(header_value: str | None) -> str | None:
    """Convert a Base32 SHA-1 digest header to hex, or return None for any other value."""
    match = _BASE32_SHA1.fullmatch(header_value or "")
    return base64.b32decode(match[1], casefold=True).hex() if match else None
