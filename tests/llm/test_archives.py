"""Tests for ARC to WARC conversion, using synthetic and deliberately corrupted records."""

import gzip
import hashlib
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.arc import parse_arc
from tallyhouse.llm.archive_conversion import convert_to_warc
from tallyhouse.llm.archives import read_files
from tallyhouse.llm.warc import parse_warc
from tests.support import assert_rows_equal, create_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: none\r\n\r\n"
# The body mimics both ARC and WARC framing, so parsers must rely on the declared content length.
HTTP_BODY = (
    b"\nhttp://x/ 1.1.1.1 19990101000000 a/b 3\n\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256)) * 4
)


def make_arc_record(fields, block):
    return b"%s %d\n%s\n" % (fields.encode(), len(block), block)


ARC_V1_HEADER = make_arc_record(
    "filedesc://one.arc 0.0.0.0 19961104142103 text/plain", b"1 0 Test\nfields\n"
)
ARC_V2_HEADER = make_arc_record(
    "filedesc://two.arc 0.0.0.0 19961104142103 text/plain 200 - - 0 two.arc",
    b"2 0 Test\n",
)


def files(spark, *rows):
    return create_df(spark, "path string, content binary", rows).withColumn(
        "payload", F.lit("extra")
    )


def convert_and_parse(spark, base_dir, *rows):
    errors = convert_to_warc(files(spark, *rows), str(base_dir / "out")).collect()
    return parse_warc(read_files(spark, str(base_dir / "out"))).collect(), errors


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(
    spark, either_scale, tmp_path
):
    v1_records = [
        ARC_V1_HEADER,
        make_arc_record(
            "http://a.example/two words 10.0.0.1 19990101000000 text/html; charset=x",
            HTTP_HEADERS + HTTP_BODY,
        ),
        make_arc_record(
            "dns:a.example 10.0.0.2 199901020304 text/dns", b"a.example. IN A 10.0.0.1"
        ),
        make_arc_record("ftp://a.example/empty 0.0.0.0 19990103000000 no-type", b""),
        make_arc_record(
            "http://a.example/small 10.0.0.1 19990104000000 text/html",
            HTTP_HEADERS + HTTP_BODY[:999],
        ),
    ]
    v2_records = [
        ARC_V2_HEADER,
        make_arc_record(
            "http://b.example/ 10.0.0.3 19980101000000 text/html 200 abc - 99 two.arc",
            HTTP_HEADERS + HTTP_BODY,
        ),
        make_arc_record(
            "http://b.example/small - 19980102000000 text/html 200 - - 9 two.arc",
            HTTP_HEADERS + HTTP_BODY[:999],
        ),
    ]
    inputs = [
        ("one.arc", b"".join(v1_records)),
        ("two.arc.gz", b"".join(map(gzip.compress, v2_records))),
    ]
    records, errors = convert_and_parse(
        spark, tmp_path, *inputs, (None, None), ("empty.arc", b"")
    )
    assert errors == []
    assert_rows_equal(
        [
            (r.record_type, r.target_uri, r.date, r.ip_address, r.http_head + r.payload)
            for r in records
        ],
        [
            ("warcinfo", None, "1996-11-04T14:21:03Z", None, b"1 0 Test\nfields\n"),
            (
                "revisit",
                "http://a.example/two%20words",
                "1999-01-01T00:00:00Z",
                "10.0.0.1",
                HTTP_HEADERS,
            ),
            (
                "response",
                "dns:a.example",
                "1999-01-02T03:04:00Z",
                "10.0.0.2",
                b"a.example. IN A 10.0.0.1",
            ),
            ("resource", "ftp://a.example/empty", "1999-01-03T00:00:00Z", None, b""),
            (
                "response",
                "http://a.example/small",
                "1999-01-04T00:00:00Z",
                "10.0.0.1",
                HTTP_HEADERS + HTTP_BODY[:999],
            ),
            ("warcinfo", None, "1996-11-04T14:21:03Z", None, b"2 0 Test\n"),
            (
                "response",
                "http://b.example/",
                "1998-01-01T00:00:00Z",
                "10.0.0.3",
                HTTP_HEADERS + HTTP_BODY,
            ),
            (
                "response",
                "http://b.example/small",
                "1998-01-02T00:00:00Z",
                None,
                HTTP_HEADERS + HTTP_BODY[:999],
            ),
        ],
    )
    records_by_id = {row.record_id: row for row in records}
    revisit = records_by_id[
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'one.arc#{len(ARC_V1_HEADER)}').urn}>"
    ]
    original = records_by_id[revisit.refers_to]
    assert (revisit.refers_to_uri, revisit.refers_to_date) == (
        original.target_uri,
        original.date,
    )
    assert (
        revisit.payload_digest
        == original.payload_digest
        == hashlib.sha1(HTTP_BODY).hexdigest()
    )
    assert records_by_id[revisit.warcinfo_id].payload.startswith(b"1 0") and len(
        records_by_id
    ) == len(records)


def test_writes_one_gzip_member_per_record_regardless_of_size(spark, tmp_path):
    large_record = make_arc_record(
        "http://a.example/ 10.0.0.1 19990101000000 a/b", HTTP_HEADERS + b"x" * 2**24
    )
    records, _ = convert_and_parse(
        spark, tmp_path, ("a.arc", ARC_V1_HEADER + large_record + ARC_V1_HEADER)
    )
    [output_path] = (tmp_path / "out").glob("part-*.warc.gz")
    remaining, members = output_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member.count(b"WARC/1.1\r\n") for member in members if member] == [1, 1, 1]
    assert max(len(row.payload) for row in records) == 2**24


def test_reports_corrupt_records_and_parses_valid_ones(spark):
    valid_record = make_arc_record(
        "http://a.example/ 10.0.0.1 19990101000000 a/b", b"fine"
    )
    inputs = {
        "junk": ARC_V1_HEADER + b"junk\nmore junk\n" + valid_record,
        "cut": ARC_V1_HEADER + valid_record + valid_record[:-3],
        "length": ARC_V1_HEADER + valid_record.replace(b" 4\n", b" 2\n") + valid_record,
        "date": ARC_V1_HEADER
        + valid_record.replace(b"19990101", b"19990231")
        + valid_record,
        "version": ARC_V2_HEADER + valid_record,
        "headless": valid_record,
        "gzip": gzip.compress(ARC_V1_HEADER + valid_record)
        + gzip.compress(valid_record)[:20],
    }
    grouped = parse_arc(files(spark, *inputs.items())).groupBy("archive")
    counts_df = grouped.agg(
        F.count("error"), F.count_if(F.col("payload") == F.lit(b"fine"))
    )
    assert_rows_equal(
        counts_df,
        [(name, 1, int(name not in ("version", "headless"))) for name in inputs],
    )


def test_modified_block_fails_digest_validation(spark, tmp_path):
    records, errors = convert_and_parse(
        spark, tmp_path, *[("a.arc", ARC_V1_HEADER + b"junk")] * 2
    )
    assert (
        len(records) == 2 and [row.offset for row in errors] == [len(ARC_V1_HEADER)] * 2
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    )
    with pytest.raises(Exception, match="is damaged"):
        parse_warc(
            files(spark, ("a.warc", decompressed.replace(b"Test", b"Tent")))
        ).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert convert_and_parse(spark, tmp_path) == ([], [])
