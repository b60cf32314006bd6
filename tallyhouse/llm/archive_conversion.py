"""Conversion of legacy ARC files to WARC, with payload deduplication."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arc import parse_arc
from tallyhouse.llm.warc import write_warc
from tallyhouse.sources.folders import Scratch, materialize

MIN_REVISIT_BYTES = 1_000

# From the WARC spec: the identical-payload revisit profile and the full HTTP response media type.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE = "application/http;msgtype=response"


def convert_to_warc(
    files_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | str = "date",
) -> DataFrame:
    """Convert ARC files (``path``, ``content``) to WARC files in a new directory.

    Version blocks become ``warcinfo`` records, HTTP and DNS responses become ``response`` records,
    and the rest become ``resource`` records. Record ids are name-based UUIDs, so they are
    deterministic across runs.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated. The one
    with the lowest ``precedence``, an expression over the columns of ``parse_arc``, keeps its
    payload, with ties broken by lowest id. The others become ``revisit`` records that keep their
    HTTP status line and headers.

    Returns the ``archive``, ``offset`` and ``error`` of each corrupt section; everything else is
    converted. Null and empty files produce no output, and a file listed twice is written twice.
    The input is scanned twice: once to compute digests and once to write the output.
    """
    records_df = _with_warc_fields(
        parse_arc(files_df).withColumn("precedence", F.struct(precedence))
    )
    meets_min_size = F.length("payload") >= min_revisit_bytes
    is_revisit_candidate = (F.col("record_type") == "response") & meets_min_size
    records_df = records_df.withColumn(
        "sameness", F.when(is_revisit_candidate, F.col("payload_digest"))
    )
    capture = F.struct("precedence", "record_id", "target_uri", "date").alias("capture")

    with Scratch(files_df.sparkSession) as scratch:
        index_df = scratch.keep(
            records_df.select("archive", "offset", "error", "sameness", capture)
        )
        originals_df = scratch.keep(
            index_df.filter(F.isnotnull("sameness"))
            .groupBy(F.col("sameness").alias("repeated"))
            .agg(F.min("capture").alias("original"), F.count("*").alias("captures"))
            .filter(F.col("captures") > 1)
        )
        # Records that cannot be revisits use their id as the join key to avoid null-key skew.
        join_condition = F.coalesce("sameness", "record_id") == F.col("repeated")
        valid_df = records_df.filter(F.isnull("error"))
        write_warc(
            _with_revisits(valid_df.join(originals_df, join_condition, "left")),
            output_dir,
        )
        return materialize(
            index_df.filter(F.isnotnull("error")).select("archive", "offset", "error")
        )


def name_based_uuid(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` in the URL namespace."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    replacement = F.concat(F.lit("$1-$2-5$3-"), variant, F.lit("$4-$5"))
    return F.regexp_replace(
        digest, F.lit("^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"), replacement
    )


def _record_id(offset_column: str) -> Column:
    name = F.concat_ws("#", "archive", offset_column)
    return F.concat(F.lit("<urn:uuid:"), name_based_uuid(name), F.lit(">"))


def _with_warc_fields(df: DataFrame) -> DataFrame:
    url = F.col("url")
    is_http = F.length("http_head") > 0
    is_capture = ~url.startswith("filedesc:")
    record_type = F.when(~is_capture, "warcinfo").when(
        is_http | url.startswith("dns:"), "response"
    )
    declared_type = F.when(F.col("content_type").contains("/"), F.col("content_type"))
    return df.withColumns(
        {
            "record_type": record_type.otherwise("resource"),
            "record_id": _record_id("offset"),
            "warcinfo_id": F.when(is_capture, _record_id("version_offset")),
            "date": F.concat(
                F.translate(F.col("date").cast("string"), " ", "T"), F.lit("Z")
            ),
            "target_uri": F.when(is_capture, F.replace(url, F.lit(" "), F.lit("%20"))),
            "ip_address": F.when(is_capture, F.nullif("ip_address", F.lit("0.0.0.0"))),
            "content_type": F.when(is_http, _HTTP_RESPONSE).otherwise(
                declared_type.otherwise("application/octet-stream")
            ),
            "payload_digest": F.when(is_capture, F.sha1("payload")),
        }
    )


def _with_revisits(df: DataFrame) -> DataFrame:
    original = F.col("original")
    is_revisit = original["record_id"] != F.col("record_id")
    return df.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "refers_to": F.when(is_revisit, original["record_id"]),
            "refers_to_uri": F.when(is_revisit, original["target_uri"]),
            "refers_to_date": F.when(is_revisit, original["date"]),
            "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
        }
    )
