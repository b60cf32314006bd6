"""Queries that run each corpus operator on a data directory with its default arguments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, quality
from tallyhouse.llm.columns import utf8
from tallyhouse.llm.decontamination import with_overlaps
from tallyhouse.llm.licenses import with_licenses
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings
from tallyhouse.llm.text_signals import with_signals
from tallyhouse.llm.token_counts import with_token_counts
from tallyhouse.llm.vocabularies import vocabulary_file

BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"
SHARDS = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its probability of being good and whether it is kept."""
    return quality.classify_quality(
        with_signals(read_corpus_table(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        F.array_join("objections", ",").alias("objections"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses per document. Base columns cover plain family names, even if suppressed."""
    phrases = F.filter("detections", lambda detection: detection["kind"] == "phrase")
    return with_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start_word"]).alias("first_word"),
        F.array_max(phrases["start_word"]).alias("last_word"),
        _join_distinct_labels(phrases["label"]).alias("base_labels"),
        _join_distinct_labels(F.concat(phrases["label"], "licenses")).alias("labels"),
        "score",
        _join_distinct_labels(F.col("licenses")).alias("licenses"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using the SentencePiece vocabulary as a unigram model."""
    docs = read_corpus_table(spark, data_dir)
    return with_token_counts(docs, vocabulary_file(PIECES_FILE)).select(
        "doc_id", "n_tokens"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_overlaps(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_corpus_table(spark, data_dir), vocabulary_file(BPE_FILE)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier corpus lines removed."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining text."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position among 16 shards of equal row count, with a text checksum."""
    return shuffle_into_shards(read_corpus_table(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.length(utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
