"""Near-duplicate detection with SimHash: texts that share most shingles differ in few bits.

Each text is read once to compute its fingerprint. The fingerprints are then deduplicated and
clustered using their Golay keys.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    with_computed_columns,
)
from tallyhouse.llm.columns import document_key, get_unused_column_name, utf8
from tallyhouse.llm.golay import MAX_DISTANCE, golay_buckets, with_fuzzy_keys
from tallyhouse.llm.graph import relabel_nodes
from tallyhouse.llm.hamming import cluster_fingerprints
from tallyhouse.llm.words import LOWER_CASED, Words
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.folders import Scratch, materialize

SHINGLE_WORDS = 4
_SEED = 42


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of the full text, as a signed long.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text with too few words forms a
    single shingle. A text with no words, including null, has fingerprint 0.
    """
    kernel = partial(_compute_simhashes, shingle_words)
    return with_computed_columns(
        docs, [utf8(text_column)], "fingerprint long", lambda: kernel
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, its ``fingerprint`` and the ``component_id`` of its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the group, and is null only if all its ids are null.
    Texts without words are grouped like any others. Duplicate rows are preserved in the result.
    """
    groups = _assign_groups(docs, id_column, text_column, shingle_words, max_distance)
    ids = F.col("document.id").alias(id_column), F.col("head.id").alias("component_id")
    return groups.select(ids[0], "fingerprint", ids[1])


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group from :func:`near_duplicate_groups`.

    The row whose id is the group's ``component_id`` is kept. Ties are broken by a checksum of the
    text, then arbitrarily.
    """
    groups = _assign_groups(docs, id_column, text_column, shingle_words, max_distance)
    key = get_unused_column_name(docs, "document")
    is_canonical = F.col("document") == F.col("head")
    key_counts = groups.groupBy(
        F.col("document").alias(key), is_canonical.alias("is_head")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_head") | (F.col("count") > 1))
    )

    keyed_docs = docs.withColumn(key, document_key(id_column, text_column))
    deduplicated = keyed_docs.join(duplicate_keys.select(key), key, "left_anti")
    tied_keys = duplicate_keys.filter("is_head").select(key)
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(tied_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduplicated.drop(key)


def _assign_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and canonical document key (``head``)."""
    texts = docs.select(document_key(id_column, text_column), text_column).toDF(
        "document", "text"
    )
    min_key = F.min_by("document", F.struct(F.isnull("document.id"), "document"))
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(
            with_fingerprints(texts, "text", shingle_words).drop("text")
        )
        deduplicated = fingerprints.groupBy("fingerprint").agg(
            min_key.alias("document")
        )
        distinct = scratch.keep(with_fuzzy_keys(deduplicated))
        items = distinct.withColumn("node", F.col("fingerprint"))
        roots = cluster_fingerprints(
            items, golay_buckets(max_distance, distinct.count()), scratch
        )

        members = relabel_nodes(
            distinct.withColumn("group", F.col("fingerprint")), "group", roots
        )
        canonical_keys = scratch.keep(
            members.groupBy("group").agg(min_key.alias("head"))
        )
        lookup = scratch.keep(
            members.join(canonical_keys, "group").select("fingerprint", "head")
        )
        return materialize(lookup_join(fingerprints, lookup, ["fingerprint"]))


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts, LOWER_CASED)
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    start_words = expand_ranges(words.first[:-1], n_shingles)
    end_words = np.minimum(
        start_words + shingle_words, np.repeat(words.first[1:], n_shingles)
    )
    data = words.spaced.tobytes()
    spans = zip(
        words.offsets[start_words].tolist(), (words.offsets[end_words] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in spans], "<u8"
    )

    bits = np.unpackbits(
        hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    bit_counts = np.array(
        [
            doc_bits.sum(axis=0)
            for doc_bits in np.split(bits, lengths_to_offsets(n_shingles)[1:-1])
        ]
    )
    majority = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return {"fingerprint": majority.view("<i8").ravel()}
