"""Remove exact and near-duplicate lines across a corpus using only built-in Spark functions.

Each line is normalised to lower-case alphanumeric tokens. Two lines are linked if
:mod:`~tallyhouse.llm.line_search` finds them as a candidate pair and their edit similarity is high.
Only the first occurrence in the corpus is kept for each connected component.

Distinct lines are stored once and then shuffled as hashes. Their text is joined back only when a
pair needs verification. Every later shuffle of lines or hashes runs in
:mod:`~tallyhouse.llm.passes`, which keeps disk usage proportional to the corpus size.
"""

import math
from functools import partial
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.columns import document_key, get_unused_column_name, text_or_empty
from tallyhouse.llm.hamming import BucketingScheme
from tallyhouse.llm.line_search import (
    SKETCH_BYTES,
    max_edit_distance,
    link_similar_lines,
)
from tallyhouse.llm.passes import Passes, KeyPartition, total
from tallyhouse.operators.skew import shuffle_partitions
from tallyhouse.sources.folders import Scratch, materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Selects the lowest bit of each 32-bit half of a long.
_PACKED_HALVES_MASK = 2**32 + 1

# Shuffling a row costs about as much as comparing this many pairs of fingerprints.
_COMPARISONS_PER_ROW = 100

# For lines of at least this many characters, chunked comparison is much faster than a full one.
_LONG_LINE_THRESHOLD = 2_500

# Approximate shuffle bytes for one endpoint of a pair, excluding its text.
_END_BYTES = 48


def remove_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Deduplicate lines across documents, and add ``n_lines`` and ``n_removed``.

    Texts are split on line feeds. After normalisation, linked lines have an edit distance of at
    most ``1 - min_similarity`` times the longer line's length. The candidate search is tuned for a
    similarity of 0.8 or more, and can miss lines whose edits are spread over most of their words.
    The first occurrence is determined by ascending id (nulls first), then by line number.
    Lines without a letter or digit are always kept.

    Every row is returned. A null or empty text has no lines and is unchanged; a text with all its
    lines removed becomes empty. Rows with the same id and text count as one document and get the
    same result. Different texts with the same id are ordered by checksum.
    """
    key = document_key(id_column, text_column)
    corpus = docs.select(
        key.alias("document"), text_or_empty(text_column).alias("text")
    )
    with Scratch(docs.sparkSession, "zstd") as scratch:
        lines = scratch.keep(_distinct_lines(corpus))
        size = total(lines, F.col("length"))
        passes = Passes.for_table(
            docs.sparkSession, size + SKETCH_BYTES * lines.count()
        )
        verify = partial(_similar_pairs, lines, size, min_similarity, passes, scratch)
        are_similar = partial(_are_similar, min_similarity=min_similarity)
        roots = link_similar_lines(
            lines, min_similarity, passes, scratch, verify, are_similar
        )
        retained = materialize(_retained_line_numbers(lines, roots, scratch))

    key_column = get_unused_column_name(docs, "document")
    retained_column = get_unused_column_name(docs, "staying")
    joined = docs.withColumn(key_column, key).join(
        retained.toDF(key_column, retained_column), key_column, "left"
    )
    return _rebuild_documents(joined, text_column, retained_column).drop(
        key_column, retained_column
    )


def simhash(groups: GroupedData, hashes: Column, weights: Column) -> DataFrame:
    """Compute each group's ``fingerprint``: the bits set in 64-bit hashes by a weighted majority.

    Each sum packs the counters for two bits, one in each half of a long. Both halves are biased so
    that a tie falls just below their bit 30, which then indicates a strict majority. Comparing the
    counters individually would generate a method too long for the JVM to compile.
    """
    sums = {
        f"votes_{bit}": F.sum(
            F.shiftright(hashes, bit).bitwiseAND(_PACKED_HALVES_MASK) * weights
        )
        for bit in range(32)
    }
    bias = (2**30 - 1 - F.shiftright(F.sum(weights), 1)) * _PACKED_HALVES_MASK
    bits = [
        F.shiftleft(
            F.shiftright(F.col(name) + F.col("top_up"), 30).bitwiseAND(
                _PACKED_HALVES_MASK
            ),
            bit,
        )
        for bit, name in enumerate(sums)
    ]
    while len(bits) > 1:
        bits = [left.bitwiseOR(right) for left, right in zip(bits[::2], bits[1::2])]
    return (
        groups.agg(
            bias.alias("top_up"), *[expr.alias(name) for name, expr in sums.items()]
        )
        .withColumn("fingerprint", bits[0])
        .drop("top_up", *sums)
    )


def pigeonhole_buckets(max_distance: int, count: int) -> BucketingScheme:
    """Bucket fingerprints by bit blocks, as close ones differ in at most ``max_distance`` blocks.

    Any block count finds the same pairs. More blocks mean more buckets per fingerprint but fewer
    random collisions in each, so the cheapest block count for ``count`` fingerprints is chosen.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("The distance must be from 0 to 16 bits.")

    def estimate_load(num_blocks: int) -> float:
        return count / 2 ** (64 * (num_blocks - max_distance) / num_blocks)

    num_blocks = min(
        range(max_distance + 1, max_distance + 5),
        key=lambda n: math.comb(n, max_distance)
        * (_COMPARISONS_PER_ROW + estimate_load(n)),
    )
    blocks = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + start)
        for start, end in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    block_subsets = enumerate(combinations(blocks, num_blocks - max_distance))
    bucket_ids = F.array(
        *[F.xxhash64(F.lit(i), *subset) for i, subset in block_subsets]
    )
    return BucketingScheme(
        bucket_ids, bucket_ids, max_distance, estimate_load(num_blocks)
    )


def within_edit_distance(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the rows whose space-joined ``a_words`` and ``b_words`` meet ``min_similarity``.

    Two cheap upper bounds on the distance are tried first. When most words are shared, one is the
    cost of deleting and inserting everything outside a common subsequence. For long lines, the
    other is the chunked edit distance. Unresolved pairs fall back to the full quadratic comparison.
    """
    a = F.col("a_words")
    b = F.col("b_words")
    max_edits = F.col("allowed")
    texts = [F.array_join(words, " ") for words in (a, b)]
    a_length, b_length = map(F.length, texts)
    upper_bound = (
        a_length
        + b_length
        + 2
        - 2 * _common_subsequence_length(a, b, F.col("b_phrases"))
    )
    distance = F.call_function("levenshtein", *texts, max_edits)
    has_high_overlap = 5 * F.size(F.array_except(a, b)) <= F.size(a)
    is_fast_match = F.isnotnull("b_phrases") & (upper_bound <= max_edits)
    is_fast_match |= (a_length >= _LONG_LINE_THRESHOLD) & (
        _chunked_edit_distance(*texts) <= max_edits
    )
    is_similar = (F.abs(a_length - b_length) <= max_edits) & (
        is_fast_match | (distance >= 0)
    )
    return (
        pairs.withColumn(
            "allowed", max_edit_distance(F.greatest(a_length, b_length), min_similarity)
        )
        .withColumn(
            "b_phrases",
            F.when(has_high_overlap, F.transform(b, lambda _, i: _word_trigram(b, i))),
        )
        # A filter would be pushed down below these columns and recompute them on every use.
        .withColumn("similar", F.explode(F.when(is_similar, F.array(F.lit(True)))))
        .select(*pairs.columns)
    )


def _are_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Build a join condition on two texts that is equivalent to :func:`within_edit_distance`."""
    max_edits = max_edit_distance(F.greatest(F.length(a), F.length(b)), min_similarity)
    is_fast_match = (F.length(a) >= _LONG_LINE_THRESHOLD) & (
        _chunked_edit_distance(a, b) <= max_edits
    )
    return is_fast_match | (F.call_function("levenshtein", a, b, max_edits) >= 0)


def _chunked_edit_distance(a: Column, b: Column) -> Column:
    """Sum the edit distances of corresponding chunks, giving an upper bound on the true distance.

    Scattered edits misalign two texts by about the square root of their length, so the chunk size
    scales with that.
    """
    num_chunks = F.ceil(F.sqrt(F.length(a)) / 16)

    def get_chunk(text: Column, index: Column) -> Column:
        chunk_size = F.ceil(F.length(text) / num_chunks)
        return F.substring(text, index * chunk_size + 1, chunk_size)

    def add_chunk_distance(acc: Column, index: Column) -> Column:
        return acc + F.levenshtein(get_chunk(a, index), get_chunk(b, index))

    return F.aggregate(
        F.sequence(F.lit(0), num_chunks - 1), F.lit(0), add_chunk_distance
    )


def _common_subsequence_length(a: Column, b: Column, b_trigrams: Column) -> Column:
    """Return the character length of a common word subsequence, counting a space after each word.

    Words are matched greedily. On a mismatch, the next trigram of ``a`` is looked up in ``b``.
    """

    def build_state(cursor: Column, length: Column) -> Column:
        return F.struct(cursor.cast("int").alias("cursor"), length.alias("length"))

    def match_word(state: Column, index: Column) -> Column:
        word, cursor = F.get(a, index), state["cursor"]
        offset = F.array_position(
            F.slice(b_trigrams, cursor + 1, F.size(b)), _word_trigram(a, index)
        )
        new_length = state["length"] + F.length(word) + 1
        return (
            F.when(F.get(b, cursor) == word, build_state(cursor + 1, new_length))
            .when(offset > 0, build_state(cursor + offset, new_length))
            .otherwise(state)
        )

    indices = F.sequence(F.lit(0), F.size(a) - 1)
    return F.aggregate(indices, build_state(F.lit(0), F.lit(0)), match_word)["length"]


def _word_trigram(words: Column, start: Column) -> Column:
    return F.concat_ws(" ", *[F.get(words, start + offset) for offset in range(3)])


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(_WORD), 0)


def _distinct_lines(corpus: DataFrame) -> DataFrame:
    """Return one ``node`` per normalised ``line``, with its ``length`` and ``first`` occurrence."""
    return (
        corpus.select(
            "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(F.col("line").rlike(_WORD))
        .groupBy(F.array_join(_words(F.col("line")), " ").alias("line"))
        .agg(F.min(F.struct("document", "number")).alias("first"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.length("line")}
        )
    )


def _similar_pairs(
    lines: DataFrame,
    size: int,
    min_similarity: float,
    passes: Passes,
    scratch: Scratch,
    pairs: DataFrame,
) -> DataFrame:
    """Keep the pairs whose lines are similar. ``size`` is the total character count of ``lines``.

    A single join fetches the text of both endpoints: once per pair for ``a``, and once per distinct
    ``b`` via an unpaired row. Rows for the same line are stored together so that the repeated text
    compresses well.
    """

    def join_line_text(key_partition: KeyPartition) -> DataFrame:
        texts = (
            lines.filter(key_partition.holds("node"))
            .select("node", "line")
            .toDF("a", "a_line")
        )
        return (
            endpoints.filter(key_partition.holds("a"))
            .join(texts, "a")
            .sortWithinPartitions("a")
        )

    def verify_pairs(key_partition: KeyPartition) -> DataFrame:
        texts = enriched.filter(F.isnull("b")).select("a", "a_line").toDF("b", "b_line")
        words = [F.split(f"{side}_line", " ").alias(f"{side}_words") for side in "ab"]
        # Spark would size these tasks by their small input, ignoring the cost of the comparisons.
        num_partitions = shuffle_partitions(lines.sparkSession)
        left, right = (
            side.filter(key_partition.holds("b")).repartition(num_partitions, "b")
            for side in (enriched, texts)
        )
        candidates = left.join(right, "b").select("a", "b", *words)
        return within_edit_distance(candidates, min_similarity).select("a", "b")

    with scratch.nested() as local_scratch:
        pairs = local_scratch.keep(pairs)
        if pairs.isEmpty():
            return pairs.limit(0)
        b_nodes = pairs.select(F.col("b").alias("a")).distinct()
        endpoints = pairs.unionByName(b_nodes, allowMissingColumns=True)
        enriched = passes.keep(local_scratch, size, join_line_text)
        return passes.keep(
            scratch,
            total(enriched, _END_BYTES + F.octet_length("a_line")),
            verify_pairs,
        )


def _retained_line_numbers(
    lines: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    """Collect, per document, the line numbers that are the first occurrence in their component."""
    members = roots.union(roots.select("root", "root").distinct())
    grouped = scratch.keep(lines.join(members, "node", "left").select("first", "root"))
    singletons = grouped.filter(F.isnull("root")).select("first")
    canonical = (
        grouped.filter(F.isnotnull("root"))
        .groupBy("root")
        .agg(F.min("first"))
        .drop("root")
    )
    line_numbers = F.collect_list("first.number").alias("numbers")
    return singletons.union(canonical).groupBy("first.document").agg(line_numbers)


def _rebuild_documents(
    docs: DataFrame, text_column: str, retained_column: str
) -> DataFrame:
    text = F.col(text_column)
    lines_column = get_unused_column_name(docs, "lines")
    non_word_indices = F.transform(
        lines_column, lambda line, i: F.when(~line.rlike(_WORD), i)
    )
    line_numbers = F.sort_array(
        F.concat(
            F.coalesce(retained_column, F.array()), F.array_compact(non_word_indices)
        )
    )
    deduped_text = F.array_join(
        F.transform(retained_column, lambda i: F.get(lines_column, i)), "\n"
    )
    return (
        docs.withColumn(
            lines_column, F.when(text != "", F.split(text, "\n")).otherwise(F.array())
        )
        .withColumn(retained_column, line_numbers)
        .withColumns(
            {
                text_column: F.when(text.isNotNull(), deduped_text),
                "n_lines": F.size(lines_column).cast("long"),
                "n_removed": (F.size(lines_column) - F.size(retained_column)).cast(
                    "long"
                ),
            }
        )
        .drop(lines_column)
    )
