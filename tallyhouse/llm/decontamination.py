"""Detection of benchmark questions and answers in a corpus, to prevent test set leakage.

Documents and benchmark items are both normalised to lowercase alphanumeric words. Each word n-gram
of an item becomes a pattern in an Aho-Corasick automaton, which scans each document in one pass.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.columns import get_unused_column_name, utf8
from tallyhouse.llm.intervals import merge_intervals
from tallyhouse.llm.words import ALPHANUMERIC, Words
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.folders import Scratch, materialize

WINDOW_WORDS = 10

# An automaton uses about 500 bytes of task memory per byte of benchmark text.
BYTES_PER_AUTOMATON = 2**19

_ITEMS_TYPE = "array<string>"
_SPANS_TYPE = (
    "array<struct<start_word: long, end_word: long, start_char: long, end_char: long>>"
)


def with_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with the benchmark.

    N-grams of ``window`` words are built separately for each column in ``item_texts``, such as a
    question and an answer; a shorter text forms a single n-gram. A word is a hit if it is part of
    any matched n-gram. The new columns are ``n_words``, ``n_hit``, ``contaminated``, ``items`` (the
    matched item ids as sorted strings) and the ``spans`` of hits. Spans are zero-based,
    end-exclusive word and character offsets into the original text.

    Null and empty texts have no words in either input. Items with a null id still match but are
    not listed, and duplicate items are listed once. Document rows are evaluated independently.

    A benchmark larger than ``bytes_per_automaton`` is hash-partitioned into shards of about that
    size. Each additional shard costs another scan of the corpus but does not change the result.
    """
    items = benchmark_df.select(
        F.col(item_id).cast("string").alias("id"),
        F.explode(F.array(*map(utf8, item_texts))).alias("text"),
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / bytes_per_automaton)
    shard_id = F.pmod(F.xxhash64("id", "text"), F.lit(num_shards))
    final_shard, *other_shards = (
        items.filter(shard_id == index) for index in range(num_shards)
    )

    if not other_shards:
        return _scan(_with_null_matches(docs_df), text_column, final_shard, window)
    digest_column = get_unused_column_name(docs_df, "digest")
    matches_df = _find_matches_by_digest(
        docs_df.select(F.col(text_column).alias("text")), other_shards, window
    )
    annotated_df = docs_df.withColumn(
        digest_column, F.sha2(utf8(text_column), 256)
    ).drop("items", "spans")
    annotated_df = lookup_join(
        annotated_df,
        matches_df.withColumnRenamed("digest", digest_column),
        [digest_column],
    ).drop(digest_column)
    return _scan(annotated_df, text_column, final_shard, window)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return uncontaminated rows unchanged. ``options`` are passed to :func:`with_overlaps`."""
    nested_df = docs_df.select(
        F.col(text_column).alias("text"), F.struct("*").alias("row")
    )
    return (
        with_overlaps(nested_df, benchmark_df, **options)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def _with_null_matches(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        {"items": F.lit(None).cast(_ITEMS_TYPE), "spans": F.lit(None).cast(_SPANS_TYPE)}
    )


def _find_matches_by_digest(
    texts_df: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return the matches from all shards for each distinct contaminated text, keyed by digest."""
    with Scratch(texts_df.sparkSession) as scratch:
        match_dfs = []
        for shard in shards:
            contaminated_df = _scan(
                _with_null_matches(texts_df), "text", shard, window
            ).filter("contaminated")
            digest = F.sha2(utf8("text"), 256).alias("digest")
            match_dfs.append(
                scratch.keep(
                    contaminated_df.select(digest, "items", "spans").distinct()
                )
            )
        aggregations = [
            F.flatten(F.collect_list(name)).alias(name) for name in ("items", "spans")
        ]
        return materialize(
            reduce(DataFrame.union, match_dfs).groupBy("digest").agg(*aggregations)
        )


def _scan(
    docs_df: DataFrame, text_column: str, items: DataFrame, window: int
) -> DataFrame:
    """Scan with one automaton and merge its matches into the existing ``items`` and ``spans``."""
    scanner_factory = partial(_Scanner, items.toArrow(), window)
    input_columns = [utf8(text_column), F.col("items"), F.col("spans")]
    output_schema = (
        f"n_words long, n_hit long, items {_ITEMS_TYPE}, spans {_SPANS_TYPE}"
    )
    scanned_df = with_computed_columns(
        docs_df, input_columns, output_schema, scanner_factory
    )
    return scanned_df.withColumn("contaminated", F.col("n_hit") > 0)


class _Scanner:
    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        ids_by_pattern = defaultdict(set)
        for index, item_id in enumerate(items["id"].to_pylist()):
            if item_words := [
                word for word in words.normalised(index).split(" ") if word
            ]:
                for start in range(max(len(item_words) - window, 0) + 1):
                    ids_by_pattern[
                        f" {' '.join(item_words[start : start + window])} "
                    ].add(item_id)
        self._owners = [tuple(ids - {None}) for ids in ids_by_pattern.values()]
        self._automaton = ahocorasick.Automaton()
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, (pattern_id, len(pattern) - 1))
        self._automaton.make_automaton()

    def __call__(
        self, texts: pa.Array, items: pa.Array, spans: pa.Array
    ) -> dict[str, Sequence]:
        words = Words(texts, ALPHANUMERIC)
        result = {"n_words": words.counts, "n_hit": [], "items": [], "spans": []}
        for index, (prior_ids, prior_spans) in enumerate(
            zip(items.to_pylist(), spans.to_pylist())
        ):
            matched_ids, intervals = self._search(words, index)
            intervals = merge_intervals(
                intervals
                + [[span["start_word"], span["end_word"]] for span in prior_spans or []]
            )
            result["n_hit"].append(sum(end - start for start, end in intervals))
            result["items"].append(sorted(matched_ids.union(prior_ids or [])))
            result["spans"].append(
                list(map(tuple, words.located(index, intervals))) if intervals else []
            )
        return result

    def _search(
        self, words: Words, text_index: int
    ) -> tuple[set[str], list[list[int]]]:
        matches = (
            list(self._automaton.iter(words.normalised(text_index)))
            if self._owners
            else []
        )
        if not matches:
            return set(), []
        pattern_ids = {pattern_id for _, (pattern_id, _) in matches}
        matched_ids = {
            item_id
            for pattern_id in pattern_ids
            for item_id in self._owners[pattern_id]
        }
        match_offsets = [(end - width, end) for end, (_, width) in matches]
        return matched_ids, words.words_before(text_index, match_offsets).tolist()
