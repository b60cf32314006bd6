"""Small synthetic text corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import line_dedup
from tests.support import create_df

# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "computed",
    "document",
    "row",
    "lines",
    "staying",
    "found",
    "digest",
    "rank",
    "key",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İSTANBUL ΟΔΟΣ École é 中文 😀 no break\x00nul\x1cfs\x85nel",
    "a" * 3_000,
    "same line\nsame line\n\n\nsame line\r\n",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random words from a large vocabulary, so any two texts have negligible overlap."""
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_word(rng: random.Random, text: str) -> str:
    """Return the text with one randomly chosen word replaced."""
    words = text.split(" ")
    words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Enumerate the given and edge-case texts, then add a duplicate row, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    rng = random.Random(99)
    return [
        *rows,
        rows[0],
        (1, generate_text(rng, 60)),
        (None, generate_text(rng, 60)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows plus ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_columns(result: DataFrame) -> list:
    """Collect the rows, asserting unique column names and unchanged ``CONFLICTING_COLUMNS``."""
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def spy_on_pair_comparisons(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Patch ``within_edit_distance`` and return a list that records each call's pair count."""
    batch_sizes = []
    original = line_dedup.within_edit_distance

    def spy(pairs: DataFrame, min_similarity: float) -> DataFrame:
        batch_sizes.append(pairs.count())
        return original(pairs, min_similarity)

    monkeypatch.setattr(line_dedup, "within_edit_distance", spy)
    return batch_sizes


def load_sample_texts(sample_dir: str, count: int) -> list[str]:
    """Load the first ``count`` texts from the sample corpus."""
    return pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:count]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def split_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def bitwise_majority(hashes: Sequence[int]) -> int:
    """Return a mask of the bits that are set in more than half of the hashes."""
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(nodes: Iterable, has_edge) -> dict:
    """Map each distinct node to its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
