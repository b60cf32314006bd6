"""Fuzzy hashing of fingerprints with the perfect Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, its nearest
codeword. Flipping one bit therefore gives a word whose nearest codeword is within distance 4 of the
original, and only one or six codewords are that close. Their indices are the word's fuzzy keys.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then
either one segment is identical, or two segments differ by one bit each. So a fingerprint is indexed
by each segment and by each pair of nearest codewords, and probes each pair of fuzzy keys.
Pairing the keys gives 2 ** 24 buckets, compared with only 2 ** 12 for single codewords.
"""

from functools import cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hamming import BucketingScheme

MAX_DISTANCE = 4

# Code length, check bit count and generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_LENGTH = 23
_CHECK_BITS = 11
_GENERATOR = 0b110001110101
_INDEX_BITS = _LENGTH - _CHECK_BITS
_ENTRY_BYTES = 6 * len("4095,")

# Bit offset and width of each segment. Segments are zero-padded to the code length.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def with_fuzzy_keys(df: DataFrame) -> DataFrame:
    """Add ``fuzzy_keys``, the :func:`nearby_codewords` of each ``fingerprint`` segment."""
    return df.withColumn(
        "fuzzy_keys", F.transform(F.array(*_segments()), nearby_codewords)
    )


def golay_buckets(max_distance: int, count: int) -> BucketingScheme:
    """Build a bucketing scheme for ``count`` rows produced by :func:`with_fuzzy_keys`.

    Every pair within ``max_distance`` bits collides in at least one bucket.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find all pairs only up to {MAX_DISTANCE} bits apart."
        )
    exact_buckets = F.array(
        *[
            _bucket(table_id, F.lit(0), bits)
            for table_id, bits in enumerate(_segments())
        ]
    )
    keys = [F.col("fuzzy_keys")[segment] for segment in range(len(_SEGMENTS))]
    key_pairs = list(enumerate(combinations(keys, 2), len(keys)))
    index_buckets = F.array(
        *[_bucket(table_id, left[0], right[0]) for table_id, (left, right) in key_pairs]
    )
    probe_buckets = [
        _all_buckets(table_id, left, right) for table_id, (left, right) in key_pairs
    ]
    return BucketingScheme(
        F.concat(exact_buckets, index_buckets),
        F.concat(exact_buckets, *probe_buckets),
        max_distance,
        count / 2**21,
    )


def nearby_codewords(word: Column) -> Column:
    """Return the indices of the codewords within four bits of a 23-bit word, nearest first."""

    def compute_parity(check_bit: int) -> Column:
        mask = sum(
            (_remainder(1 << bit) >> check_bit & 1) << bit for bit in range(_LENGTH)
        )
        return F.shiftleft(F.bit_count(word.bitwiseAND(mask)).bitwiseAND(1), check_bit)

    syndrome = sum(map(compute_parity, range(_CHECK_BITS)))
    entry = F.substr(
        F.lit(_build_decoding_table()), syndrome * _ENTRY_BYTES + 1, F.lit(_ENTRY_BYTES)
    )
    error_patterns = F.split(F.rtrim(entry.cast("string")), ",").cast("array<long>")
    return F.transform(
        error_patterns, lambda error: F.shiftright(word, _CHECK_BITS).bitwiseXOR(error)
    )


@cache
def _build_decoding_table() -> bytes:
    """Map each syndrome to the index bits of its error patterns of weight <= 4, ordered by weight.

    Entries are fixed-width so that the table is a single literal in the query plan.
    """
    error_patterns = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(_LENGTH), weight):
            error = sum(1 << bit for bit in bits)
            error_patterns[_remainder(error)].append(str(error >> _CHECK_BITS))
    return "".join(
        ",".join(entry).ljust(_ENTRY_BYTES) for entry in error_patterns
    ).encode()


def _segments() -> list[Column]:
    return [
        F.shiftrightunsigned("fingerprint", offset).bitwiseAND(2**width - 1)
        for offset, width in _SEGMENTS
    ]


def _remainder(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR << (word.bit_length() - _CHECK_BITS - 1)
    return word


def _bucket(table_id: int, high: Column, low: Column) -> Column:
    return F.shiftleft(high, _INDEX_BITS) + low + (table_id << 2 * _INDEX_BITS)


def _all_buckets(table_id: int, left_keys: Column, right_keys: Column) -> Column:
    nested_buckets = F.transform(
        left_keys, lambda x: F.transform(right_keys, lambda y: _bucket(table_id, x, y))
    )
    return F.flatten(nested_buckets)
