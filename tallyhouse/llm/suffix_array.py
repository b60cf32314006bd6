"""Build suffix arrays by induced sorting, and permuted longest common prefix (PLCP) arrays.

Construction uses SA-IS (Nong, Zhang and Chan, 2009). Its two scans are vectorized in batches: all
entries before the next empty slot are final, so their predecessors can be induced together.
The PLCP computation follows Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, expand_ranges

_EMPTY = -1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix starts in lexicographic order. Symbols must be small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    sorted_lms = lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type)
    if len(lms_positions) > 1:
        by_substring = sorter.run(lms_positions)
        order = (np.cumsum(is_lms) - 1)[by_substring[is_lms[by_substring]]]
        ranks = _rank_lms_substrings(text, lms_positions, order)
        sorted_lms = lms_positions[
            order if ranks.max() + 1 == len(ranks) else suffix_array(ranks)
        ]
    return sorter.run(sorted_lms)


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each suffix of a byte text, return the LCP length with its suffix array predecessor.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) pairs are compared, eight bytes at a time.
    """
    size, positions = len(text), np.arange(len(text))
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    preceding_bytes = np.concatenate([[-1], text[:-1], [-2]]).astype(np.int16)
    uint64_view = np.ndarray(size + 1, "<u8", text.tobytes() + bytes(8), strides=(1,))

    match_ends = np.zeros(size, np.int64)
    left = starts = np.flatnonzero(
        preceding_bytes[:size] != preceding_bytes[predecessors]
    )
    right = predecessors[starts]
    while len(starts):
        diff_bits = uint64_view[left] ^ uint64_view[right]
        match_lengths = np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        match_lengths = np.minimum(match_lengths, size - np.maximum(left, right))
        match_ends[starts] = left + match_lengths
        active = np.flatnonzero(match_lengths == 8)
        starts = starts[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). The last one is always L-type."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions, given their order."""
    # The last substring reaches the end of the text. A length of 0 keeps it distinct from the rest.
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[order]
    differs = lengths[1:] != lengths[:-1]
    pairs = np.flatnonzero(~differs)
    left = expand_ranges(starts[pairs], lengths[pairs])
    right = left + np.repeat(starts[pairs + 1] - starts[pairs], lengths[pairs])
    differs[pairs] = (
        np.diff(
            lengths_to_offsets(text[left] != text[right])[
                lengths_to_offsets(lengths[pairs])
            ]
        )
        > 0
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(differs)
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the LMS suffixes, bucketed by first symbol."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text.astype(np.promote_types(text.dtype, np.int16))
        bucket_sizes = np.bincount(
            2 * self._text + is_s_type, minlength=2 * int(text.max()) + 2
        )
        self._bounds = lengths_to_offsets(bucket_sizes)[::2]
        self._for_smaller = np.repeat(
            np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes
        )
        # The symbol before each suffix, if that position is L-type (larger) or S-type (smaller).
        self._larger_before = np.insert(
            np.where(is_s_type, _EMPTY, self._text), 0, _EMPTY
        )
        self._smaller_before = np.insert(
            np.where(is_s_type, self._text, _EMPTY), 0, _EMPTY
        )

    def run(self, lms_positions: np.ndarray) -> np.ndarray:
        text = self._text
        last_suffix = np.array([len(self._text) - 1])
        # Slots that the first scan must skip hold suffix 0, which induces nothing.
        slots = np.where(self._for_smaller, 0, _EMPTY)
        heads = self._bounds[:-1].copy()
        tails = len(text) - self._bounds[1:]
        _append_to_buckets(
            slots[::-1], tails.copy(), text[lms_positions[::-1]], lms_positions[::-1]
        )
        _append_to_buckets(slots, heads, text[last_suffix], last_suffix)
        _induce_scan(slots, heads, self._larger_before)
        slots[self._for_smaller] = _EMPTY
        _induce_scan(slots[::-1], tails, self._smaller_before)
        return slots


def _induce_scan(
    slots: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    cursor, batch = 0, slots[:0]
    while cursor < len(slots):
        batch = slots[cursor : cursor + 2 * len(batch) + 1024]
        if batch[first_empty := batch.argmin()] == _EMPTY:
            batch = batch[:first_empty]
        cursor += len(batch)
        symbols = preceding_symbols[batch]
        active = (symbols != _EMPTY).nonzero()[0]
        _append_to_buckets(slots, heads, symbols[active], batch[active] - 1)


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, symbols: np.ndarray, starts: np.ndarray
) -> None:
    """Write suffixes to the next free slots of their buckets, preserving their order."""
    order = symbols.argsort(kind="stable")
    symbols = symbols[order].astype(np.intp)
    slot_indices = (
        heads[symbols] + np.arange(len(symbols)) - symbols.searchsorted(symbols)
    )
    slots[slot_indices] = starts[order]
    heads[symbols] = slot_indices + 1
