"""Vectorized byte-pair encoding (BPE) merges over a flat array of symbols from many words."""

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets


class MergeTable:
    """BPE merge rules as ``(left, right, result)`` token ids, in ascending rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self._results = np.array(rules, np.int64).reshape(-1, 3).T
        self._no_rank = len(rules)
        keys = left << 32 | right
        order = np.argsort(keys)
        # Append a sentinel larger than any pair key so binary search results stay in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_rank)

        # Trained rules only use tokens of lower rank. In that case no merge can create a pair of
        # lower rank than its own, so all occurrences of a word's best pair can merge in one round.
        rank_by_token = {result: rank for rank, (_, _, result) in enumerate(rules)}
        self._in_training_order = all(
            rank_by_token.get(token, -1) < rank
            for rank, rule in enumerate(rules)
            for token in rule[:2]
        )

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and per-word token counts for concatenated words of the given lengths.

        Each round merges the lowest-ranked pair of every word. Finished words are dropped from the
        active set, and only pairs adjacent to a merge are looked up again.
        """
        tokens = symbols.astype(np.int64)
        output_mask = np.ones(len(tokens), bool)
        positions = np.arange(len(tokens))
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.empty(len(tokens), np.int64)
        stale_idx = positions
        while len(positions):
            next_idx = np.minimum(stale_idx + 1, len(positions) - 1)
            has_pair = (next_idx != stale_idx) & (
                word_ids[next_idx] == word_ids[stale_idx]
            )
            pair_ranks = self._rank(
                tokens[positions[stale_idx]], tokens[positions[next_idx]]
            )
            ranks[stale_idx] = np.where(has_pair, pair_ranks, self._no_rank)

            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            sizes = np.diff(starts, append=len(ranks))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks < self._no_rank
            merge_idx = self._without_conflicts(
                np.flatnonzero(is_active & (ranks == min_ranks)), word_ids
            )
            tokens[positions[merge_idx]] = self._results[ranks[merge_idx]]
            output_mask[positions[merge_idx + 1]] = is_active[merge_idx + 1] = False

            is_stale = np.zeros(len(positions), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            stale_idx = np.flatnonzero(is_stale[is_active])
            positions = positions[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
        return tokens[output_mask], np.diff(
            lengths_to_offsets(output_mask)[lengths_to_offsets(lengths)]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_rank
        )

    def _without_conflicts(
        self, pair_idx: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left.

        If the rules are not in training order, keep only the leftmost pair of each word.
        """
        if not self._in_training_order:
            return pair_idx[np.diff(word_ids[pair_idx], prepend=-1) > 0]
        run_starts = np.maximum.accumulate(
            np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
        )
        return pair_idx[(pair_idx - run_starts) % 2 == 0]
