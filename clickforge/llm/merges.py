"""Byte-pair encoding (BPE) merges, using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree holds ``rank * size + i`` for the pair that starts at symbol ``i``, and
a node holds the minimum of its children, so the root identifies the leftmost pair of lowest rank.
Each merge updates three leaves in logarithmic time, and merging stops when no pair is mergeable.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from clickforge.llm.arrays import Ragged, concat_ranges

_TOMBSTONE = -1
# Longer words are too rare to benefit from vectorization, so they are merged one at a time.
_MAX_VECTORIZED_LENGTH = 128


@dataclass(frozen=True)
class MergeRules:
    """Rule ``r`` merges ``pairs[r]``, packed as ``left << 32 | right``, into ``results[r]``."""

    pairs: pd.Index
    results: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "MergeRules":
        """Build from ``(left, right, result)`` ids in rank order, keeping each pair's last rule."""
        left, right, results = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last = ~pairs.duplicated(keep="last")
        return cls(pairs[is_last], results[is_last])

    def apply(self, words: Ragged) -> Ragged:
        """Merge each row of symbol ids until no rule applies."""
        symbols = words.values.astype(np.int64)
        sizes = words.sizes
        for depth in range(1, _MAX_VECTORIZED_LENGTH.bit_length()):
            size = 1 << depth
            rows = np.flatnonzero((sizes > size // 2) & (sizes <= size))
            symbol_indices = concat_ranges(words.offsets[rows], sizes[rows])
            leaf_indices = concat_ranges(
                np.arange(len(rows)) * 2 * size + size, sizes[rows]
            )
            leaves = np.full(len(rows) * 2 * size + 1, _TOMBSTONE)
            leaves[leaf_indices] = symbols[symbol_indices]
            self._merge_in_step(leaves, depth)
            symbols[symbol_indices] = leaves[leaf_indices]
        merged = words.holding(symbols)
        long_rows = np.flatnonzero(sizes > _MAX_VECTORIZED_LENGTH)
        if len(long_rows):
            ranks = {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
            results = self.results.tolist()
            for row in long_rows:
                merged[row][:] = _merge_word(merged[row].tolist(), ranks, results)
        return merged.holding(symbols.astype(np.int32)).keep(symbols != _TOMBSTONE)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, len(self.results), ranks)

    def _merge_in_step(self, symbols: np.ndarray, depth: int) -> None:
        """Merge a batch of words in place, as a vectorized version of :func:`_merge_word`.

        Node ``n`` of word ``w`` is at index ``2 * size * w + n``, and symbols are stored at the
        leaf indices. The last entry of ``symbols`` is a sentinel for missing neighbours.
        """
        size, sentinel = 1 << depth, len(symbols) - 1
        unmergeable = len(self.results) << depth
        pair_starts = np.flatnonzero(
            (symbols[:-1] != _TOMBSTONE) & (symbols[1:] != _TOMBSTONE)
        )
        next_pos, prev_pos = np.full((2, len(symbols)), sentinel)
        next_pos[pair_starts], prev_pos[pair_starts + 1] = pair_starts + 1, pair_starts

        def compute_keys(slots: np.ndarray) -> np.ndarray:
            return (
                self._ranks(symbols[slots], symbols[next_pos[slots]]) << depth
                | slots & size - 1
            )

        def update(slots: np.ndarray, keys: np.ndarray | int) -> None:
            nodes = slots & 2 * size - 1
            tree_offsets = slots - nodes
            tree[slots] = keys
            for _ in range(depth):
                keys = np.minimum(keys, tree[tree_offsets + (nodes ^ 1)])
                nodes >>= 1
                tree[tree_offsets + nodes] = keys

        tree = np.full(sentinel, unmergeable)
        tree[pair_starts] = compute_keys(pair_starts)
        by_word = tree.reshape(-1, 2 * size)
        for node in range(size - 1, 0, -1):
            by_word[:, node] = np.minimum(
                by_word[:, 2 * node], by_word[:, 2 * node + 1]
            )

        roots = np.arange(1, sentinel, 2 * size)
        while len(roots := roots[tree[roots] < unmergeable]):
            min_keys = tree[roots]
            left = roots - 1 + size + (min_keys & size - 1)
            right = next_pos[left]
            symbols[left], symbols[right] = self.results[min_keys >> depth], _TOMBSTONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            predecessors = prev_pos[left][prev_pos[left] != sentinel]
            update(right, unmergeable)
            update(left, compute_keys(left))
            update(predecessors, compute_keys(predecessors))


def _merge_word(
    word: list[int], ranks: dict[int, int], results: list[int]
) -> list[int]:
    """Return the merged symbols of one word, with ``_TOMBSTONE`` in place of removed symbols."""
    depth = len(word).bit_length()
    sentinel = len(word)
    size, unranked = 1 << depth, len(results)
    symbols = [*word, _TOMBSTONE]
    next_pos = list(range(1, sentinel + 2))
    prev_pos = [sentinel, *range(sentinel)]
    tree = [unranked << depth] * (2 * size)

    def update(pos: int) -> None:
        rank = ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], unranked)
        node, key = size + pos, rank << depth | pos
        while node and tree[node] != key:
            tree[node] = key
            key = min(key, tree[node ^ 1])
            node >>= 1

    for pos in range(sentinel - 1):
        update(pos)
    while (rank := tree[1] >> depth) < unranked:
        left = tree[1] & size - 1
        right = next_pos[left]
        symbols[left], symbols[right] = results[rank], _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (right, left, prev_pos[left]):
            if pos != sentinel:
                update(pos)
    return symbols[:-1]
