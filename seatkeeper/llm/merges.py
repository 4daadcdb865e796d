"""Vectorised byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). Greedy longest match proposes a sequence for
each word, all adjacent pairs are validated in one batch, and only words with an invalid pair fall
back to step-by-step merging.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from seatkeeper.llm.arrays import (
    counts_to_offsets,
    offsets_to_group_ids,
    find_run_starts,
    expand_counts,
)

_NONE = -1
_NO_MERGE_RANK = (1 << 31) - 1

# Lockstep merging is quadratic in word length, so longer words use a priority queue.
_LOCKSTEP_SYMBOLS = 48

# A ragged array: the concatenated symbols or tokens of all words, and each word's offsets.
RaggedWords = tuple[np.ndarray, np.ndarray]


class IntegerHashMap:
    """An integer-to-integer hash map with vectorised lookups."""

    def __init__(self, mapping: Mapping[int, int], default: int):
        self._keys = pd.Index(np.fromiter(mapping, np.int64, len(mapping)))
        self._values = np.array([*mapping.values(), default], np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class MergeTable:
    """BPE merge rules as (left, right, result) ids in rank order, over a ``size``-id vocabulary."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self._size = size
        self._ranks = {
            left * size + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [result for _, _, result in merges]
        self._result_table = np.array(self._results, np.int64)
        self._rank_table = IntegerHashMap(self._ranks, _NO_MERGE_RANK)

        # The rank and the two inputs of the merge that produces each token from its own text.
        self._births, self._lefts, self._rights = np.full((3, size), _NONE)
        self._build_trie(self._trace_births(merges))

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> RaggedWords:
        """Encode each word's symbols as BPE tokens."""
        tokens, token_offsets = self.propose(symbols, offsets)
        word_ids = offsets_to_group_ids(token_offsets)
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        invalid = np.zeros(len(offsets) - 1, bool)
        invalid[
            word_ids[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True

        return _replace_words(
            tokens,
            token_offsets,
            invalid,
            self.merge(*_select_words(symbols, offsets, invalid)),
        )

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> RaggedWords:
        """Tokenize each word by greedy longest match, from left to right."""
        longest = symbols.copy()
        ends = np.arange(len(symbols)) + 1
        word_ends = offsets[1:][offsets_to_group_ids(offsets)]
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            in_bounds = starts + depth < word_ends[starts]
            starts = starts[in_bounds]
            nodes = self._trie[nodes[in_bounds] * self._size + symbols[starts + depth]]
            starts = starts[nodes != _NONE]
            nodes = nodes[nodes != _NONE]
            depth = depth + 1
            tokens = self._node_tokens[nodes]
            match_idx = starts[tokens != _NONE]
            longest[match_idx], ends[match_idx] = (
                tokens[tokens != _NONE],
                match_idx + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1][np.diff(offsets) > 0]
        while len(positions):
            is_token_start[positions] = True
            positions = ends[positions][ends[positions] < word_ends[positions]]
        return longest[is_token_start], counts_to_offsets(is_token_start)[offsets]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None
    ) -> np.ndarray:
        """Flag the token pairs whose boundary no merge crosses (before rank ``until``, if given).

        Both tokens' merges are undone in reverse order. At each step, the two subtokens at the
        boundary must not have a merge that ranks before the one most recently undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        until = np.full(len(left), _NO_MERGE_RANK) if until is None else until
        while len(pair_idx):
            crossed = self._rank_table[left * self._size + right] < until
            is_compatible[pair_idx[crossed]] = False
            is_active = ~crossed & (
                np.maximum(self._births[left], self._births[right]) != _NONE
            )
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
            # Merges of equal rank apply from left to right, so undo the right one first on a tie.
            undo_left = self._births[left] > self._births[right]
            until = np.where(undo_left, self._births[left], self._births[right] + 1)
            left = np.where(undo_left, self._rights[left], left)
            right = np.where(undo_left, right, self._lefts[right])
        return is_compatible

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> RaggedWords:
        """Run exact BPE on each word: repeatedly merge the lowest-rank pair, leftmost first."""
        is_long = np.diff(offsets) > _LOCKSTEP_SYMBOLS
        bounds = zip(offsets[:-1][is_long], offsets[1:][is_long], strict=True)
        encoded = [
            self._merge_by_queue(symbols[start:stop].tolist()) for start, stop in bounds
        ]
        lengths = np.fromiter(map(len, encoded), np.int64)
        long_words = np.fromiter(
            chain.from_iterable(encoded), np.int64
        ), counts_to_offsets(lengths)
        return _replace_words(
            *self._merge_in_lockstep(symbols, offsets, ~is_long), is_long, long_words
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, offsets: np.ndarray, mask: np.ndarray
    ) -> RaggedWords:
        """Apply one merge per iteration to each word selected by ``mask``, until none remain."""
        tokens = symbols.copy()
        word_ids = offsets_to_group_ids(offsets)
        active = np.flatnonzero(mask[word_ids])
        while len(active):
            word_starts = find_run_starts(word_ids[active])
            ranks = self._rank_table[
                tokens[active] * self._size + np.roll(tokens[active], -1)
            ]
            ranks[word_starts - 1] = _NO_MERGE_RANK
            # Pack the position into the low bits so the minimum is the leftmost lowest-rank pair.
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(active)), word_starts),
                1 << 32,
            )
            has_merge = min_ranks != _NO_MERGE_RANK
            tokens[active[positions[has_merge]]] = self._result_table[
                min_ranks[has_merge]
            ]
            tokens[active[positions[has_merge] + 1]] = _NONE
            in_merged_word = np.repeat(
                has_merge, np.diff(word_starts, append=len(active))
            )
            active = active[in_merged_word & (tokens[active] != _NONE)]
        return tokens[tokens != _NONE], counts_to_offsets(tokens != _NONE)[offsets]

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        size, get_rank = self._size, self._ranks.get
        tokens, end = list(symbols), len(symbols)
        next_links = list(range(1, end + 1))
        prev_links = list(range(-1, end))
        heap = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(tokens))
            if (rank := get_rank(left * size + right)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_links[pos]
            if (
                right_pos == end
                or get_rank(tokens[pos] * size + tokens[right_pos]) != rank
            ):
                continue
            tokens[pos], tokens[right_pos] = self._results[rank], _NONE
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (
                prev_pos >= 0
                and (new_rank := get_rank(tokens[prev_pos] * size + tokens[pos]))
                is not None
            ):
                heapq.heappush(heap, (new_rank, prev_pos))
            if next_pos < end:
                if (
                    new_rank := get_rank(tokens[pos] * size + tokens[next_pos])
                ) is not None:
                    heapq.heappush(heap, (new_rank, pos))
        return [token for token in tokens if token != _NONE]

    def _trace_births(
        self, merges: Sequence[tuple[int, int, int]]
    ) -> dict[int, tuple[int, ...]]:
        """Find tokens that encode their own text, record their merges and return their symbols."""
        left, right, result = np.array(merges, np.int64).reshape(-1, 3).T
        reachable = np.ones(self._size, bool)
        reachable[result] = False
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(reachable).tolist()
        }
        pending = np.zeros(len(merges), bool)
        pending[list(self._ranks.values())] = True
        while len(
            ranks := np.flatnonzero(pending & reachable[left] & reachable[right])
        ):
            pending[ranks] = False
            ranks = ranks[
                np.maximum(self._births[left[ranks]], self._births[right[ranks]])
                < ranks
            ]
            ranks = ranks[self.compatible(left[ranks], right[ranks], until=ranks)]
            new_tokens = result[ranks]
            reachable[new_tokens], self._births[new_tokens] = True, ranks
            self._lefts[new_tokens], self._rights[new_tokens] = (
                left[ranks],
                right[ranks],
            )
            for left_id, right_id, token in (merges[rank] for rank in ranks.tolist()):
                token_symbols[token] = token_symbols[left_id] + token_symbols[right_id]
        return token_symbols

    def _build_trie(self, token_symbols: Mapping[int, tuple[int, ...]]) -> None:
        """Build the token trie. Symbol ids serve as first-level nodes, so no root is needed."""
        children: dict[int, int] = {}
        node_tokens = {}
        for token, (node, *suffix) in token_symbols.items():
            for symbol in suffix:
                node = children.setdefault(
                    node * self._size + symbol, self._size + len(children)
                )
            node_tokens[node] = token
        self._trie = IntegerHashMap(children, _NONE)
        self._node_tokens = np.full(self._size + len(children), _NONE)
        self._node_tokens[list(node_tokens)] = list(node_tokens.values())


def _gather_words(
    values: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> RaggedWords:
    word_ids, positions = expand_counts(counts)
    return values[starts[word_ids] + positions], counts_to_offsets(counts)


def _select_words(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> RaggedWords:
    return _gather_words(values, offsets[:-1][mask], np.diff(offsets)[mask])


def _replace_words(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray, replacements: RaggedWords
) -> RaggedWords:
    """Replace the words selected by ``mask`` with ``replacements``, in order."""
    new_values, new_offsets = replacements
    starts = offsets[:-1].copy()
    counts = np.diff(offsets)
    starts[mask], counts[mask] = len(values) + new_offsets[:-1], np.diff(new_offsets)
    return _gather_words(np.concatenate([values, new_values]), starts, counts)
