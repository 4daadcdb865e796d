"""Index a block of queries once, so that every shard can score its documents against them.

Queries are clustered by vocabulary, which may correspond to a language. A document's word weights
are summed with dense matrix products for the common words of its nearest group, and with posting
lists for all other words and queries. Each shared word is counted exactly once, so the grouping
affects only performance, never the scores.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from seatkeeper.llm.arrays import (
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_run_starts,
    get_group_indices,
)

# Number of frequent words that represent a vocabulary.
_NUM_DISTINCTIVE_WORDS = 64
_MIN_GROUP_SIZE = 16
_MAX_GROUPS = 8

# A word shared by more than this fraction of the query pairs considered is cheaper to score with a
# matrix product than with a posting list. Matrix size is capped, and words that do not fit remain
# in posting lists.
_DENSITY_THRESHOLD = 1 / 64
_DENSE_CELLS = 1 << 21

# Posting lists are split into strips of this width, which are faster to copy than single entries.
_STRIP_WIDTH = 4

# Approximate number of strips per batch, chosen so that a batch stays in the CPU cache.
_STRIPS_PER_READ = 1 << 13


class RaggedArray(NamedTuple):
    """Integer lists stored contiguously: list i is ``members[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    members: np.ndarray

    def counts(self, list_ids: np.ndarray, num_values: int) -> np.ndarray:
        """Count how many of the selected lists contain each value in ``range(num_values)``."""
        return np.bincount(
            self.members.take(get_group_indices(self.offsets, list_ids)[0]),
            minlength=num_values,
        )


class QueryGroup(NamedTuple):
    """Queries with a similar vocabulary, occupying ``columns`` of the score matrix.

    ``telling`` and ``common`` hold the ids of the group's distinctive and common words. ``wide``
    is a bitmap of the leading common words over all queries, and ``narrow`` is a bitmap of the rest
    over the group's queries. Posting list ``first_list + i`` holds the queries that contain
    ``common[i]`` but are not covered by either bitmap.
    """

    columns: slice
    telling: np.ndarray
    common: np.ndarray
    wide: np.ndarray
    narrow: np.ndarray
    first_list: int


class QueryBlock(NamedTuple):
    """An inverted index of query word sets. Column i of the score matrix is query ``order[i]``.

    Posting list i, stored in ``strips[offsets[i]:offsets[i + 1]]``, holds the columns that contain
    ``words[i]``. Its last strip is padded with dummy columns beyond the query columns. Words are
    sorted in ascending order, and their lists are followed by an empty one for out-of-vocabulary
    words.
    """

    words: np.ndarray
    order: np.ndarray
    groups: list[QueryGroup]
    offsets: np.ndarray
    strips: np.ndarray

    @property
    def size(self) -> int:
        """The number of queries."""
        return len(self.order)


def build_query_block(
    words: np.ndarray, queries_by_word: RaggedArray, words_by_query: RaggedArray
) -> QueryBlock:
    """Build a query block from each word's query ids and each query's word ids."""
    num_queries = len(words_by_query.offsets) - 1
    query_counts = np.diff(queries_by_word.offsets)
    vocabularies = _cluster_vocabularies(queries_by_word, words_by_query)
    group_ids = np.argmax(
        [
            queries_by_word.counts(distinctive_words, num_queries)
            for distinctive_words in vocabularies
        ],
        axis=0,
    )
    order = np.argsort(group_ids, kind="stable")
    columns = RaggedArray(
        queries_by_word.offsets, np.argsort(order).take(queries_by_word.members)
    )

    posting_lists = [(columns.members, np.append(query_counts, 0))]
    groups, first_list = [], len(words) + 1
    for start, stop in pairwise(
        [*find_run_starts(group_ids[order]).tolist(), num_queries]
    ):
        in_group_counts = words_by_query.counts(order[start:stop], len(words))
        wide_words, narrow_words = _select_dense_words(
            in_group_counts, query_counts - in_group_counts, stop - start, num_queries
        )
        wide_bitmap, wide_postings = _marks(columns, wide_words, 0, num_queries)
        narrow_bitmap, narrow_postings = _marks(columns, narrow_words, start, stop)
        distinctive_words, common_words = vocabularies[
            group_ids[order[start]]
        ], np.append(wide_words, narrow_words)
        groups.append(
            QueryGroup(
                slice(start, stop),
                distinctive_words,
                common_words,
                wide_bitmap,
                narrow_bitmap,
                first_list,
            )
        )
        posting_lists += wide_postings, narrow_postings
        first_list += len(common_words)
    postings, sizes = map(np.concatenate, zip(*posting_lists, strict=True))
    return QueryBlock(
        words, order, groups, *_build_strips(postings, sizes, num_queries)
    )


class BlockScorer:
    """Scoring state for a query block, built once and reused across shards."""

    def __init__(self, queries: QueryBlock):
        self.queries = queries
        self.by_group = [GroupScorer(queries, group) for group in queries.groups]
        # Per-word bitmask of the groups for which the word is distinctive.
        self._telling = np.zeros(
            len(queries.words) + 1, np.min_scalar_type(2**_MAX_GROUPS - 1)
        )
        for group_id, group in enumerate(queries.groups):
            self._telling[group.telling] |= 1 << group_id

    def nearest_groups(self, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each document's group by most distinctive-word matches; ties go to the first."""
        bitmasks = self._telling.take(words)
        match_indices = np.flatnonzero(bitmasks > 0)
        bitmasks, offsets = bitmasks.take(match_indices), np.searchsorted(
            match_indices, offsets
        )
        cumulative_matches = [
            counts_to_offsets(bitmasks >> group_id & 1)[offsets]
            for group_id in range(len(self.by_group))
        ]
        return np.diff(cumulative_matches).argmax(axis=0)


class GroupScorer:
    """Scores documents against all queries, optimized for documents with one group's vocabulary."""

    def __init__(self, queries: QueryBlock, group: QueryGroup):
        self._queries = queries
        self._group = group
        group_size = group.columns.stop - group.columns.start
        self._wide = np.unpackbits(group.wide, 1, queries.size + _STRIP_WIDTH).astype(
            np.float32
        )
        self._narrow = np.unpackbits(group.narrow, 1, group_size).astype(np.float32)
        self._lists = np.arange(len(queries.words) + 1, dtype=np.int32)
        self._lists[group.common] = group.first_list + np.arange(len(group.common))

    def scores(
        self, offsets: np.ndarray, words: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return one score row per document, given word ids and weights in CSR layout."""
        list_ids = self._lists.take(words).astype(np.intp)
        scores = self._products(offsets, list_ids, weights)
        self._add_listed(scores, offsets, list_ids, weights)
        return scores[:, : self._queries.size]

    def _products(
        self, offsets: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        dense_indices = np.flatnonzero(list_ids >= self._group.first_list)
        matrix = np.zeros((len(offsets) - 1, len(self._group.common)), np.float32)
        base_indices = (
            offsets_to_group_ids(np.searchsorted(dense_indices, offsets))
            * matrix.shape[1]
            - self._group.first_list
        )
        matrix.reshape(-1)[base_indices + list_ids.take(dense_indices)] = weights.take(
            dense_indices
        )
        scores = matrix[:, : len(self._wide)] @ self._wide
        scores[:, self._group.columns] += matrix[:, len(self._wide) :] @ self._narrow
        return scores

    def _add_listed(
        self,
        scores: np.ndarray,
        offsets: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        starts = self._queries.offsets.take(list_ids)
        sizes = (self._queries.offsets[1:].take(list_ids) - starts).astype(np.intp)
        strip_offsets = counts_to_offsets(sizes)[offsets]
        # The view replaces an unpickled dtype, which can make ``np.add.at`` miss its fast path.
        weights = weights.view(np.float32)
        batch_starts = find_run_starts(strip_offsets[:-1] // _STRIPS_PER_READ)
        for batch_start, batch_stop in pairwise([*batch_starts.tolist(), len(scores)]):
            word_slice = slice(offsets[batch_start], offsets[batch_stop])
            strips = self._queries.strips.take(
                concat_ranges(starts[word_slice], sizes[word_slice]), axis=0
            )
            columns = strips.reshape(-1).astype(np.intp)
            posting_weights = np.repeat(
                weights[word_slice], sizes[word_slice] * _STRIP_WIDTH
            )
            bounds = (
                (
                    strip_offsets[batch_start : batch_stop + 1]
                    - strip_offsets[batch_start]
                )
                * _STRIP_WIDTH
            ).tolist()
            for row, (start, stop) in zip(
                scores[batch_start:batch_stop], pairwise(bounds), strict=True
            ):
                np.add.at(row, columns[start:stop], posting_weights[start:stop])


def _cluster_vocabularies(
    queries_by_word: RaggedArray, words_by_query: RaggedArray
) -> list[np.ndarray]:
    """Greedily cluster queries around typical ones and return each cluster's distinctive words."""
    num_queries = len(words_by_query.offsets) - 1
    counts = np.diff(queries_by_word.offsets)
    unassigned = np.arange(num_queries)
    vocabularies = []
    for _ in range(_MAX_GROUPS):
        frequent_word_counts = queries_by_word.counts(
            _top_k_indices(counts, _NUM_DISTINCTIVE_WORDS), num_queries
        )
        seed_query = unassigned[frequent_word_counts[unassigned].argmax(keepdims=True)]
        seed_words = _top_k_indices(
            counts * words_by_query.counts(seed_query, len(counts)),
            _NUM_DISTINCTIVE_WORDS,
        )
        is_similar = (
            queries_by_word.counts(seed_words, num_queries)[unassigned]
            >= len(seed_words) / 2
        )
        cluster_counts = words_by_query.counts(unassigned[is_similar], len(counts))
        unassigned = unassigned[~is_similar]
        distinctive_words = _top_k_indices(cluster_counts, _NUM_DISTINCTIVE_WORDS)
        is_new = all(
            np.isin(distinctive_words, other).sum() < len(distinctive_words) / 2
            for other in vocabularies
        )
        if not vocabularies or (is_new and is_similar.sum() >= _MIN_GROUP_SIZE):
            vocabularies.append(distinctive_words)
        if len(unassigned) < _MIN_GROUP_SIZE:
            break
        counts -= cluster_counts
    return vocabularies


def _select_dense_words(
    in_group_counts: np.ndarray,
    out_group_counts: np.ndarray,
    group_size: int,
    num_queries: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the words for the dense matrices over all queries (wide) and one group (narrow).

    Assumes that a word's frequency in a group's documents is proportional to ``in_group_counts``.
    """
    wide_words = _top_k_indices(
        in_group_counts * out_group_counts,
        _DENSE_CELLS // num_queries,
        _DENSITY_THRESHOLD * group_size * num_queries,
    )
    pair_counts = in_group_counts * (in_group_counts - 1)
    pair_counts[wide_words] = 0
    return wide_words, _top_k_indices(
        pair_counts,
        _DENSE_CELLS // group_size,
        _DENSITY_THRESHOLD * group_size * group_size,
    )


def _marks(
    columns: RaggedArray, words: np.ndarray, start: int, stop: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return per-word bitmaps of the in-range columns, plus the other postings and their counts."""
    indices, sizes = get_group_indices(columns.offsets, words)
    rows = offsets_to_group_ids(counts_to_offsets(sizes))
    postings = columns.members.take(indices)
    in_range = (start <= postings) & (postings < stop)
    bitmap = np.zeros((len(words), stop - start), bool)
    bitmap[rows[in_range], postings[in_range] - start] = True
    remaining = postings[~in_range], np.bincount(rows[~in_range], minlength=len(words))
    return np.packbits(bitmap, axis=1), remaining


def _build_strips(
    columns: np.ndarray, sizes: np.ndarray, pad_start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and strips for posting lists, padded with columns from ``pad_start`` on."""
    offsets = counts_to_offsets(-(-sizes // _STRIP_WIDTH))
    padding = np.arange(
        pad_start,
        pad_start + _STRIP_WIDTH,
        dtype=np.min_scalar_type(pad_start + _STRIP_WIDTH),
    )
    strips = np.tile(padding, offsets[-1])
    strips[concat_ranges(offsets[:-1] * _STRIP_WIDTH, sizes)] = columns
    return offsets.astype(np.int32), strips.reshape(-1, _STRIP_WIDTH)


def _top_k_indices(counts: np.ndarray, k: int, above: float = 0) -> np.ndarray:
    """Return the indices of the ``k`` largest counts that exceed ``above``."""
    candidates = np.flatnonzero(counts > above)
    if 0 < k < len(candidates):
        candidates = candidates[
            counts[candidates] >= np.partition(counts[candidates], -k)[-k]
        ]
    return candidates[np.argsort(-counts[candidates], kind="stable")[:k]]
