"""Plan how tokens are packed into context windows, using document lengths and BM25 neighbours.

A lane is a sequence of windows in which the document that overflows one window seeds the next.
Lanes advance together so that one search handles a block of seeds. Each seed greedily selects the
highest-ranked unused document in the corpus, and retries if other seeds have used all its hits.
Once no unused documents remain, incomplete windows are cleared and repacked into fewer lanes, and
finally into a single lane. As a result, at most one window is partially filled.

Documents are selected on the executors, and the plan is yielded in batches. The driver stores the
open windows and two 32-bit integers per document. Documents in closed windows are pruned from the
index, so later searches scan less data.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count

import numpy as np

from seatkeeper.llm.bm25 import ShardIndex
from seatkeeper.llm.neighbours import CorpusIndex
from seatkeeper.llm.query_blocks import QueryBlock

# The low bits of a sequence id hold its position within the lane; the high bits hold the lane id.
_SEQUENCE_BITS = 32

# Longer lanes need more searches but leave less to repack.
_WINDOWS_PER_LANE = 8
_MAX_LANES = 4096

# Limit the memory used per search. Excess seeds and hits are deferred to a later search.
_SEED_TOKENS_PER_SEARCH = 1 << 22
_HITS_PER_SEARCH = 1 << 21

# Compact the index into a new copy once unpacked documents fall to this fraction of its tokens.
# A higher fraction reduces reads, but the copies use more disk space.
_SHRINK_SHARE = 1 / 4

# Flush a batch once this many pieces are buffered.
_PIECES_PER_BATCH = 1 << 16

PIECE_FIELDS = ("number", "start", "length", "sequence_id", "offset")


@dataclass
class _Lane:
    """State of a lane's open window. The first piece belongs to the seed document."""

    sequence_id: int
    filled: int = 0
    pieces: list[tuple[int, ...]] = field(default_factory=list)

    @property
    def seed(self) -> int:
        return self.pieces[0][0]


class ContextWindowPlanner:
    """Packs documents of the given lengths into windows, identifying each by its index position."""

    def __init__(self, index: CorpusIndex, lengths: np.ndarray, window: int):
        self._index = index
        self._lengths = lengths
        self._window = window
        self._left = lengths.copy()
        self._indexed_tokens = int(lengths.sum())
        self._fetched: dict[tuple[int, ...], QueryBlock] = {}
        self._placed = array("q")
        self._new_lanes = (_Lane(lane_id << _SEQUENCE_BITS) for lane_id in count())

    def plan(self, max_local_tokens: int) -> Iterator[np.ndarray]:
        """Yield the packing plan in batches, with one row of ``PIECE_FIELDS`` per piece.

        The final ``max_local_tokens`` tokens are searched in memory by a single task.
        """
        while (remaining_tokens := int(self._left.sum())) > max(
            max_local_tokens, self._window
        ):
            num_lanes = min(
                remaining_tokens // (self._window * _WINDOWS_PER_LANE) + 1, _MAX_LANES
            )
            yield from self._fill_together(
                [next(self._new_lanes) for _ in range(num_lanes)]
            )
        if remaining_tokens:
            self._fill_alone(next(self._new_lanes))
        yield self._batch()

    def _fill_together(self, lanes: list[_Lane]) -> Iterator[np.ndarray]:
        unused_docs = self._unused(np.flatnonzero(self._left))
        block_size = len(lanes)
        while True:
            for lane in lanes:
                while (
                    not lane.filled and (doc_idx := next(unused_docs, None)) is not None
                ):
                    self._take(lane, doc_idx)
            if not self._left.any():
                break
            self._shrink_index(lanes)
            block_size = self._fitting(lanes[:block_size])
            active, pending = (
                sorted(lanes[:block_size], key=lambda lane: lane.seed),
                lanes[block_size:],
            )
            lanes = pending + lanes[:block_size]
            num_completed = sum(
                any(self._take(lane, doc_idx) for doc_idx in selected)
                for lane, selected in zip(
                    active, self._search(active, pending), strict=True
                )
            )
            if len(self._placed) >= _PIECES_PER_BATCH * len(PIECE_FIELDS):
                yield self._batch()
            # When seeds contend for documents, fewer seeds with more hits each make more progress.
            block_size = min(2 * num_completed + 1, len(lanes))
        for lane in lanes:
            for doc_idx, _, length, *_ in lane.pieces:
                self._left[doc_idx] = length

    def _fitting(self, lanes: list[_Lane]) -> int:
        """Return how many leading lanes fit in one search's seed token budget (at least one)."""
        cumulative_tokens = np.cumsum(self._lengths[[lane.seed for lane in lanes]])
        return max(int(np.searchsorted(cumulative_tokens, _SEED_TOKENS_PER_SEARCH)), 1)

    def _shrink_index(self, lanes: list[_Lane]) -> None:
        # Keep documents in open windows: seeds are still needed as queries, and any may be repacked.
        keep_mask = self._left > 0
        keep_mask[[doc_idx for lane in lanes for doc_idx, *_ in lane.pieces]] = True
        retained_tokens = int(self._lengths.sum(where=keep_mask))
        if retained_tokens <= _SHRINK_SHARE * self._indexed_tokens:
            self._index, self._indexed_tokens = (
                self._index.only(keep_mask),
                retained_tokens,
            )

    def _search(self, lanes: list[_Lane], pending: list[_Lane]) -> list[list[int]]:
        """Return the documents to append to each lane next.

        If the pending lanes fill a block, the same scan prefetches that block's queries. They are
        reused only if the next search has exactly those seeds, as happens when every current lane
        completes its window.
        """
        seeds = tuple(lane.seed for lane in lanes)
        queries = self._fetched.get(seeds) or self._index.subset(np.array(seeds))
        self._fetched.clear()
        sizes = np.minimum(self._left, self._window).astype(
            np.min_scalar_type(self._window)
        )
        selector = partial(
            _select_neighbours,
            rooms=[self._window - lane.filled for lane in lanes],
            sizes=sizes,
        )
        search_args = (
            queries,
            sizes > 0,
            max(_HITS_PER_SEARCH // len(lanes), 1),
            selector,
        )
        block_size = self._fitting(pending[: 2 * len(lanes) + 1])
        if block_size >= len(pending):
            return self._index.best(*search_args)
        next_seeds = tuple(sorted(lane.seed for lane in pending[:block_size]))
        selections, self._fetched[next_seeds] = self._index.best_and_queries(
            *search_args, np.array(next_seeds)
        )
        return selections

    def _fill_alone(self, lane: _Lane) -> None:
        doc_indices = np.flatnonzero(self._left)
        compute_order = partial(
            _compute_lane_order,
            sizes=self._left[doc_indices].tolist(),
            window=self._window,
        )
        for doc_idx in doc_indices[
            self._index.subset(doc_indices, compute_order)
        ].tolist():
            self._take(lane, doc_idx)
        self._close(lane)

    def _batch(self) -> np.ndarray:
        buffered, self._placed = self._placed, array("q")
        return np.array(buffered, np.int64).reshape(-1, len(PIECE_FIELDS))

    def _unused(self, doc_indices: np.ndarray) -> Iterator[int]:
        """Lazily yield the documents that are still unused when the iterator reaches them."""
        return (
            int(doc_idx)
            for doc_idx in doc_indices[self._left[doc_indices] > 0]
            if self._left[doc_idx]
        )

    def _take(self, lane: _Lane, doc_idx: int) -> bool:
        """Append a document's remaining tokens and return whether a window was completed."""
        initial_sequence_id = lane.sequence_id
        total = int(self._lengths[doc_idx])
        remaining = int(self._left[doc_idx])
        self._left[doc_idx] = 0
        while remaining:
            length = min(remaining, self._window - lane.filled)
            lane.pieces.append(
                (doc_idx, total - remaining, length, lane.sequence_id, lane.filled)
            )
            lane.filled += length
            remaining -= length
            if lane.filled == self._window:
                self._close(lane)
        return lane.sequence_id > initial_sequence_id

    def _close(self, lane: _Lane) -> None:
        for piece in lane.pieces:
            self._placed.extend(piece)
        lane.sequence_id, lane.filled, lane.pieces = lane.sequence_id + 1, 0, []


def _select_neighbours(
    rankings: Iterator[np.ndarray], rooms: list[int], sizes: np.ndarray
) -> list[list[int]]:
    """Greedily select each seed's top unused hits until its capacity in ``rooms`` is filled."""
    is_unused = sizes > 0
    selections = [[] for _ in rooms]
    for selected, hits, capacity in zip(selections, rankings, rooms, strict=True):
        for doc_idx in map(int, hits[is_unused[hits]]):
            selected.append(doc_idx)
            capacity -= int(sizes[doc_idx])
            if capacity <= 0:
                break
        is_unused[selected] = False
    return selections


def _compute_lane_order(index: ShardIndex, sizes: list[int], window: int) -> list[int]:
    """Return the order in which to pack all documents of an index into a single lane."""
    used_penalty = np.zeros(len(sizes))
    scores, order, filled = used_penalty.copy(), [], 0
    for _ in sizes:
        best_idx = int(scores.argmax())
        used_penalty[best_idx] = scores[best_idx] = -np.inf
        order.append(best_idx)
        filled = (filled + sizes[best_idx]) % window
        # If this is the only document in the open window, it becomes the seed.
        if 0 < filled <= sizes[best_idx]:
            scores = index.scores(best_idx) + used_penalty
    return order
