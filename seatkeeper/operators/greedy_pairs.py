"""Greedy closest-first matching within one timeline slice, run on executors by ``exclusive``.

A query and a prompt that are each other's best remaining match are paired by the closest-first
rule regardless of other entries. The nearest-neighbour chain from any entry ends either at such a
pair or at an entry outside the slice, in which case the whole chain is left unresolved.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.string()), ("prompt_id", pa.string()), ("distance_ms", pa.int64())]
)


class _Piles:
    """Unmatched queries or prompts, stored as one stack per timestamp with the lowest id on top.

    Entries are identified by the 1-based rank of their id. Rank 0 is a sentinel for the nearest
    entry outside the slice, and blocks its stack from being matched.
    """

    def __init__(self, entries: Iterable[tuple[int, int]]):
        self.times, self.ranks = [], []
        for at, group in groupby(entries, itemgetter(0)):
            self.times.append(at)
            self.ranks.append([rank for _, rank in group])
        self._tops = [ranks[-1] for ranks in self.ranks]
        self.blocked = [top == 0 for top in self._tops]
        self._skip = {-1: {}, 1: {}}

    def best_for(self, at: int, tolerance_ms: int) -> tuple[int, int, int] | None:
        """Return (distance, rank, stack index) of the best match within the tolerance, or None."""
        times, best = self.times, None
        right = bisect_left(times, at)
        for index in (self._filled(right - 1, -1), self._filled(right, 1)):
            distance = (
                abs(times[index] - at) // 1000
                if 0 <= index < len(times)
                else tolerance_ms
            )
            if distance < tolerance_ms:
                # Distances are truncated to milliseconds, so farther stacks may tie with this one.
                radius_us = distance * 1000 + 999
                start = (
                    index
                    if index >= right
                    else bisect_left(times, at - radius_us, 0, index)
                )
                end = (
                    index + 1
                    if index < right
                    else bisect_right(times, at + radius_us, index)
                )
                min_rank = min(self._tops[start:end])
                candidate = (distance, min_rank, self._tops.index(min_rank, start))
                best = min(best or candidate, candidate)
        return best

    def take(self, index: int) -> int:
        """Pop the top entry of a stack and return its rank."""
        ranks = self.ranks[index]
        rank = ranks.pop()
        self._tops[index] = ranks[-1] if ranks else sys.maxsize
        if not ranks:
            self._skip[-1][index], self._skip[1][index] = index - 1, index + 1
        return rank

    def undecided(self, candidates: "_Piles", tolerance_ms: int) -> Iterator[int]:
        """Yield the ranks of unmatched entries that still have a candidate within the tolerance."""
        for at, ranks in zip(self.times, self.ranks):
            if ranks and candidates.best_for(at, tolerance_ms):
                yield from filter(None, ranks)

    def _filled(self, index: int, direction: int) -> int:
        """Advance ``index`` past empty stacks in a direction. The result may be out of bounds."""
        skip = self._skip[direction]
        while index in skip:
            skip[index] = skip.get(skip[index], skip[index])
            index = skip[index]
        return index


def pair_slice(entries: pa.Table, tolerance_ms: int) -> pa.Table:
    """Return a slice's confirmed pairs, plus its unresolved entries with null for the other id."""
    entries = entries.sort_by("entry_id")
    ids = [None, *entries["entry_id"].drop_null().to_pylist()]
    ranks = pa.array(
        [*range(1, len(ids)), *[0] * entries["entry_id"].null_count], pa.int64()
    )
    sort_keys = [
        ("engine_id", "ascending"),
        ("at", "ascending"),
        ("rank", "descending"),
    ]
    ranked = entries.select(["engine_id", "is_prompt", "at"]).append_column(
        "rank", ranks
    )
    results = []
    for _, group in groupby(
        zip(*ranked.sort_by(sort_keys).to_pydict().values()), itemgetter(0)
    ):
        rows = list(group)
        queries = _Piles(row[2:] for row in rows if not row[1])
        prompts = _Piles(row[2:] for row in rows if row[1])
        pairs = _iter_confirmed_pairs(queries, prompts, tolerance_ms)
        results += (
            (ids[query], ids[prompt], distance) for query, prompt, distance in pairs
        )
        if any(queries.blocked) or any(prompts.blocked):
            results += (
                (ids[q], None, None) for q in queries.undecided(prompts, tolerance_ms)
            )
            results += (
                (None, ids[p], None) for p in prompts.undecided(queries, tolerance_ms)
            )
    return (
        pa.table(list(zip(*results)), schema=_RESULT_SCHEMA)
        if results
        else _RESULT_SCHEMA.empty_table()
    )


def _iter_confirmed_pairs(
    queries: _Piles, prompts: _Piles, tolerance_ms: int
) -> Iterator[tuple[int, int, int]]:
    for start in range(len(queries.times)):
        # Alternating query and prompt stack indices, each the best match of the previous one.
        chain = [start]
        while chain and queries.ranks[start] and not queries.blocked[start]:
            current, candidates = (
                (queries, prompts) if len(chain) % 2 else (prompts, queries)
            )
            best = candidates.best_for(current.times[chain[-1]], tolerance_ms)
            if best is None:
                break
            distance, _, partner = best
            if candidates.blocked[partner]:
                current.blocked[chain.pop()] = True
            elif len(chain) > 1 and partner == chain[-2]:
                query, prompt = (
                    (chain[-1], partner) if current is queries else (partner, chain[-1])
                )
                yield queries.take(query), prompts.take(prompt), distance
                del chain[max(len(chain) - 2, 1) :]
            else:
                chain.append(partner)
