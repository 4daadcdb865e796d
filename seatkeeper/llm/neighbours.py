"""Exact BM25 corpus search: broadcast a block of seed queries to every shard and merge the hits.

Documents are numbered globally across shards. Cost is the number of seeds times the number of
remaining candidate documents, so using every document as a seed is quadratic in corpus size.

Postings and hits stay on the executors. One task merges them for each block and applies the
caller's ``finalize`` callback, so only its return value is collected to the driver. A single scan
of the shards can both search for one block and build the queries for the next.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.llm import bm25
from seatkeeper.llm.arrays import to_binary_array
from seatkeeper.llm.query_blocks import BlockScorer, QueryBlock

# A hit is a sortable int64: score in the high bits, bitwise-inverted document number in the low.
_DOC_NUMBER_BITS = 32
_DOC_NUMBER_MASK = (1 << _DOC_NUMBER_BITS) - 1

# Results are split into rows of this size so that Spark does not need large buffers for them.
_ROW_BYTES = 1 << 16

# Indexes are stored in rows of this size so that searches can read them without large buffers.
_INDEX_ROW_BYTES = 1 << 18

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Result = TypeVar("Result")


def split_index_into_rows(index_bytes: bytes) -> pa.Array:
    """Split a serialized index into binary rows for storage."""
    offsets = np.append(
        np.arange(0, len(index_bytes), _INDEX_ROW_BYTES), len(index_bytes)
    )
    return to_binary_array(np.frombuffer(index_bytes, np.uint8), offsets)


class CorpusIndex:
    """One serialized ``index`` per ``shard``, numbering documents from ``shard_offsets[shard]``.

    An index may span consecutive rows of one partition. When there are more partitions than cores,
    each task reads several of them, which does not affect the results.
    """

    def __init__(self, indexes_df: DataFrame, shard_offsets: np.ndarray):
        if shard_offsets[-1] > _DOC_NUMBER_MASK:
            raise ValueError(
                f"at most {_DOC_NUMBER_MASK} documents can be searched together"
            )
        self._indexes = indexes_df
        self._partitions = indexes_df.rdd.getNumPartitions()
        self._firsts = shard_offsets

    def subset(
        self,
        doc_numbers: np.ndarray,
        finalize: Callable[[bm25.ShardIndex], Result] = bm25.ShardIndex.queries,
    ) -> Result:
        """Apply ``finalize`` to an index of ``doc_numbers``, which must be in ascending order."""
        return self._scan(self._gathering(doc_numbers, finalize))[0]

    def best(
        self,
        queries: QueryBlock,
        doc_mask: np.ndarray,
        depth: int,
        finalize: Callable[[Iterator[np.ndarray]], Result] = list,
    ) -> Result:
        """Rank the documents in ``doc_mask`` for each query and apply ``finalize`` to the top hits.

        The budget of ``depth`` hits is split evenly across partitions. Each ranking is truncated
        where the first partition exhausts its budget, so it never skips a document and always
        includes the top hit. Ties go to the lower document number.
        """
        return self._scan(self._ranking(queries, doc_mask, depth, finalize))[0]

    def best_and_queries(
        self,
        queries: QueryBlock,
        doc_mask: np.ndarray,
        depth: int,
        finalize: Callable[[Iterator[np.ndarray]], Result],
        next_seeds: np.ndarray,
    ) -> tuple[Result, QueryBlock]:
        """Compute ``best`` and ``subset(next_seeds)`` in a single scan of the shards."""
        ranking_request = self._ranking(queries, doc_mask, depth, finalize)
        return self._scan(
            ranking_request, self._gathering(next_seeds, bm25.ShardIndex.queries)
        )

    def only(self, doc_mask: np.ndarray) -> Self:
        """Return a pruned, checkpointed copy with the same results for the selected documents."""
        spark = self._indexes.sparkSession
        offsets = self._firsts
        bitmap_bc = spark.sparkContext.broadcast(np.packbits(doc_mask))

        def prune_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, index in _iter_shard_indexes(_iter_rows(batches)):
                rows = split_index_into_rows(
                    index.to_bytes(
                        _places(bitmap_bc.value, *offsets[shard : shard + 2])
                    )
                )
                yield pa.record_batch({"shard": [shard] * len(rows), "index": rows})

        with session.setting(spark, _ARROW_BATCH_BYTES_CONF, "1MB"):
            pruned_df = self._indexes.mapInArrow(
                prune_shards, "shard long, index binary"
            )
            return type(self)(session.checkpoint(pruned_df), offsets)

    def _gathering(self, doc_numbers: np.ndarray, finalize: Callable) -> "_Request":
        doc_mask = np.zeros(self._firsts[-1], bool)
        doc_mask[doc_numbers] = True
        merge = partial(_index, documents=len(doc_numbers))
        return _Request(doc_mask, partial(_Postings, doc_numbers), merge, finalize)

    def _ranking(
        self, queries: QueryBlock, doc_mask: np.ndarray, depth: int, finalize: Callable
    ) -> "_Request":
        partition_k = ceil(depth / self._partitions)
        merge = partial(_iter_rankings, depth=partition_k)
        return _Request(
            doc_mask, partial(_TopKCollector, queries, partition_k), merge, finalize
        )

    def _scan(self, *requests: "_Request") -> tuple:
        """Return each request's result, scanning the shards once with one merge task apiece."""
        spark = self._indexes.sparkSession
        offsets = self._firsts
        sc = spark.sparkContext
        visitors_bc = sc.broadcast(
            [(np.packbits(req.wanted), req.visitor) for req in requests]
        )
        reducers_bc = sc.broadcast([(req.merge, req.use) for req in requests])

        def scan_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            visitors = [
                (bitmap, make_visitor()) for bitmap, make_visitor in visitors_bc.value
            ]
            for _, rows in groupby(_iter_rows(batches), itemgetter("partition")):
                for shard, index in _iter_shard_indexes(rows):
                    for bitmap, visitor in visitors:
                        if len(
                            positions := _places(bitmap, *offsets[shard : shard + 2])
                        ):
                            visitor.add(offsets[shard], index, positions)
                for request_id, (_, visitor) in enumerate(visitors):
                    partial_result = pickle.dumps(visitor.pop())
                    yield pa.record_batch(
                        {"request": [request_id], "found": [partial_result]}
                    )

        def merge_results(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for request_id, rows in groupby(_iter_rows(batches), itemgetter("request")):
                merge, finalize = reducers_bc.value[request_id]
                result = pickle.dumps(
                    finalize(merge([pickle.loads(row["found"]) for row in rows]))
                )
                for start in range(0, len(result), _ROW_BYTES):
                    part = result[start : start + _ROW_BYTES]
                    yield pa.record_batch({"request": [request_id], "part": [part]})

        tagged_df = self._indexes.withColumn("partition", F.spark_partition_id())
        coalesced_df = tagged_df.coalesce(sc.defaultParallelism)
        try:
            with session.setting(spark, _ARROW_BATCH_BYTES_CONF, "1MB"):
                partials_df = coalesced_df.mapInArrow(
                    scan_partitions, "request long, found binary"
                )
                shuffled_df = partials_df.repartitionById(
                    len(requests), F.col("request").cast("int")
                )
                parts = shuffled_df.mapInArrow(
                    merge_results, "request long, part binary"
                ).collect()
        finally:
            visitors_bc.destroy()
            reducers_bc.destroy()
        by_request = groupby(parts, itemgetter("request"))
        return tuple(
            pickle.loads(b"".join(row.part for row in rows)) for _, rows in by_request
        )


class _Request(NamedTuple):
    """A request to evaluate during a scan of the shards.

    Attributes:
        wanted: Boolean mask of the documents to visit.
        visitor: Factory for the collector that builds each partition's partial result.
        merge: Function that combines the partial results from all partitions.
        use: Callback applied to the merged result on the executor.
    """

    wanted: np.ndarray
    visitor: Callable[[], "_Postings | _Hits"]
    merge: Callable
    use: Callable


class _Postings:
    """Collects the postings for the given document numbers, which must be in ascending order."""

    def __init__(self, doc_numbers: np.ndarray):
        self._numbers = doc_numbers
        self._parts = []

    def add(
        self, shard_offset: int, index: bm25.SerializedIndex, positions: np.ndarray
    ) -> None:
        terms, doc_idx, weights = index.postings(positions)
        subset_idx = np.searchsorted(self._numbers, shard_offset + positions).astype(
            np.uint32
        )
        self._parts.append((terms, subset_idx[doc_idx], weights))

    def pop(self) -> tuple[np.ndarray, ...]:
        """Return and clear the postings added since the last call."""
        parts, self._parts = self._parts, []
        empty_postings = (
            np.zeros(0, np.uint64),
            np.zeros(0, np.uint32),
            np.zeros(0, np.float32),
        )
        return _concat_parts(empty_postings, *parts)


class _TopKCollector:
    """Collects the top ``depth`` hits for each query."""

    def __init__(self, queries: QueryBlock, depth: int):
        self._queries = queries
        self._depth = depth
        self._clear()

    def add(
        self, shard_offset: int, index: bm25.SerializedIndex, candidates: np.ndarray
    ) -> None:
        for positions, scores in index.scores_by(self._scorer, candidates):
            score_bits = scores.view(np.int32)
            # Once a query's top-k is full, scores below its current minimum cannot improve it.
            active_queries = np.flatnonzero(score_bits.max(axis=0) >= self._floors)
            hits = score_bits.T[active_queries].astype(np.int64)
            hits <<= _DOC_NUMBER_BITS
            hits |= ~(shard_offset + positions) & _DOC_NUMBER_MASK
            merged = _merge_top_k(self._best[active_queries], hits, self._depth)
            if self._best.shape[1] < self._depth:
                self._best = merged
            else:
                self._best[active_queries] = merged
            if self._best.shape[1] == self._depth:
                self._floors[active_queries] = merged.min(axis=1) >> _DOC_NUMBER_BITS

    def pop(self) -> np.ndarray:
        """Return and clear the hits collected since the last call, with one row per query."""
        top_hits = self._best[np.argsort(self._queries.order)]
        self._clear()
        return top_hits

    def _clear(self) -> None:
        self._best = np.zeros((self._queries.size, 0), np.int64)
        self._floors = np.zeros(self._queries.size, np.int32)

    @cached_property
    def _scorer(self) -> BlockScorer:
        return BlockScorer(self._queries)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_shard_indexes(
    rows: Iterator[dict],
) -> Iterator[tuple[int, bm25.SerializedIndex]]:
    for shard, parts in groupby(rows, itemgetter("shard")):
        yield shard, bm25.SerializedIndex(b"".join(part["index"] for part in parts))


def _places(bitmap: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the positions of the set bits in ``[start, stop)``, relative to ``start``."""
    bits = np.unpackbits(bitmap[start // 8 : stop // 8 + 1])
    return np.flatnonzero(bits[start % 8 :][: stop - start])


def _index(found: list[tuple[np.ndarray, ...]], documents: int) -> bm25.ShardIndex:
    return bm25.ShardIndex.of(*_concat_parts(*found), documents)


def _concat_parts(*parts: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _iter_rankings(found: list[np.ndarray], depth: int) -> Iterator[np.ndarray]:
    cutoffs = np.zeros(len(found[0]), np.int64)
    for hits in found:
        if hits.shape[1] == depth:
            np.maximum(cutoffs, hits.min(axis=1), out=cutoffs)
    rankings = zip(np.hstack(found), cutoffs, strict=True)
    return (
        ~np.sort(hits[hits >= cutoff])[::-1] & _DOC_NUMBER_MASK
        for hits, cutoff in rankings
    )


def _merge_top_k(
    current_hits: np.ndarray, new_hits: np.ndarray, depth: int
) -> np.ndarray:
    hits = np.hstack([current_hits, new_hits])
    if hits.shape[1] > depth:
        hits.partition(-depth)
    return hits[:, -depth:].copy()
