"""Group occurrences by hash in a single shuffle, regardless of key skew.

An occurrence is a row of three integers: a hash, a document id, and an item that identifies a
position in the document. Each map task matches its own occurrences locally, one chunk at a time.
Only the occurrences with each hash's minimum document id need comparing across tasks, so only those
are shuffled, packed into one block per hash bucket. Buckets are reduced with the same step, so a
reducer holds at most one chunk plus the earliest occurrences of the bucket's distinct hashes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from seatkeeper.llm.arrays import (
    to_binary_array,
    offsets_to_group_ids,
    find_run_starts,
    rebatch_by_size,
    to_text_buffer,
)

HASH, DOC_ID, ITEM = _COLUMNS = range(3)


class HashGroups(NamedTuple):
    """Occurrences sorted and grouped by hash.

    Attributes:
        rows: The occurrences.
        number: Each row's group id, which is the index of its hash among the distinct hashes.
        is_earliest: Whether each row has the minimum document id for its hash.
    """

    rows: np.ndarray
    number: np.ndarray
    is_earliest: np.ndarray


OccurrenceExtractor = Callable[[pa.RecordBatch], np.ndarray]
MatchFinder = Callable[[HashGroups], np.ndarray]


def find_hash_matches(
    texts_df: DataFrame,
    occurrences: OccurrenceExtractor,
    findings: MatchFinder,
    names: Sequence[str],
    buckets: int,
    chunk_rows: int,
) -> DataFrame:
    """Return matches between equal hashes as integer columns. The result may contain duplicates.

    Each occurrence is passed to ``findings`` together with an occurrence of the same hash from a
    lower document id if one exists, or otherwise from a higher document id if one exists.

    Args:
        texts_df: Rows with a ``text`` column. Recomputed partitions must preserve row order.
        occurrences: Function that extracts the occurrences from a batch of input rows.
        findings: Function that maps hash groups to match rows, with one integer per output column.
        names: Output column names.
        buckets: Number of buckets to partition the hashes into.
        chunk_rows: Approximate number of new occurrences that a task processes at a time.
    """
    map_fn = partial(_map_to_buckets, occurrences, findings, buckets, chunk_rows)
    reduce_fn = partial(_reduce_buckets, findings, list(names), chunk_rows)
    return (
        texts_df.mapInArrow(map_fn, "bucket long, block binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(reduce_fn, ", ".join(f"{name} long" for name in names))
    )


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    """Deduplicate the rows of a matrix."""
    rows = rows.take(np.lexsort(rows.T), axis=0)
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return rows.compress(is_first, axis=0)


def _map_to_buckets(
    occurrences: OccurrenceExtractor,
    findings: MatchFinder,
    buckets: int,
    chunk_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield occurrence blocks by bucket. Local matches pass through under negative bucket ids."""
    for chunk in _chunks(map(occurrences, rebatch_by_size(batches)), chunk_rows):
        groups = _group_by_hash(chunk)
        matches = _distinct_rows(findings(groups))
        yield _pack_blocks(
            matches,
            np.full(len(matches), -1 - xxhash.xxh32_intdigest(matches.tobytes())),
        )
        earliest = _get_earliest_occurrences(groups)
        yield _pack_blocks(earliest, earliest[:, HASH] % buckets)


def _reduce_buckets(
    findings: MatchFinder,
    names: list[str],
    chunk_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket, blocks in groupby(_unpack_blocks(batches), key=itemgetter(0)):
        num_columns = len(names) if bucket < 0 else len(_COLUMNS)
        rows = (values.reshape(-1, num_columns) for _, values in blocks)
        for matches in (
            rows
            if bucket < 0
            else map(findings, _group_incrementally(rows, chunk_rows))
        ):
            yield pa.record_batch(list(matches.T), names)


def _group_incrementally(
    arrays: Iterable[np.ndarray], chunk_rows: int
) -> Iterator[HashGroups]:
    """Group each chunk by hash together with the earliest occurrences from previous chunks."""
    groups = None
    for chunk in _chunks(arrays, chunk_rows):
        groups = _group_by_hash(
            np.concatenate([_get_earliest_occurrences(groups), chunk])
            if groups
            else chunk
        )
        yield groups


def _chunks(arrays: Iterable[np.ndarray], chunk_rows: int) -> Iterator[np.ndarray]:
    """Rebatch arrays into non-empty chunks of fewer than ``2 * chunk_rows`` rows."""
    buffer, num_rows = [], 0
    for array in arrays:
        for start in range(0, len(array), chunk_rows):
            buffer.append(array[start : start + chunk_rows])
            num_rows += len(buffer[-1])
            if num_rows >= chunk_rows:
                chunk = np.concatenate(buffer)
                buffer = []
                num_rows = 0
                yield chunk
    if buffer:
        yield np.concatenate(buffer)


def _group_by_hash(rows: np.ndarray) -> HashGroups:
    rows = rows.take(np.argsort(rows[:, HASH]), axis=0)
    starts = find_run_starts(rows[:, HASH])
    group_ids = offsets_to_group_ids(np.append(starts, len(rows)))
    min_doc_ids = np.minimum.reduceat(rows[:, DOC_ID], starts)
    return HashGroups(rows, group_ids, rows[:, DOC_ID] == min_doc_ids[group_ids])


def _get_earliest_occurrences(groups: HashGroups) -> np.ndarray:
    """Return the distinct occurrences with each hash's minimum document id (usually just one)."""
    rows = groups.rows.compress(groups.is_earliest, axis=0)
    group_ids = groups.number[groups.is_earliest]
    is_unique = np.bincount(group_ids)[group_ids] == 1
    return np.concatenate(
        [rows.compress(is_unique, axis=0), _distinct_rows(rows[~is_unique])]
    )


def _pack_blocks(rows: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets)
    starts = find_run_starts(buckets[order])
    offsets = np.append(starts, len(rows)) * rows.shape[1]
    blocks = to_binary_array(rows.take(order, axis=0).ravel(), offsets)
    return pa.record_batch({"bucket": buckets[order[starts]], "block": blocks})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the bucket id and flat int64 values for each run of blocks in the same bucket."""
    for batch in batches:
        buckets, (data, offsets) = batch["bucket"].to_numpy(), to_text_buffer(
            batch["block"]
        )
        for start, stop in pairwise([*find_run_starts(buckets), len(buckets)]):
            yield buckets[start], data[offsets[start] : offsets[stop]].view(np.int64)
