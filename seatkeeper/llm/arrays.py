"""Vectorized NumPy helpers for processing Arrow batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are many times larger than the text, so process it in small slices.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Odd multipliers from SplitMix64.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TextBuffer(NamedTuple):
    """Concatenated texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte ranges in a ``TextBuffer``. The spans of text i are ``firsts[i]:firsts[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    firsts: np.ndarray


def to_text_buffer(values: pa.Array) -> TextBuffer:
    """Return a view of an Arrow string or binary array, which must not contain nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return TextBuffer(data, offsets - offsets[0])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each slice between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_slices_by_size(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` bytes each, without splitting any text."""
    starts = find_run_starts(to_text_buffer(texts).offsets[:-1] // target_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[rows] for rows in iter_slices_by_size(batch["text"], target_bytes)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no key spans batches. Group sizes must be bounded."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_start = int(find_run_starts(keys)[-1])
        if last_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group id of each element, given the offsets of contiguous groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with ``0 <= j < counts[i]``, in order, as two arrays."""
    offsets = counts_to_offsets(counts)
    group_ids = offsets_to_group_ids(offsets)
    return group_ids, np.arange(len(group_ids)) - offsets[group_ids]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    indices = np.repeat(starts - counts_to_offsets(sizes)[:-1], sizes)
    indices += np.arange(len(indices))
    return indices


def get_group_indices(
    offsets: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated element indices of the selected groups, and each group's size."""
    starts = offsets[group_ids]
    sizes = offsets[group_ids + 1] - starts
    return concat_ranges(starts, sizes), sizes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in a byte mask, split at text boundaries."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    stops = np.flatnonzero(mask & ~is_continuation[1:]) + 1
    return Spans(starts, stops, np.searchsorted(starts, offsets))


def find_word_spans(texts: TextBuffer) -> Spans:
    """Return the byte spans of words delimited by ASCII whitespace."""
    return mask_to_spans(~is_space(texts.data), texts.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 31)) * _MIX_MULTIPLIER
    values = (values ^ (values >> 29)) * _HASH_STEP
    return values ^ (values >> 32)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _HASH_STEP
        )

    lengths = stops - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    group_ids, block_indices = expand_counts((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[group_ids]
    byte_offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets),
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each sliding window of ``window_size`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(window_size):
        combined *= _HASH_STEP
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)
