"""Bit-sliced Hamming distances between 64-bit fingerprints, 64 comparisons per machine word.

Fingerprints are transposed into bit planes in blocks of 64: plane b of a block is a word holding
bit b of each fingerprint. A query is compared with a whole block at once, using bit-sliced
counters to count the planes in which each lane differs from the query.
"""

import numpy as np

from seatkeeper.llm.arrays import expand_counts

BITS = 64

_ALL_LANES = np.uint64((1 << BITS) - 1)
_LANES_BELOW = np.array([(1 << count) - 1 for count in range(BITS + 1)], np.uint64)

# Number of planes processed between passes that prune blocks whose lanes all exceed the radius.
_PLANES_PER_CHECK = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j < stops[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    query_ids, block_ids, active_lanes = _get_candidate_blocks(stops)

    # Bias the counters so they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(query_ids), _ALL_LANES * (bias >> level & 1))
        for level in range(counter_bits)
    ]

    for start_bit in range(0, BITS, _PLANES_PER_CHECK):
        query_fingerprints = fingerprints[query_ids]
        differences = [
            planes[bit][block_ids] ^ ((query_fingerprints >> bit & 1) * _ALL_LANES)
            for bit in range(start_bit, start_bit + _PLANES_PER_CHECK)
        ]
        for plane_a, plane_b in zip(differences[::2], differences[1::2], strict=True):
            active_lanes &= ~_carry_save_add(counters, plane_a, plane_b)
        remaining = np.flatnonzero(active_lanes)
        query_ids, block_ids, active_lanes = (
            query_ids[remaining],
            block_ids[remaining],
            active_lanes[remaining],
        )
        counters = [counter[remaining] for counter in counters]

    matches, lanes = np.nonzero(_unpack_bits(active_lanes))
    return query_ids[matches], block_ids[matches] * BITS + lanes


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while not np.array_equal(src_labels := labels[src], dst_labels := labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def _get_candidate_blocks(
    stops: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (query, block) pairs to compare, each with a bitmask of its candidate lanes."""
    starts = np.arange(len(stops)) + 1
    query_ids, block_offsets = expand_counts(
        np.where(starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0)
    )
    block_ids = starts[query_ids] // BITS + block_offsets

    def get_lanes_below(bounds: np.ndarray) -> np.ndarray:
        return _LANES_BELOW[np.clip(bounds[query_ids] - block_ids * BITS, 0, BITS)]

    return query_ids, block_ids, get_lanes_below(stops) & ~get_lanes_below(starts)


def _carry_save_add(
    counters: list[np.ndarray], plane_a: np.ndarray, plane_b: np.ndarray
) -> np.ndarray:
    """Add two bit planes to the counters in place and return a mask of the lanes that overflow."""
    partial_sum = plane_a ^ plane_b
    carry = (plane_a & plane_b) | (counters[0] & partial_sum)
    counters[0] ^= partial_sum
    for level in range(1, len(counters)):
        counters[level], carry = counters[level] ^ carry, counters[level] & carry
    return carry
