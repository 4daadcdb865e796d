"""Tests for SimHash fingerprints and connected components against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from seatkeeper.llm import simhash
from seatkeeper.llm.bit_planes import find_hamming_pairs
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def reference_connected_components(fingerprints, radius):
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (
            hamming_distance(left, right) <= radius
            and components[left] is not components[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def generate_nearby_fingerprints(seed, count, n_varying_bits):
    """Generate fingerprints that differ only at a few randomly chosen bit positions."""
    rng = Random(seed)
    base = rng.getrandbits(64)
    bits = rng.sample(range(64), n_varying_bits)
    return [base ^ sum(rng.getrandbits(1) << bit for bit in bits) for _ in range(count)]


@pytest.mark.parametrize("radius", range(6))
def test_hamming_pairs_match_brute_force(radius):
    fingerprints = generate_nearby_fingerprints(radius, 300, 12)
    bucket_ends = np.repeat([1, 64, 65, 230, 300], [1, 63, 1, 165, 70])
    actual = zip(
        *find_hamming_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius),
        strict=True
    )
    pairs = ((i, j) for i in range(300) for j in range(i + 1, bucket_ends[i]))
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


def test_connected_components_match_brute_force(spark):
    base = prose(1, 900)
    edited_rows = [
        (100 + i, base.replace(split_words(base)[i], "edited", 1)) for i in range(25)
    ]
    rows = [*make_edge_case_rows(), *edited_rows, (99, base.upper())]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_connected_components([fp for _, fp in fingerprints], 2)
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, fp in fingerprints
                if fp in components[fingerprint] and i is not None
            ),
            default=None,
        )

    actual_df = simhash.find_near_duplicates(
        with_conflicting_columns(create_corpus_df(spark, rows))
    )
    assert_same_rows(
        actual_df, [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints]
    )


def test_clustering_handles_skewed_buckets_and_long_chains(spark):
    chain = [(1 << 2 * step) - 1 for step in range(33)]
    fingerprints = [
        to_signed_int64(fp)
        for fp in (*generate_nearby_fingerprints(7, 400, 17), *chain)
    ]
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    components = reference_connected_components(fingerprints, 2)
    assert_same_rows(
        simhash.cluster_fingerprints(fingerprints_df, 2, bucket_rows=8),
        [
            (fp, min(component))
            for fp, component in components.items()
            if len(component) > 1
        ],
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (2, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    expected_df = with_conflicting_columns(
        create_corpus_df(spark, [(2, text_a), (2, text_b), (None, text_c), (8, None)])
    )
    assert_same_rows(simhash.drop_near_duplicates(docs_df), expected_df)


def test_handles_empty_corpus(spark):
    assert simhash.find_near_duplicates(create_corpus_df(spark, [])).isEmpty()
