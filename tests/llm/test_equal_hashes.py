"""Tests comparing single-shuffle hash matching with a brute-force reference."""

from random import Random

import numpy as np
import pytest

from seatkeeper.llm.equal_hashes import ITEM, find_hash_matches


def collect_duplicate_items(spark, rows, buckets, chunk_rows):
    """Collect items whose hash also occurs under a lower doc_id, each with the buffered row count."""

    def extract_occurrences(batch):
        return np.column_stack(
            [batch[name].to_numpy() for name in ("hash", "doc_id", "item")]
        )

    def select_duplicates(groups):
        items = groups.rows[~groups.is_earliest, ITEM]
        return np.column_stack([items, np.full(len(items), len(groups.rows))])

    schema = "hash long, doc_id long, item long, text binary"
    df = spark.createDataFrame([(*row, b"") for row in rows], schema)
    return find_hash_matches(
        df,
        extract_occurrences,
        select_duplicates,
        ["item", "held"],
        buckets,
        chunk_rows,
    ).collect()


@pytest.mark.parametrize("buckets, chunk_rows", [(1, 1), (7, 16), (1000, 10_000)])
def test_finds_all_duplicates_in_later_documents(spark, buckets, chunk_rows):
    rng = Random(buckets)
    rows = [(rng.randrange(-90, 90), rng.randrange(-5, 9), item) for item in range(600)]
    min_doc_ids = {key: doc_id for key, doc_id, _ in sorted(rows, reverse=True)}
    actual = {
        item for item, _ in collect_duplicate_items(spark, rows, buckets, chunk_rows)
    }
    assert actual == {item for key, doc_id, item in rows if doc_id > min_doc_ids[key]}


def test_buffer_stays_bounded_for_skewed_hash(spark):
    duplicates = collect_duplicate_items(
        spark, [(7, n, n) for n in range(5000)], buckets=4, chunk_rows=20
    )
    assert {item for item, _ in duplicates} == set(range(1, 5000))
    assert max(buffer_size for _, buffer_size in duplicates) <= 40
