"""Tests for the Feistel permutation and shard assignment."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatkeeper.llm.sharding import Permutation, assign_shards, write_shards
from tests.comparing import assert_same_rows, to_multiset
from tests.llm.documents import (
    assert_no_python_or_cross_join,
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "place", permutation.forward(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.backward(F.col("place"))
    ).collect()
    assert sorted(row.place for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permuted_positions_are_uncorrelated_with_ids(spark):
    permuted_df = spark.range(5000).withColumn(
        "place", Permutation(5000).forward(F.col("id"))
    )
    assert abs(permuted_df.corr("id", "place")) < 0.05


def test_shards_are_balanced_contiguous_and_deterministic(spark):
    docs_df = with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    sharded_df = assign_shards(docs_df, 3)
    assignments = sharded_df.select("shard", "slot").collect()
    sizes = Counter(shard for shard, _ in assignments)
    assert sizes.keys() == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard in range(3) for slot in range(sizes[shard])
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)
    assert_same_rows(assign_shards(docs_df.repartition(5), 3), sharded_df)
    assert to_multiset(assign_shards(docs_df, 3, seed=1)) != to_multiset(sharded_df)
    assert_no_python_or_cross_join(sharded_df)


def test_writes_shards_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(101), 2, key="id"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()] == [
        *range(51)
    ]


def test_handles_empty_corpus(spark):
    assert assign_shards(create_corpus_df(spark, []), 8).isEmpty()
