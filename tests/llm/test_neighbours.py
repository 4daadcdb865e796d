"""Tests for BM25 search over a multilingual corpus: exact rankings and low per-shard overhead."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from seatkeeper.llm import bm25, query_blocks
from seatkeeper.llm.arrays import to_text_buffer
from seatkeeper.llm.neighbours import CorpusIndex


def generate_multilingual_texts(count):
    """Generate texts in three synthetic languages with a few words in common."""
    rng, texts = Random(0), []
    for i in range(count):
        word_ids = rng.choices(range(300), [1 / rank for rank in range(1, 301)], k=120)
        loanword = f"l{rng.randrange(3)}w{rng.randrange(300)}"
        texts.append(
            " ".join([*(f"l{i % 3}w{word_id}" for word_id in word_ids), loanword, "ok"])
        )
    return texts


def terms(texts):
    return bm25.extract_terms(to_text_buffer(pa.array(texts)))


def statistics_of(texts):
    corpus_terms = terms(texts)
    frequencies = np.bincount(
        bm25.get_frequency_buckets(corpus_terms), minlength=1 << bm25.FREQUENCY_BITS
    )
    return bm25.compute_corpus_statistics(
        frequencies, len(texts), len(corpus_terms.hashes)
    )


def test_queries_and_terms_are_grouped_by_language():
    texts = generate_multilingual_texts(300)
    queries = bm25.ShardIndex(terms(texts), statistics_of(texts)).queries()
    languages = [set(queries.order[group.columns] % 3) for group in queries.groups]
    assert sorted(map(list, languages)) == [[0], [1], [2]]
    assert all(
        len(group.wide) < 5 and len(group.narrow) > 100 for group in queries.groups
    )


@pytest.mark.parametrize("dense_cells", [0, 500, 1 << 21])
@pytest.mark.parametrize("seeds", [1, 2, 3, 150])
def test_query_grouping_preserves_scores(monkeypatch, dense_cells, seeds):
    monkeypatch.setattr(query_blocks, "_DENSE_CELLS", dense_cells)
    large_vocab_text = " ".join(f"w{word_id}" for word_id in range(70_000))
    texts = [
        "",
        "...",
        large_vocab_text[:500],
        *generate_multilingual_texts(300),
        "",
        "unheard of",
        large_vocab_text,
    ]
    statistics = statistics_of(texts)
    full_index = bm25.ShardIndex(terms(texts), statistics)
    queries = bm25.ShardIndex(terms(texts[:seeds]), statistics).queries()
    candidates = np.flatnonzero(np.arange(len(texts)) % 7 != 1)

    blocks = bm25.SerializedIndex(full_index.to_bytes()).block_scores(
        queries, candidates
    )
    doc_indices, scores = map(np.concatenate, zip(*blocks, strict=True))
    assert sorted(doc_indices) == candidates.tolist()
    expected = np.column_stack(
        [full_index.scores(seed)[doc_indices] for seed in queries.order]
    )
    np.testing.assert_allclose(scores, expected, rtol=1e-5)


def test_search_does_not_sort_postings_again(monkeypatch):
    texts = generate_multilingual_texts(90)
    index = bm25.ShardIndex(terms(texts), statistics_of(texts))
    queries = index.queries()
    serialized_index = bm25.SerializedIndex(index.to_bytes())
    original_argsort = np.argsort

    def argsort_with_size_check(values, **kwargs):
        assert len(values) <= len(texts)
        return original_argsort(values, **kwargs)

    monkeypatch.setattr(np, "argsort", argsort_with_size_check)
    assert (
        sum(
            len(doc_indices)
            for doc_indices, _ in serialized_index.block_scores(queries, np.arange(60))
        )
        == 60
    )


@pytest.mark.parametrize("depth", [1, 7, 500])
def test_single_task_ranks_multiple_shards_and_breaks_ties_by_position(spark, depth):
    texts = [""] * 50 + generate_multilingual_texts(250)
    statistics = statistics_of(texts)
    shards = [
        bm25.ShardIndex(terms(texts[50 * n :][:50]), statistics) for n in range(6)
    ]
    rows = [(shard_id, shards[shard_id].to_bytes()) for shard_id in (3, 5, 1, 4, 0, 2)]
    shards_df = spark.sparkContext.parallelize(rows, 1).toDF("shard long, index binary")
    index = CorpusIndex(shards_df, np.arange(0, 301, 50))

    seeds = np.arange(48, 300, 2)
    candidate_mask = np.arange(300) % 2 > 0
    full_index = bm25.ShardIndex(terms(texts), statistics)
    rankings = index.best(index.subset(seeds), candidate_mask, depth)
    assert rankings[0].tolist() == np.flatnonzero(candidate_mask)[:depth].tolist()
    for seed, hits in zip(seeds, rankings, strict=True):
        scores = full_index.scores(seed)
        assert len(set(hits)) == min(depth, 150) and candidate_mask[hits].all()
        assert scores[hits] == pytest.approx(
            -np.sort(-scores[candidate_mask])[:depth], rel=1e-5
        )


@pytest.fixture
def six_partitions(spark):
    """Build an index of 300 texts (the first five empty) with one shard per partition."""
    texts = [""] * 5 + generate_multilingual_texts(295)
    statistics = statistics_of(texts)
    shards = [
        bm25.ShardIndex(terms(texts[50 * n :][:50]), statistics) for n in range(6)
    ]
    shards_rdd = spark.sparkContext.parallelize(
        enumerate(shard.to_bytes() for shard in shards), 6
    )
    return CorpusIndex(
        shards_rdd.toDF("shard long, index binary"), np.arange(0, 301, 50)
    )


def test_search_runs_one_task_per_core_with_identical_rankings(
    spark, six_partitions, monkeypatch
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    queries = six_partitions.subset(np.arange(0, 300, 10))
    candidate_mask = np.arange(300) % 2 > 0
    rankings = []
    for cores in (2, 6):
        monkeypatch.setattr(type(sc), "defaultParallelism", cores)
        sc.setLocalProperty(
            "spark.jobGroup.id", job_group := f"search on {cores} cores"
        )
        try:
            rankings.append(
                [
                    hits.tolist()
                    for hits in six_partitions.best(queries, candidate_mask, 24)
                ]
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        scan_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(job_group)))
        assert tracker.getStageInfo(min(scan_job.stageIds)).numTasks == cores
    assert rankings[0] == rankings[1]


def test_pruned_index_and_shared_scan_preserve_rankings(six_partitions):
    doc_indices = np.arange(300)
    keep_mask = (doc_indices % 4 < 2) & (doc_indices // 50 != 3)
    candidate_mask = keep_mask & (doc_indices % 4 == 1)
    seeds, next_seeds = np.array_split(doc_indices[keep_mask & ~candidate_mask], 2)

    pruned_index = six_partitions.only(keep_mask)
    rankings, next_queries = pruned_index.best_and_queries(
        pruned_index.subset(seeds), candidate_mask, 24, list, next_seeds
    )
    for query_seeds, actual in (
        (seeds, rankings),
        (next_seeds, pruned_index.best(next_queries, candidate_mask, 24)),
    ):
        expected = six_partitions.best(
            six_partitions.subset(query_seeds), candidate_mask, 24
        )
        assert [hits.tolist() for hits in actual] == [
            hits.tolist() for hits in expected
        ]
