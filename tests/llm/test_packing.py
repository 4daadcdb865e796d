"""Tests for sequence packing: lossless token IDs, minimal padding and BM25 document grouping."""

import math
import os
import pickle
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from seatkeeper import session
from seatkeeper.llm import bm25, chunks, window_plan
from seatkeeper.llm.arrays import to_text_buffer, rebatch_by_key
from seatkeeper.llm.byte_level import byte_level_encoder
from seatkeeper.llm.chunks import TOKEN_ID_DTYPE, load_tokenizer, read_tokenizer
from seatkeeper.llm.neighbours import CorpusIndex
from seatkeeper.llm.queries import PACKER, WORD_TOKENIZER
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def reference_token_ids(texts):
    tokenizer = load_tokenizer(read_tokenizer(PACKER.tokenizer))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def test_pieces_cover_every_token_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        prose(0, 20_000),
        *map(prose, range(60)),
    ]
    texts += [prose(1)] * 150
    packer = replace(PACKER, window=256, shard_bytes=40_000)
    pieces_df = packer.pieces(
        with_conflicting_columns(create_corpus_df(spark, enumerate(texts)))
    )
    pieces = pieces_df.collect()

    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, ids in enumerate(reference_token_ids(texts)):
        group = by_document[doc_id]
        assert (
            np.frombuffer(
                b"".join(piece.ids for piece in group), TOKEN_ID_DTYPE
            ).tolist()
            == ids
        )
        assert [p.start for p in group] == [
            0,
            *accumulate(p.length for p in group[:-1]),
        ]
        assert {piece.doc_tokens for piece in group} == {len(ids)}

    by_sequence = group_pieces(pieces, "sequence_id", "offset")
    for group in by_sequence.values():
        assert [p.offset for p in group] == [
            0,
            *accumulate(p.length for p in group[:-1]),
        ]
    sequences = packer.sequences(pieces_df, pad_id=0).collect()
    for sequence_id, length, ids in sequences:
        unpadded = b"".join(piece.ids for piece in by_sequence[sequence_id])
        assert len(unpadded) == 4 * length and ids == unpadded.ljust(4 * 256, b"\0")
    shards = {piece.sequence_id >> 32 for piece in pieces}
    assert sum(row.length < 256 for row in sequences) <= len(shards)
    duplicate_pieces = [piece for piece in pieces if texts[piece.doc_id] == texts[-1]]
    assert len({piece.sequence_id >> 32 for piece in duplicate_pieces}) > 3


def test_packs_duplicate_rows_and_null_ids_deterministically(spark):
    docs_df = create_corpus_df(spark, make_edge_case_rows())
    pieces = PACKER.pieces(docs_df).collect()
    expected, actual = Counter(), Counter()
    for (doc_id, _), ids in zip(
        make_edge_case_rows(),
        reference_token_ids(t for _, t in make_edge_case_rows()),
        strict=True,
    ):
        expected[doc_id] += len(ids)
    for piece in pieces:
        actual[piece.doc_id] += piece.length
    assert actual == expected
    assert_same_rows(PACKER.pieces(docs_df.repartition(3)), pieces)


def test_byte_level_encoder_matches_reference_across_unicode():
    characters = map(
        chr, [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x110000, 97)]
    )
    texts = [f"{c}'s a{c}{c} {c}  " for c in characters] + [" " * 1_100_000 + "x"]
    ids, _ = byte_level_encoder(read_tokenizer(PACKER.tokenizer)).encode(
        pa.array(texts)
    )
    assert ids.tolist() == [
        token
        for ids_with_eos in reference_token_ids(texts)
        for token in ids_with_eos[:-1]
    ]


def test_windows_group_documents_by_topic(spark):
    rng = Random(0)
    topics = [[f"s{topic}w{word}" for word in range(30)] for topic in range(5)]
    rows = [(n, " ".join(rng.choices(topics[n % 5], k=12))) for n in range(400)]
    pieces = replace(PACKER, window=256).pieces(create_corpus_df(spark, rows)).collect()
    windows = group_pieces(pieces, "sequence_id", "offset").values()
    assert len(windows) > 50
    assert (
        sum(len({piece.doc_id % 5 for piece in window}) > 1 for window in windows) <= 5
    )


def test_finds_neighbours_across_shards(spark):
    rng = Random(0)
    topics = [[f"s{topic}w{word}" for word in range(30)] for topic in range(5)]
    rows = [(n, " ".join(rng.choices(topics[n % 5], k=12))) for n in range(400)]
    packer = replace(PACKER, window=256, shard_bytes=4_000)
    docs_df = create_corpus_df(spark, rows)
    pieces = packer.pieces(docs_df).collect()
    windows = group_pieces(pieces, "sequence_id", "offset").values()
    assert (
        np.mean(
            [len({piece.doc_id % 5 for piece in window}) == 1 for window in windows]
        )
        > 0.8
    )
    assert sum(sum(piece.length for piece in window) < 256 for window in windows) <= 1


def test_scores_match_bm25_formula():
    texts = [prose(seed, 30 + seed) for seed in range(25)]
    term_freqs = [Counter(text.lower().replace(".", "").split()) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    total_terms = sum(tf.total() for tf in term_freqs)

    def score_term(term, tf):
        idf = math.log(1 + (25 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() * 25 / total_terms)
        return idf * tf[term] * 2.2 / (tf[term] + length_norm)

    terms = bm25.extract_terms(to_text_buffer(pa.array(texts)))
    frequencies = np.bincount(
        bm25.get_frequency_buckets(terms), minlength=1 << bm25.FREQUENCY_BITS
    )
    index = bm25.ShardIndex(
        terms, bm25.compute_corpus_statistics(frequencies, 25, total_terms)
    )
    expected = [
        sum(score_term(term, tf) for term in term_freqs[0]) for tf in term_freqs[1:]
    ]
    assert index.scores(0)[1:] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("shard_bytes", [PACKER.shard_bytes, 8_000])
def test_selects_top_scoring_unused_documents_using_all_seed_terms(spark, shard_bytes):
    texts = [prose(seed, 100 + seed) for seed in range(40)]
    term_freqs = [Counter(text.lower().replace(".", "").split()) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def score(seed_id, candidate_id):
        tf = term_freqs[candidate_id]
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return sum(
            math.log(41 / (doc_freqs[term] + 0.5))
            * tf[term]
            * 2.2
            / (tf[term] + length_norm)
            for term in term_freqs[seed_id]
        )

    # With so few windows there is only one lane, so sequence order matches selection order.
    packer = replace(
        PACKER,
        window=sum(map(len, reference_token_ids(texts))) // 6,
        shard_bytes=shard_bytes,
    )
    pieces = packer.pieces(create_corpus_df(spark, enumerate(texts))).collect()
    unused_ids = set(range(40))
    for _, window in sorted(group_pieces(pieces, "sequence_id", "offset").items()):
        seed_id, *neighbour_ids = (piece.doc_id for piece in window)
        unused_ids.discard(seed_id)
        for neighbour_id in neighbour_ids:
            assert score(seed_id, neighbour_id) == pytest.approx(
                max(score(seed_id, n) for n in unused_ids)
            )
            unused_ids.remove(neighbour_id)
    assert not unused_ids


@pytest.mark.parametrize(("depth", "least"), [(1, 1), (12, 4), (900, 400)])
def test_search_returns_top_hits_when_index_spans_multiple_rows(spark, depth, least):
    texts = [prose(seed % 500, 40) for seed in range(600)]
    terms = bm25.extract_terms(to_text_buffer(pa.array(texts)))
    frequencies = np.bincount(
        bm25.get_frequency_buckets(terms), minlength=1 << bm25.FREQUENCY_BITS
    )
    statistics = bm25.compute_corpus_statistics(frequencies, 600, len(terms.hashes))
    rows_by_shard = []
    for shard in range(3):
        shard_terms = bm25.extract_terms(
            to_text_buffer(pa.array(texts[200 * shard :][:200]))
        )
        index_bytes = bm25.ShardIndex(shard_terms, statistics).to_bytes()
        rows_by_shard.append(
            [(shard, index_bytes[i : i + 999]) for i in range(0, len(index_bytes), 999)]
        )
    index_rdd = spark.sparkContext.parallelize(rows_by_shard, 3).flatMap(list)
    index = CorpusIndex(
        index_rdd.toDF("shard long, index binary"), np.arange(0, 601, 200)
    )

    seeds = np.arange(0, 600, 30)
    candidate_mask = np.arange(600) % 3 > 0
    unsharded_index = bm25.ShardIndex(terms, statistics)
    for seed, hits in zip(
        seeds, index.best(index.subset(seeds), candidate_mask, depth), strict=True
    ):
        scores = unsharded_index.scores(seed)
        assert len(set(hits)) == len(hits) >= least and candidate_mask[hits].all()
        assert scores[hits] == pytest.approx(
            -np.sort(-scores[candidate_mask])[: len(hits)], rel=1e-5
        )


def test_driver_collects_selections_instead_of_all_search_hits(spark, monkeypatch):
    docs_df = create_corpus_df(spark, ((n, prose(n, 10)) for n in range(3000)))
    original_collect = type(docs_df).collect
    result_sizes = []

    def collect_spy(df):
        rows = original_collect(df)
        if df.columns != ["block", "counts"]:
            result_sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(type(docs_df), "collect", collect_spy)
    replace(PACKER, window=128, shard_bytes=600_000).pieces(docs_df)
    assert len(result_sizes) > 4 and max(result_sizes) < 100_000


def test_driver_distributes_packing_plan_in_batches(spark, monkeypatch):
    docs_df = create_corpus_df(spark, ((n, prose(n, 30)) for n in range(300)))
    packer = replace(PACKER, window=64, shard_bytes=40_000)
    expected = packer.pieces(docs_df).collect()
    original_create_df = spark.createDataFrame
    batch_sizes = []

    def create_df_spy(table):
        batch_sizes.append(len(table))
        return original_create_df(table)

    monkeypatch.setattr(spark, "createDataFrame", create_df_spy)
    monkeypatch.setattr(window_plan, "_PIECES_PER_BATCH", 100, raising=False)
    assert_same_rows(packer.pieces(docs_df), expected)
    assert sum(batch_sizes) == len(expected) and max(batch_sizes) < len(expected) / 2


def test_query_prefetch_and_index_compaction_reduce_io_without_changing_plan(
    spark, monkeypatch
):
    texts = [prose(n, 30) for n in range(160)]
    total_tokens = sum(map(len, reference_token_ids(texts)))
    docs_df = create_corpus_df(spark, enumerate(texts))
    # These settings give about 30 lanes, with each search covering a third of them.
    packer = replace(PACKER, window=total_tokens // 240, shard_bytes=40_000)
    monkeypatch.setattr(window_plan, "_SEED_TOKENS_PER_SEARCH", total_tokens // 16)
    monkeypatch.setattr(window_plan, "_SHRINK_SHARE", 1 / 2, raising=False)
    original_subset = CorpusIndex.subset
    original_checkpoint = session.checkpoint
    extra_scans = []
    index_sizes = []

    def subset_spy(index, doc_indices, *args):
        extra_scans.append(doc_indices)
        return original_subset(index, doc_indices, *args)

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        if "index" in checkpointed_df.columns:
            index_sizes.append(
                checkpointed_df.selectExpr("sum(length(index))").first()[0]
            )
        return checkpointed_df

    monkeypatch.setattr(CorpusIndex, "subset", subset_spy)
    monkeypatch.setattr(session, "checkpoint", checkpoint_spy)
    pieces = packer.pieces(docs_df).collect()
    # One scan for the first block of seeds and one for the documents in the last lane.
    assert len(extra_scans) == 2
    assert index_sizes[-1] < 0.7 * index_sizes[0]

    monkeypatch.setattr(window_plan, "_SHRINK_SHARE", 0)
    monkeypatch.setattr(
        CorpusIndex,
        "best_and_queries",
        lambda index, *args: (index.best(*args[:-1]), None),
    )
    assert_same_rows(packer.pieces(docs_df), pieces)
    assert len(extra_scans) > 12


def test_driver_never_loads_vocabulary(spark, monkeypatch):
    (expected,) = reference_token_ids([prose(0)])
    driver_pid = os.getpid()
    tokenizer_cls = chunks.Tokenizer

    def from_str(tokenizer_json):
        assert os.getpid() != driver_pid
        return tokenizer_cls.from_str(tokenizer_json)

    monkeypatch.setattr(chunks, "Tokenizer", SimpleNamespace(from_str=from_str))
    (piece,) = PACKER.pieces(create_corpus_df(spark, [(0, prose(0))])).collect()
    assert np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist() == expected


def test_rebatch_by_key_never_splits_groups():
    key_batches = [[1, 1], [1], [1, 2, 3], [3], [4], [4, 5]]
    rebatched = rebatch_by_key(
        (pa.record_batch({"key": keys}) for keys in key_batches), "key"
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [
        [1] * 4 + [2],
        [3, 3],
        [4, 4],
        [5],
    ]


def test_handles_empty_corpus_and_rejects_non_byte_level_tokenizer(spark):
    assert PACKER.pieces(create_corpus_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        replace(PACKER, tokenizer=WORD_TOKENIZER).pieces(create_corpus_df(spark, []))
