"""Tests for spot signatures and pruned similarity search against brute-force references."""

from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from seatkeeper.llm.spot_signatures import STOP_WORDS, SpotSigs
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    assert_no_python_or_cross_join,
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def plain_signatures(text, length=2, distance=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_words = [word for word in words if word not in STOP_WORDS]
    signatures, offset = set(), 0
    for word in words:
        offset += word not in STOP_WORDS
        if word in STOP_WORDS or len(content_words) == len(words):
            chain = content_words[
                offset + distance - 1 : offset + distance * length : distance
            ]
            signatures.add((word, *chain))
    return frozenset(signatures)


def reference_jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.mark.parametrize("length, distance", [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_brute_force(spark, length, distance):
    spot_sigs = SpotSigs(chain_length=length, spot_distance=distance, threshold=0.5)
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*make_edge_case_rows(), (30, "The of, the. AND")])
    )
    similarity_df = spot_sigs.compare(
        docs_df.withColumn("part", F.left("text", F.lit(500))), "text", ["part"]
    )
    assert_no_python_or_cross_join(similarity_df)
    for row in similarity_df.collect():
        text_sigs, prefix_sigs = (
            plain_signatures(text, length, distance) for text in (row.text, row.part)
        )
        assert len(row.text_signatures) == len(text_sigs)
        assert row.near_part == pytest.approx(reference_jaccard(text_sigs, prefix_sigs))
        assert row.matches_part == (reference_jaccard(text_sigs, prefix_sigs) >= 0.5)


def test_similarity_ignores_boilerplate_without_stop_words(spark):
    df = spark.createDataFrame(
        [(prose(1), "Home | Shop | Contact\n" + prose(1))], ["a", "b"]
    )
    assert SpotSigs().compare(df, "a", ["b"]).first().near_b == 1


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_similar_pairs(spark, threshold):
    base = prose(1, 400)
    texts = [
        base[start:stop] for start in (0, 150, 700) for stop in range(900, 2400, 170)
    ]
    texts += [base, base, prose(2), None, ""]
    members_df, edges_df = SpotSigs(threshold=threshold).similar_documents(
        create_corpus_df(spark, enumerate(texts))
    )
    signatures = {
        set_id: plain_signatures(texts[doc_id])
        for doc_id, set_id in members_df.collect()
    }
    assert members_df.count() == len(texts) and len(signatures) == len(
        set(map(plain_signatures, texts))
    )
    scored_pairs = [
        (a, b, reference_jaccard(signatures[a], signatures[b]))
        for a, b in combinations(sorted(signatures), 2)
    ]
    assert_same_rows(edges_df, [pair for pair in scored_pairs if pair[2] >= threshold])


def test_handles_empty_corpus(spark):
    assert all(
        df.isEmpty() for df in SpotSigs().similar_documents(create_corpus_df(spark, []))
    )
