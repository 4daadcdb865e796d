"""Tests for substring deduplication against a brute-force reference."""

from dataclasses import replace
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatkeeper import session
from seatkeeper.llm.substring_dedup import SubstringDedup
from seatkeeper.llm.suffix_automaton import build_automaton, compute_matching_statistics
from seatkeeper.sources.files import Location
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    create_corpus_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

LETTERS = st.text("abc", max_size=12)


def reference_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(
            zip(*(words[offset:] for offset in range(window)), strict=False)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_equals_brute_force(spark, rows, dedup):
    report = dedup.report(create_corpus_df(spark, rows)).collect()
    actual = [(*row[:3], split_words(row.text)) for row in report]
    assert_same_rows(actual, list(reference_dedup(rows, dedup.window)))


@given(st.lists(st.tuples(st.integers(-2, 2), LETTERS)), LETTERS, st.integers(-2, 3))
def test_matching_statistics_match_brute_force(references, text, doc_id):
    automaton = build_automaton(
        (i, " ".join(letters).encode()) for i, letters in references
    )
    earlier_texts = ["", *(letters for i, letters in references if i < doc_id)]
    expected_lengths = [
        max(
            n
            for n in range(stop + 1)
            if any(text[stop - n : stop] in other for other in earlier_texts)
        )
        for stop in range(1, len(text) + 1)
    ]
    assert (
        list(compute_matching_statistics(automaton, [c.encode() for c in text], doc_id))
        == expected_lengths
    )


def test_handles_duplicates_excerpts_and_edge_cases(spark):
    source_words = split_words(prose(20, 30_000))
    excerpt_rows = [
        (100 + n, f"{prose(n)} {' '.join(source_words[500 : 500 + n])} end")
        for n in (12, 13, 60)
    ]
    whitespace_row = (200, "\t \n".join(source_words[1000:4000]))
    assert_equals_brute_force(
        spark, [*make_edge_case_rows(), *excerpt_rows, whitespace_row], SubstringDedup()
    )


@pytest.mark.parametrize("window", [1, 5, 13])
def test_matches_brute_force_with_small_shards_and_lanes(spark, window):
    rng = Random(window)
    rows = [
        (rng.randrange(150), " ".join(rng.choices(["a", "b"], k=rng.randrange(60))))
        for _ in range(100)
    ]
    rows += [
        (200 + n, f"{prose(n, 9)} {prose(0, 40)} {prose(-n, 9)}") for n in range(80)
    ]
    dedup = SubstringDedup(
        window, passage_windows=7, shard_bytes=400, lane_bytes=900, broadcast_bytes=0
    )
    assert_equals_brute_force(
        spark, rows, replace(dedup, bucket_bytes=5000, chunk_hashes=60)
    )


def test_remove_preserves_formatting_and_other_columns(spark):
    rows = [
        (1, "p q r s"),
        (2, "one\ntwo p q\tr  three\n"),
        (3, "q r s"),
        (4, None),
        (5, " p q "),
    ]
    expected = [
        (1, "p q r s"),
        (2, "one\ntwo three\n"),
        (3, ""),
        (4, None),
        (5, " p q "),
    ]
    deduplicated_df = SubstringDedup(3).remove(
        with_conflicting_columns(create_corpus_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(create_corpus_df(spark, expected))
    )
    assert not Location(spark, session.get_shared_folder(spark)).glob("_staging-*")


def test_handles_empty_corpus(spark):
    assert SubstringDedup().report(create_corpus_df(spark, [])).isEmpty()
