"""Tests comparing speculative BPE with the tokenizers library and a naive implementation."""

from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatkeeper.llm import bpe
from seatkeeper.llm.arrays import counts_to_offsets
from seatkeeper.llm.chunks import TOKEN_ID_DTYPE, load_tokenizer, read_tokenizer
from seatkeeper.llm.merges import MergeTable
from seatkeeper.llm.queries import PACKER, WORD_TOKENIZER
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

TOKENIZERS = [WORD_TOKENIZER, PACKER.tokenizer]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'s",
    "aaa",
    "!!",
    "the",
    "É",
    "Σ",
    "<|endoftext|>",
    "7",
]


@cache
def both(name):
    definition = read_tokenizer(name)
    return bpe.Codec(definition), load_tokenizer(definition)


def encode_with_reference_tokenizer(name, text):
    tokenizer = both(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    packed = np.array(ids, TOKEN_ID_DTYPE).tobytes()
    return len(ids), packed, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rows = [
        *make_edge_case_rows(),
        (30, "a<|endoftext|>B <|startoftext|> <|ENDOFTEXT|>"),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_corpus_df(spark, rows)), name, round_trip=True
    )
    assert_same_rows(
        encoded_df,
        [
            (doc_id, *encode_with_reference_tokenizer(name, text))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join))
)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(name, texts):
    codec = both(name)[0]
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    packed = [ids[start:stop].tobytes() for start, stop in pairwise(offsets)]
    decoded = codec.decode(pa.array(packed, pa.binary())).to_pylist()
    assert [*zip(packed, decoded, strict=True)] == [
        encode_with_reference_tokenizer(name, text)[1:] for text in texts
    ]


def test_byte_level_round_trip_is_lossless(spark):
    encoded_df = bpe.encode(
        create_corpus_df(spark, make_edge_case_rows()), PACKER.tokenizer
    )
    expected = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    assert_same_rows(bpe.decode(encoded_df, PACKER.tokenizer), expected)


def test_handles_null_ids_unknown_ids_and_empty_corpus(spark):
    rows = [(1, None), (2, np.array([64, 999_999, 65], TOKEN_ID_DTYPE).tobytes())]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    assert_same_rows(bpe.decode(encoded_df, WORD_TOKENIZER), [(1, ""), (2, "a b")])
    assert bpe.encode(create_corpus_df(spark, []), WORD_TOKENIZER).isEmpty()


def test_falls_back_to_exact_merge_only_for_incorrect_proposals(monkeypatch):
    # With symbols a = 0 and b = 1; the last merge can never apply, since "aaa" is (aa)(a).
    merges = [
        (0, 0, 2),
        (1, 0, 3),
        (0, 1, 4),
        (2, 2, 5),
        (2, 1, 6),
        (3, 3, 7),
        (0, 2, 8),
    ]

    def encode_naive(word):
        for left, right, merged_id in merges:
            if (left, right) in (pairs := list(pairwise(word))):
                pos = pairs.index((left, right))
                return encode_naive([*word[:pos], merged_id, *word[pos + 2 :]])
        return word

    def split_by_word(tokens, offsets):
        return [tokens[start:stop].tolist() for start, stop in pairwise(offsets)]

    words = [
        list(word) for length in range(1, 9) for word in product((0, 1), repeat=length)
    ]
    symbols_and_offsets = np.concatenate(words), counts_to_offsets(
        np.array([len(word) for word in words])
    )
    table, fallback_words = MergeTable(merges, 9), []
    exact_merge = table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda *args: fallback_words.extend(split_by_word(*args)) or exact_merge(*args),
    )
    assert split_by_word(*table.encode(*symbols_and_offsets)) == [
        encode_naive(word) for word in words
    ]
    proposals = zip(
        words, split_by_word(*table.propose(*symbols_and_offsets)), strict=True
    )
    assert fallback_words == [
        word for word, proposal in proposals if proposal != encode_naive(word)
    ]
