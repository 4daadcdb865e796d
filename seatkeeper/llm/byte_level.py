"""Fast encoding for plain byte-level BPE tokenizers, matching the tokenizers library's ids.

When token ids are assigned in merge order, each id is also a merge rank. tiktoken can then apply
the merges, which is several times faster.
"""

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from seatkeeper.llm.arrays import to_binary_array, counts_to_offsets, to_text_buffer
from seatkeeper.llm.chunks import (
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    chunk_start_mask,
    load_tokenizer,
    read_tokenizer_json,
    validate_chunkwise_encoding,
    token_bytes,
)

# The regex that the byte-level pre-tokenizer uses to split text into words.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_byte_level_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file's JSON. Raise ``ValueError`` unless it is a plain byte-level BPE.

    Validation runs in a Spark task because the driver would retain much of the parsing memory.
    """
    definition = read_tokenizer_json(path)

    def validate(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            validate_chunkwise_encoding(definition, path)
            _require_byte_level(definition, path)
        except ValueError as error:
            yield pa.record_batch({"fault": [str(error)]})

    if (
        errors := spark.range(1, numPartitions=1)
        .mapInArrow(validate, "fault string")
        .collect()
    ):
        raise ValueError(errors[0].fault)
    return definition


def _require_byte_level(definition: str, path: str) -> None:
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not is_byte_level or model["type"] != "BPE":
        raise ValueError(f"{path} is not a byte-level BPE without a normalizer")
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    if any(next_id <= prev_id for prev_id, next_id in pairwise(merged_ids)):
        raise ValueError(
            f"{path} does not number its tokens in the order of their merges"
        )


def byte_level_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder that concatenates chunks to reduce the number of tiktoken calls.

    Byte-level tokens reproduce the input bytes, so their lengths recover the chunk boundaries.
    """
    config = json.loads(definition)
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token_bytes(token): token_id
        for token, token_id in vocabulary
        if token not in added_tokens
    }
    encoding = tiktoken.Encoding(
        "byte_level",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
    token_lengths = np.zeros(encoding.n_vocab, np.int64)
    token_lengths[[*ranks.values(), *added_tokens.values()]] = [
        *map(len, (*ranks, *map(str.encode, added_tokens)))
    ]

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on a run of a million whitespace characters.
            ids = load_tokenizer(definition).encode(text, add_special_tokens=False).ids
            return np.array(ids, TOKEN_ID_DTYPE)

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        utf8_chunks = [
            c if c.isascii() else c.decode(errors="replace").encode() for c in chunks
        ]
        data, offsets = to_text_buffer(pa.array(utf8_chunks, pa.large_binary()))
        needs_split = ~chunk_start_mask(data)[offsets]
        joined = (
            to_binary_array(data, offsets[needs_split]).cast(pa.string()).to_pylist()
        )
        ids = np.concatenate([encode(text) for text in joined], dtype=TOKEN_ID_DTYPE)
        token_offsets = np.searchsorted(counts_to_offsets(token_lengths[ids]), offsets)
        return (
            to_binary_array(ids, token_offsets).to_numpy(zero_copy_only=False).tolist()
        )

    return ChunkEncoder(encode_chunks)
