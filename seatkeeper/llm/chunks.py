"""Batch tokenization that encodes each distinct chunk only once.

A chunk is a word with its leading whitespace. Standard tokenizers never produce a token that spans
a chunk boundary, so a text's token ids are the concatenation of its chunks' token ids.
"""

import os
from collections.abc import Callable
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seatkeeper.llm.arrays import TextBuffer, to_binary_array, is_space, to_text_buffer

# Token ids are passed around as bytes, in the format that training data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 40

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
UNICODE_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
UNICODE_TO_BYTE |= {chr(0x100 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)}

_PROBE_CHUNKS = ("It's", " a", "  TEST,", "\n\nof", " \t12", "\n (chunks).", " ")


class ChunkEncoder:
    """Encodes texts chunk by chunk, with a bounded cache of frequent chunks."""

    def __init__(self, encode_chunks: Callable[[list[bytes]], list[bytes]]):
        self._encode_chunks = encode_chunks
        self._cache: dict[bytes, bytes] = {}

    def encode(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        texts = to_text_buffer(values)
        boundaries = _find_chunk_boundaries(texts)
        chunks = to_binary_array(texts.data, boundaries).dictionary_encode()
        counts = np.bincount(
            chunks.indices.to_numpy(), minlength=len(chunks.dictionary)
        )
        is_short = (
            np.diff(to_text_buffer(chunks.dictionary).offsets)
            <= _MAX_CACHED_CHUNK_BYTES
        )
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = self._through_cache(distinct_chunks, is_short & (counts > 1))
        ids, offsets = to_text_buffer(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        text_offsets = offsets[np.searchsorted(boundaries, texts.offsets)]
        return ids.view(TOKEN_ID_DTYPE), text_offsets // TOKEN_ID_DTYPE.itemsize

    def _through_cache(self, chunks: np.ndarray, cacheable: np.ndarray) -> np.ndarray:
        encoded = np.fromiter(map(self._cache.get, chunks), object, len(chunks))
        misses = np.flatnonzero(np.equal(encoded, None))
        if len(misses):
            uncached = chunks[misses].tolist()
            encodings = self._encode_chunks(uncached)
            encoded[misses] = np.fromiter(encodings, object, len(encodings))
            if len(self._cache) > _MAX_CACHED_CHUNKS:
                self._cache.clear()
            self._cache.update(
                compress(zip(uncached, encodings, strict=True), cacheable[misses])
            )
        return encoded


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition and check it with ``validate_chunkwise_encoding``."""
    tokenizer_json = read_tokenizer_json(path)
    validate_chunkwise_encoding(tokenizer_json, path)
    return tokenizer_json


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths resolve against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def validate_chunkwise_encoding(tokenizer_json: str, path: str) -> None:
    """Raise ``ValueError`` if a probe text encodes differently whole and chunk by chunk."""
    encodings = load_tokenizer(tokenizer_json).encode_batch_fast(
        ["".join(_PROBE_CHUNKS), *_PROBE_CHUNKS], add_special_tokens=False
    )
    full_text_ids, *ids_per_chunk = (encoding.ids for encoding in encodings)
    if full_text_ids != [token for chunk_ids in ids_per_chunk for token in chunk_ids]:
        raise ValueError(f"{path} has tokens that depend on neighbouring words")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    if set(token) <= UNICODE_TO_BYTE.keys():
        return bytes(UNICODE_TO_BYTE[char] for char in token)
    return token.encode()


def chunk_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte positions where whitespace follows known non-whitespace.

    The mask has one extra entry for the end of the buffer.
    """
    is_non_space = (data > 0x20) & (data < 0x7F)
    # These lead bytes start U+00C0 to U+07FF, a range with no Unicode whitespace.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_non_space[:-1] & is_space(data[1:])
    return is_start


def _find_chunk_boundaries(texts: TextBuffer) -> np.ndarray:
    is_start = chunk_start_mask(texts.data)
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start)
