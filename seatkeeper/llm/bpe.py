"""Encode documents to BPE token ids and decode them back to text, without a shuffle.

Text is split into words by the tokenizer file's normalizer and pre-tokenizer. ``MergeTable`` then
encodes the words speculatively and verifies the result. The ids match the tokenizers library's.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    rebatch_by_size,
    iter_slices_by_size,
    to_text_buffer,
)
from seatkeeper.llm.chunks import (
    UNICODE_TO_BYTE,
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    load_tokenizer,
    read_tokenizer,
    token_bytes,
)
from seatkeeper.llm.columns import text_bytes
from seatkeeper.llm.merges import MergeTable
from seatkeeper.llm.scratch import WorkerSingleton

# Larger batches have a higher share of duplicate words, which are encoded only once.
_BATCH_BYTES = 6 << 20
_CHUNK_BATCH_SIZE = 20_000


def encode(docs: DataFrame, tokenizer_path: str, round_trip: bool = False) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``tokenizer_path`` is a byte-level BPE file, absolute or relative to ``TOKENIZER_DIR``. No
    tokens are added and there is no truncation or padding. Special tokens in the text map to their
    ids, and null text is treated as empty. With ``round_trip``, a ``decoded`` column holds the
    text decoded from the ids.
    """
    codec = _get_worker_codec(docs, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            ids, offsets = codec.get().encode(batch["text"])
            columns = {
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            if round_trip:
                columns["decoded"] = codec.get().decode(columns["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(
        encode_batches, schema
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Special tokens are preserved, unknown ids are skipped, and null ids decode to an empty string.
    """
    codec = _get_worker_codec(encoded, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "text", codec.get().decode(batch["ids"]))

    df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return df.mapInArrow(decode_batches, "doc_id long, text string")


class Codec:
    """A batch encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        vocabulary = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab_size = max(*vocabulary.values(), *self._added.values()) + 1

        tokenizer = load_tokenizer(definition)
        normalizer = tokenizer.normalizer
        self._normalize = str if normalizer is None else normalizer.normalize_str
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.merges = MergeTable(merges, vocab_size)

        # Character-to-symbol lookup tables for word-internal and word-final positions.
        self._inner, self._final = np.zeros(
            (2, max(map(ord, UNICODE_TO_BYTE)) + 1), np.int64
        )
        for char in UNICODE_TO_BYTE:
            self._inner[ord(char)] = vocabulary[char]
            self._final[ord(char)] = vocabulary[
                char + (model["end_of_word_suffix"] or "")
            ]

        # Without a decoder, tokens are emitted verbatim and joined with spaces.
        to_bytes, self._separator = (
            (token_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(vocab_size + 1)]
        )
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        self._chunks = ChunkEncoder(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        return self._chunks.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        decoded = []
        for rows in iter_slices_by_size(packed_ids):
            data, offsets = to_text_buffer(packed_ids[rows])
            ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self._is_known) - 1)
            is_known = self._is_known[ids]
            token_offsets = counts_to_offsets(is_known)[
                offsets // TOKEN_ID_DTYPE.itemsize
            ]
            tokens = pa.LargeListArray.from_arrays(
                token_offsets, self._spellings.take(ids[is_known])
            )
            texts = pc.binary_join(tokens, self._separator).to_pylist()
            decoded += [text.decode(errors="replace") for text in texts]
        return pa.array(decoded, pa.string())

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            symbols, offsets, chunk_offsets = self._spell(
                chunks[start : start + _CHUNK_BATCH_SIZE]
            )
            tokens, token_offsets = self.merges.encode(symbols, offsets)
            packed_ids = to_binary_array(
                tokens.astype(TOKEN_ID_DTYPE), token_offsets[chunk_offsets]
            )
            encoded += packed_ids.to_numpy(zero_copy_only=False).tolist()
        return encoded

    def _spell(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return the initial BPE symbols, word offsets into them, and chunk offsets into words."""
        words, added_ids, chunk_offsets = [], {}, [0]
        for chunk in chunks:
            for part in self._split_added(chunk.decode(errors="replace")):
                if part in self._added:
                    # An added token is a single-symbol word; any character works as a placeholder.
                    added_ids[len(words)] = self._added[part]
                    words.append("_")
                else:
                    words += [
                        word for word, _ in self._pre_tokenize(self._normalize(part))
                    ]
            chunk_offsets.append(len(words))

        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        return symbols, offsets, chunk_offsets


def _get_worker_codec(df: DataFrame, tokenizer_path: str) -> WorkerSingleton[Codec]:
    definition = read_tokenizer(tokenizer_path)
    if unsupported := list(_find_unsupported_features(json.loads(definition))):
        raise ValueError(
            f"{tokenizer_path} uses what is not supported: {', '.join(unsupported)}"
        )
    return WorkerSingleton(df.sparkSession, Codec, definition)


def _find_unsupported_features(config: dict) -> Iterator[str]:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        yield "a model other than byte-level BPE"
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        yield "a decoder other than the byte-level one"
    yield from filter(
        model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in config["added_tokens"]):
            yield f"added tokens with {option}"
    if any(re.search(r"\s", token["content"]) for token in config["added_tokens"]):
        yield "added tokens with white space"
