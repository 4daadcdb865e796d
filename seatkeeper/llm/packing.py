"""Pack documents into training sequences so that each sequence contains related text.

The first pass computes document frequencies. The second hash-partitions documents into evenly
sized shards and builds a BM25 index for each. Each context window starts with a seed document and
is filled with the seed's highest-scoring unused neighbours across all shards. The document that
overflows the window is split, and its remainder seeds the next one. The third pass slices the token
ids according to this plan. Only one window needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.llm import bm25
from seatkeeper.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    rebatch_by_size,
    iter_slices_by_size,
    to_text_buffer,
)
from seatkeeper.llm.byte_level import byte_level_encoder, read_byte_level_tokenizer
from seatkeeper.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from seatkeeper.llm.columns import text_bytes
from seatkeeper.llm.neighbours import CorpusIndex, split_index_into_rows
from seatkeeper.llm.scratch import WorkerSingleton
from seatkeeper.llm.window_plan import PIECE_FIELDS, ContextWindowPlanner

_NUM_FREQUENCY_BUCKETS = 1 << bm25.FREQUENCY_BITS

# Partial counts are aggregated in blocks of this size, so that no single task sums all of them.
_BLOCK_SIZE = 1 << 14

# Per-row overhead added to each document's text size, which bounds the number of rows per shard.
_ROW_BYTES = 256

_CHUNKS_PER_CALL = 128

# Up to this many shards, each gets its own partition. Beyond that, the partition count grows with
# the square root of the shard count.
_SHARDS_ALONE = 12

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_INDEX_SCHEMA = "shard long, lengths binary, index binary"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into fixed-length token sequences.

    Attributes:
        tokenizer: Path to a byte-level tokenizer file, absolute or relative to ``TOKENIZER_DIR``.
        end_id: End-of-document token id, appended to every document.
        window: Maximum number of tokens per sequence.
        shard_bytes: Target text size per shard. Larger shards need more memory; all shards are
            searched regardless of size.
    """

    tokenizer: str
    end_id: int
    window: int = 2048
    shard_bytes: int = 8 << 20

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Split documents into pieces and assign each piece a position in a sequence.

        A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at
        ``start``, and is placed at ``offset`` in ``sequence_id``. ``ids`` holds its token ids as
        little-endian 32-bit integers. Every token belongs to exactly one piece. A null or empty
        text yields only the end token, and duplicate rows are packed separately. The result does
        not depend on how the input is partitioned.
        """
        spark = docs.sparkSession
        tokenizer_definition = read_byte_level_tokenizer(spark, self.tokenizer)
        encoder = WorkerSingleton(spark, byte_level_encoder, tokenizer_definition)

        texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
        corpus_stats, total_bytes = _compute_corpus_stats(texts)
        # Safe to broadcast: the table has a fixed size of about 4 MB.
        broadcast_stats = spark.sparkContext.broadcast(tuple(corpus_stats))
        num_shards = total_bytes // self.shard_bytes + 1
        salted = texts.withColumn("salt", F.xxhash64("doc_id", "text"))
        sharded = salted.withColumn("shard", F.pmod("salt", F.lit(num_shards)))

        def build_index(shard: pa.Table) -> pa.Table:
            return _index_shard(
                shard, encoder.get(), bm25.CorpusStatistics(*broadcast_stats.value)
            )

        def extract_pieces(shard: pa.Table, plan: pa.Table) -> pa.Table:
            return self._cut_shard(shard, plan, encoder.get())

        with (
            session.setting(
                spark, "spark.sql.execution.arrow.maxBytesPerBatch", "16MB"
            ),
            # Each search shuffles its hits, and the shuffle files are not needed afterwards.
            session.setting(spark, _SHUFFLE_CLEANUP_CONF, "true"),
        ):
            indexes = _partition_shards(sharded, num_shards).applyInArrow(
                build_index, _INDEX_SCHEMA
            )
            plan = self._plan(session.checkpoint(indexes), num_shards)
        return (
            sharded.groupBy("shard")
            .cogroup(plan.groupBy("shard"))
            .applyInArrow(extract_pieces, _PIECE_SCHEMA)
        )

    def sequences(self, pieces: DataFrame, pad_id: int) -> DataFrame:
        """Return one row per ``sequence_id``, with its unpadded ``length`` and padded ``ids``."""
        ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
        padding = F.lit(np.full(self.window, pad_id, TOKEN_ID_DTYPE).tobytes())
        concatenated = F.aggregate(
            ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        padded = F.substring(
            F.concat(concatenated, padding), 1, self.window * TOKEN_ID_DTYPE.itemsize
        )
        length = F.sum("length").alias("length")
        return pieces.groupBy("sequence_id").agg(length, padded.alias("ids"))

    def _plan(self, indexes: DataFrame, num_shards: int) -> DataFrame:
        """Plan the pieces, without token ids. Documents are keyed by ``shard`` and ``place``."""
        lengths_by_shard = [np.zeros(0, np.int32)] * num_shards
        for shard, lengths in indexes.select("shard", "lengths").dropna().collect():
            lengths_by_shard[shard] = np.frombuffer(lengths, np.int32)
        shard_offsets = counts_to_offsets(list(map(len, lengths_by_shard)))
        lengths = np.concatenate(lengths_by_shard)

        index = CorpusIndex(indexes.select("shard", "index"), shard_offsets)
        batches = ContextWindowPlanner(index, lengths, self.window).plan(
            lengths.sum() // num_shards
        )
        spilled_batches = (
            _spill_plan_batch(indexes.sparkSession, batch, shard_offsets)
            for batch in batches
        )
        return reduce(DataFrame.union, spilled_batches)

    def _cut_shard(
        self, shard: pa.Table, plan: pa.Table, encoder: ChunkEncoder
    ) -> pa.Table:
        doc_ids, texts = _sort_shard(shard)
        token_ids, offsets = encoder.encode(texts)
        terminated_ids = np.insert(token_ids, offsets[1:], self.end_id)
        token_counts = np.diff(offsets) + 1
        doc_indices = plan["place"].to_numpy()
        lengths = plan["length"].to_numpy()
        starts = counts_to_offsets(token_counts)[doc_indices] + plan["start"].to_numpy()
        piece_tokens = np.concatenate(
            [terminated_ids[piece] for piece in map(slice, starts, starts + lengths)]
        )
        return pa.table(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": plan["start"],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "sequence_id": plan["sequence_id"],
                "offset": plan["offset"],
                "ids": to_binary_array(piece_tokens, counts_to_offsets(lengths)),
            }
        )


def _spill_plan_batch(
    spark: SparkSession, pieces: np.ndarray, shard_offsets: np.ndarray
) -> DataFrame:
    """Checkpoint a batch of the plan to shared storage, so that it need not stay on the driver."""
    plan = dict(zip(PIECE_FIELDS, pieces.T, strict=True))
    global_indices = plan.pop("number")
    plan["shard"] = np.searchsorted(shard_offsets, global_indices, side="right") - 1
    plan["place"] = global_indices - shard_offsets[plan["shard"]]
    # Avoid a local relation, which would copy the rows into the query plan.
    with session.setting(
        spark, "spark.sql.execution.arrow.localRelationThreshold", "0"
    ):
        return session.checkpoint(spark.createDataFrame(pa.table(plan)))


def _partition_shards(sharded: DataFrame, num_shards: int) -> GroupedData:
    """Group rows by shard, in balanced partitions that are the same on any cluster."""
    num_partitions = min(num_shards, isqrt(_SHARDS_ALONE * num_shards))
    with_partition_id = sharded.withColumn(
        "task", (F.col("shard") % num_partitions).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "task").groupBy(
        "task", "shard"
    )


def _sort_shard(shard: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Return a shard's document ids and texts in the deterministic order that ``place`` indexes."""
    rows = shard.sort_by(
        [("salt", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]
    )
    return rows["doc_id"].combine_chunks(), rows["text"].combine_chunks()


def _index_shard(
    shard: pa.Table, encoder: ChunkEncoder, corpus_stats: bm25.CorpusStatistics
) -> pa.Table:
    _, texts = _sort_shard(shard)
    lengths = np.diff(encoder.encode(texts)[1]).astype(np.int32) + 1
    parts = split_index_into_rows(
        bm25.ShardIndex(_terms(texts), corpus_stats).to_bytes()
    )
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(parts)),
            "lengths": [lengths.tobytes()] + [None] * (len(parts) - 1),
            "index": parts,
        }
    )


def _compute_corpus_stats(texts: DataFrame) -> tuple[bm25.CorpusStatistics, int]:
    """Return the corpus's BM25 statistics and its size in bytes, including per-row overhead."""
    schema = "block long, counts binary"
    partial_counts = texts.select("text").mapInArrow(_compute_partial_counts, schema)
    counts = _empty_counts()
    for block, block_counts in (
        partial_counts.groupBy("block")
        .applyInArrow(_sum_partial_counts, schema)
        .collect()
    ):
        counts[block : block + _BLOCK_SIZE] = np.frombuffer(block_counts, np.int64)
    frequencies, (num_docs, num_words, total_bytes) = _split_counts(counts)
    return bm25.compute_corpus_statistics(frequencies, num_docs, num_words), int(
        total_bytes
    )


def _empty_counts() -> np.ndarray:
    return np.zeros(_NUM_FREQUENCY_BUCKETS + 3, np.int64)


def _split_counts(counts: np.ndarray) -> list[np.ndarray]:
    """Return views of the document frequencies and of the document, word and byte totals."""
    return np.split(counts, [_NUM_FREQUENCY_BUCKETS])


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = _empty_counts()
    frequencies, totals = _split_counts(counts)
    for batch in rebatch_by_size(batches):
        texts = to_text_buffer(batch["text"])
        terms = bm25.extract_terms(texts)
        np.add.at(frequencies, bm25.get_frequency_buckets(terms), 1)
        totals += (
            len(batch),
            len(terms.hashes),
            len(texts.data) + len(batch) * _ROW_BYTES,
        )
    if totals.any():
        block_starts = np.arange(0, len(counts), _BLOCK_SIZE)
        counts_by_block = to_binary_array(counts, np.append(block_starts, len(counts)))
        yield pa.record_batch({"block": block_starts, "counts": counts_by_block})


def _sum_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        block = batch["block"][:1]
        total += (
            to_text_buffer(batch["counts"])
            .data.view(np.int64)
            .reshape(len(batch), -1)
            .sum(axis=0)
        )
    yield pa.record_batch({"block": block, "counts": [total.tobytes()]})


def _terms(texts: pa.Array) -> bm25.Terms:
    parts = [
        bm25.extract_terms(to_text_buffer(texts[rows]))
        for rows in iter_slices_by_size(texts)
    ]
    lengths = np.concatenate([np.diff(part.offsets) for part in parts])
    return bm25.Terms(
        np.concatenate([part.hashes for part in parts]), counts_to_offsets(lengths)
    )
