"""Deduplicate substrings by removing text that also occurs in a document with a lower id.

Reference text is partitioned into size-bounded shards. A suffix automaton is built for each shard
and sent to every task that computes matching statistics against it. Matching all text against all
shards would be quadratic, so hashing is used first to select candidate passages for each shard:

1. A window's anchor (minimizer) is the minimum hash of its word n-grams. Identical windows have
   the same anchor, and adjacent windows usually share one. Spans whose anchors occur in no other
   document cannot be duplicates; the rest are extracted as candidate passages.
2. For each window whose hash also occurs under a lower id, one passage from such a document becomes
   a reference. Each passage is routed to the shards that contain its windows' references.

The automata then compare the actual words, so hash collisions never cause false removals. Each step
needs one shuffle of pre-aggregated hashes. To handle skew, the text routed to a hot shard is split
into sub-partitions called lanes.
"""

import marshal
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.llm.arrays import (
    Spans,
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    offsets_to_group_ids,
    find_run_starts,
    rebatch_by_size,
    iter_slices_by_size,
    hash_spans,
    mask_to_spans,
    expand_counts,
    to_text_buffer,
    hash_windows,
    find_word_spans,
)
from seatkeeper.llm.columns import text_bytes, row_struct, with_text
from seatkeeper.llm.equal_hashes import (
    DOC_ID,
    ITEM,
    MatchFinder,
    HashGroups,
    OccurrenceExtractor,
    find_hash_matches,
)
from seatkeeper.llm.scratch import Materializer, workspace
from seatkeeper.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    compute_matching_statistics,
    find_maximal_spans,
)
from seatkeeper.operators.joins import lookup_join

_DOCUMENT_KEY = ["doc_id", "version"]

# A run of windows is encoded as a single integer: start * _RUN_BASE + stop.
_RUN_BASE = 1 << 32


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every word in a window that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, not the deduplicated output. Repeats within a single id are kept. Null text has
    no words, and documents with a null id are neither deduplicated nor used as references.
    Duplicate rows get identical results.

    Attributes:
        window: Minimum number of consecutive words that counts as a duplicate.
        passage_windows: Maximum windows per passage. Longer passages are split with an overlap.
        shard_bytes: Target size of the reference text in each automaton.
        lane_bytes: Target size of the text matched against each copy of an automaton.
        broadcast_bytes: Maximum reference text size for broadcasting all automata. Above this
            threshold, each automaton is shuffled to its own lanes only.
        bucket_bytes: Bytes of input text per hash bucket.
        chunk_hashes: Number of hashes a task pre-aggregates at a time.
    """

    window: int = 13
    passage_windows: int = 1024
    shard_bytes: int = 1 << 18
    lane_bytes: int = 1 << 21
    broadcast_bytes: int = 1 << 21
    bucket_bytes: int = 1 << 21
    chunk_hashes: int = 1 << 19

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return every row with duplicate words and their trailing whitespace removed."""
        return with_text(self._cut(docs), F.col("cut.text").cast("string"))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` per row."""
        return self._cut(docs.select("doc_id", "text")).select(
            "row.doc_id",
            "cut.n_words",
            "cut.n_removed",
            F.col("cut.text").cast("string").alias("text"),
        )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``version`` (text hash) and ``spans`` for documents with duplicates.

        Each span has ``start`` and ``stop`` word offsets. Spans from different shards may overlap.
        """
        texts = _select_with_version(docs, text_bytes()).filter(
            F.col("doc_id").isNotNull()
        )
        with workspace(docs.sparkSession) as materialize:
            passages = self._passages(texts, materialize)
            matches = self._match(
                passages, self._routes(passages, materialize), materialize
            )
            return session.checkpoint(
                matches.groupBy(*_DOCUMENT_KEY).agg(_collect_spans())
            )

    def _cut(self, docs: DataFrame) -> DataFrame:
        remove_spans_udf = F.arrow_udf(
            _remove_spans, "text binary, n_words long, n_removed long"
        )
        with_spans = lookup_join(
            _select_with_version(docs, row_struct()), self.spans(docs), _DOCUMENT_KEY
        )
        return with_spans.select(
            "row", remove_spans_udf(text_bytes("row.text"), "spans").alias("cut")
        )

    def _passages(self, texts: DataFrame, materialize: Materializer) -> DataFrame:
        """Extract candidate passages, in which every window's anchor occurs under multiple ids."""
        sorted_texts = texts.sortWithinPartitions(*_DOCUMENT_KEY).drop("version")
        extract_anchors = partial(_find_anchor_runs, window=self.window)
        total_bytes = _compute_total(texts, F.length("text"))
        shared_runs = self._meet(
            sorted_texts,
            total_bytes,
            extract_anchors,
            _find_shared_runs,
            "doc_id",
            "start",
            "stop",
        )
        candidate_spans = materialize(
            shared_runs.groupBy("doc_id").agg(_collect_spans())
        )
        passages = lookup_join(texts, candidate_spans, ["doc_id"], "inner").mapInArrow(
            partial(
                _extract_passages,
                window=self.window,
                passage_windows=self.passage_windows,
            ),
            "doc_id long, version long, start long, text binary",
        )
        metadata_cols = {
            "passage": F.xxhash64(*_DOCUMENT_KEY, "start"),
            "bytes": F.length("text"),
        }
        return materialize(passages.withColumns(metadata_cols))

    def _routes(self, passages: DataFrame, materialize: Materializer) -> DataFrame:
        """Pair each ``passage`` with every ``reference`` passage it may duplicate."""
        texts = passages.select("doc_id", "passage", "text")
        total_bytes = _compute_total(passages, F.col("bytes"))
        extract_windows = partial(_get_window_occurrences, window=self.window)
        routes = self._meet(
            texts,
            total_bytes,
            extract_windows,
            _find_reference_passages,
            "passage",
            "reference",
        )
        return materialize(routes.distinct())

    def _meet(
        self,
        texts: DataFrame,
        total_bytes: int,
        extractor: OccurrenceExtractor,
        match_finder: MatchFinder,
        *output_cols: str,
    ) -> DataFrame:
        num_buckets = total_bytes // self.bucket_bytes + 1
        return find_hash_matches(
            texts, extractor, match_finder, output_cols, num_buckets, self.chunk_hashes
        )

    def _match(
        self, passages: DataFrame, routes: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Build one automaton per shard and match each passage against its routed shards."""
        reference_ids = routes.select(F.col("reference").alias("passage")).distinct()
        unique_passages = passages.dropDuplicates(["passage"])
        sizes = passages.select("passage", "bytes").distinct()
        reference_bytes = _compute_total(
            sizes.join(reference_ids, "passage"), F.col("bytes")
        )
        num_shards = F.lit(reference_bytes // self.shard_bytes + 1)

        passage_shards = routes.select(
            "passage", F.pmod("reference", num_shards).alias("shard")
        ).distinct()
        lane_counts = materialize(
            passage_shards.join(sizes, "passage")
            .groupBy("shard")
            .agg(F.ceil(F.sum("bytes") / self.lane_bytes).alias("lanes"))
        )
        lanes = (
            lookup_join(passage_shards, lane_counts, ["shard"], "inner")
            .join(unique_passages, "passage")
            .groupBy("shard", F.pmod("passage", "lanes").alias("lane"))
            .agg(
                F.collect_list(F.struct(*_DOCUMENT_KEY, "start", "text")).alias(
                    "passages"
                )
            )
        )
        reference_shards = reference_ids.withColumn(
            "shard", F.pmod("passage", num_shards)
        ).join(lane_counts, "shard")
        automata = (
            unique_passages.join(reference_shards, "passage")
            .groupBy("shard")
            .applyInArrow(
                _build_shard_automaton, "shard long, lanes long, automaton binary"
            )
        )
        if reference_bytes <= self.broadcast_bytes:
            match_inputs = lanes.join(F.broadcast(automata), "shard")
        else:
            lane_id = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
            replicated_automata = automata.withColumn("lane", lane_id)
            match_inputs = lanes.join(
                replicated_automata.hint("merge"), ["shard", "lane"]
            )
        return match_inputs.select("automaton", "passages").mapInArrow(
            partial(_match_passage_batches, window=self.window),
            "doc_id long, version long, start long, stop long",
        )


def _select_with_version(docs: DataFrame, content: Column) -> DataFrame:
    version = F.xxhash64("text").alias("version")
    return docs.select(F.col("doc_id").cast("long"), version, content)


def _collect_spans() -> Column:
    return F.collect_set(F.struct("start", "stop")).alias("spans")


def _compute_total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _hash_words(values: pa.Array) -> tuple[Spans, np.ndarray]:
    texts = to_text_buffer(values)
    words = find_word_spans(texts)
    return words, hash_spans(texts.data, words.starts, words.stops)


def _find_window_starts(
    words: Spans, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index and its word offsets within that text and the batch."""
    text_idx, start = expand_counts(np.maximum(np.diff(words.firsts) - window + 1, 0))
    return text_idx, start, words.firsts[text_idx] + start


def _find_anchor_runs(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return an (anchor, doc id, encoded run) row for each run of windows sharing an anchor."""
    ngram_size = max(window // 2, 1)
    words, hashes = _hash_words(batch["text"])
    min_hashes = hash_windows(hashes, ngram_size)
    for _ in range(window - ngram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    text_idx, start, word_idx = _find_window_starts(words, window)
    anchors = min_hashes[word_idx].view(np.int64)
    is_run_start = start == 0
    is_run_start[find_run_starts(anchors)] = True
    run_starts = np.flatnonzero(is_run_start)
    stops = start[run_starts] + np.diff(run_starts, append=len(anchors))
    doc_ids = batch["doc_id"].to_numpy()[text_idx[run_starts]]
    return np.column_stack(
        [anchors[run_starts], doc_ids, start[run_starts] * _RUN_BASE + stops]
    )


def _find_shared_runs(groups: HashGroups) -> np.ndarray:
    """Return the doc id, start and stop of each run whose anchor occurs under multiple ids."""
    is_shared = np.bincount(groups.number, ~groups.is_earliest) > 0
    runs = groups.rows.compress(is_shared[groups.number], axis=0)
    return np.column_stack([runs[:, DOC_ID], *np.divmod(runs[:, ITEM], _RUN_BASE)])


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, passage_windows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each run of candidate windows, split into passages of bounded length."""
    for batch in rebatch_by_size(batches):
        texts = to_text_buffer(batch["text"])
        words = find_word_spans(texts)
        runs = mask_to_spans(
            _spans_to_word_mask(batch["spans"], words, window - 1), words.firsts
        )
        run_idx, chunk_idx = expand_counts(
            -((runs.starts - runs.stops) // passage_windows)
        )
        first_word = runs.starts[run_idx] + chunk_idx * passage_windows
        last_word = (
            np.minimum(first_word + passage_windows, runs.stops[run_idx]) + window - 2
        )
        text_idx = offsets_to_group_ids(runs.firsts)[run_idx]
        bounds = zip(words.starts[first_word], words.stops[last_word], strict=True)
        passage_texts = pa.array(
            [texts.data[a:b].tobytes() for a, b in bounds], pa.binary()
        )
        doc_keys = batch.select(_DOCUMENT_KEY).take(text_idx)
        passage_keys = doc_keys.append_column(
            "start", pa.array(first_word - words.firsts[text_idx])
        )
        yield passage_keys.append_column("text", passage_texts)


def _get_window_occurrences(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a (hash, doc id, passage id) row for each window."""
    words, hashes = _hash_words(batch["text"])
    text_idx, _, word_idx = _find_window_starts(words, window)
    id_columns = (batch[name].to_numpy()[text_idx] for name in ("doc_id", "passage"))
    return np.column_stack(
        [hash_windows(hashes, window)[word_idx].view(np.int64), *id_columns]
    )


def _find_reference_passages(groups: HashGroups) -> np.ndarray:
    """Within each hash group, pair passages of higher doc ids with one from the lowest doc id."""
    passages = groups.rows[:, ITEM]
    is_later = ~groups.is_earliest
    references = passages[groups.is_earliest][
        find_run_starts(groups.number[groups.is_earliest])
    ]
    return np.column_stack([passages[is_later], references[groups.number[is_later]]])


def _match_passage_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialized, passages in zip(
            batch["automaton"], batch["passages"], strict=True
        ):
            automaton = SuffixAutomaton(*marshal.loads(serialized.as_py()))
            fields = (field.to_pylist() for field in passages.values.flatten())
            matches = list(
                _find_duplicate_spans(automaton, zip(*fields, strict=True), window)
            )
            columns = np.array(matches, np.int64).reshape(-1, 4).T
            yield pa.record_batch(list(columns), [*_DOCUMENT_KEY, "start", "stop"])


def _find_duplicate_spans(
    automaton: SuffixAutomaton, passages: Iterable[tuple], window: int
) -> Iterator[tuple]:
    """Yield duplicate spans, caching full-passage matches since they also hold for higher ids."""
    full_match_cache: dict[bytes, list[list[int]]] = {}
    for doc_id, version, offset, text in sorted(passages):
        if not (spans := full_match_cache.get(text)):
            words = text.split()
            spans = find_maximal_spans(
                compute_matching_statistics(automaton, words, doc_id), window
            )
            if spans == [[0, len(words)]]:
                full_match_cache[text] = spans
        yield from (
            (doc_id, version, offset + start, offset + stop) for start, stop in spans
        )


def _build_shard_automaton(shard: pa.Table) -> pa.Table:
    passages = zip(shard["doc_id"].to_pylist(), shard["text"].to_pylist(), strict=True)
    serialized = marshal.dumps(tuple(build_automaton(passages)))
    return shard.select(["shard", "lanes"])[:1].append_column(
        "automaton", pa.array([serialized])
    )


def _spans_to_word_mask(
    spans: pa.ListArray, words: Spans, margin: int = 0
) -> np.ndarray:
    """Return a mask of the words covered by spans, excluding each text's last ``margin`` words."""
    text_idx = offsets_to_group_ids(
        counts_to_offsets(pc.list_value_length(spans).fill_null(0).to_numpy())
    )
    limits = np.maximum(np.diff(words.firsts) - margin, 0)[text_idx]
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    for bound, delta in zip(spans.flatten().flatten(), (1, -1), strict=True):
        np.add.at(
            deltas, words.firsts[text_idx] + np.minimum(bound.to_numpy(), limits), delta
        )
    return deltas.cumsum()[:-1] > 0


def _remove_spans(values: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = [
        _remove_words(to_text_buffer(values[rows]), spans[rows])
        for rows in iter_slices_by_size(values)
    ]
    return pa.concat_arrays(chunks)


def _remove_words(texts: TextBuffer, spans: pa.ListArray) -> pa.StructArray:
    words = find_word_spans(texts)
    runs = mask_to_spans(_spans_to_word_mask(spans, words), words.firsts)
    next_word_starts = np.append(words.starts, len(texts.data))[runs.stops]
    starts = words.starts[runs.starts]
    stops = np.minimum(
        next_word_starts, texts.offsets[1:][offsets_to_group_ids(runs.firsts)]
    )

    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    offsets = texts.offsets - counts_to_offsets(stops - starts)[runs.firsts]
    removed_counts = np.diff(counts_to_offsets(runs.stops - runs.starts)[runs.firsts])
    return pa.StructArray.from_arrays(
        [
            to_binary_array(texts.data[keep_mask], offsets),
            np.diff(words.firsts),
            removed_counts,
        ],
        ["text", "n_words", "n_removed"],
    )
