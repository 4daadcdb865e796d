"""BM25 retrieval within a single shard, weighted by corpus-wide statistics."""

import pickle
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from seatkeeper.llm.arrays import (
    TextBuffer,
    counts_to_offsets,
    offsets_to_group_ids,
    find_run_starts,
    hash_spans,
    get_group_indices,
    find_word_spans,
)
from seatkeeper.llm.query_blocks import (
    BlockScorer,
    RaggedArray,
    QueryBlock,
    build_query_block,
)

# Document frequencies are counted per term hash bucket, so the table has a fixed size.
FREQUENCY_BITS = 20

# Standard BM25 parameters for term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75

# A posting is one integer: the term hash in the high bits and the document index in these low bits.
_DOC_INDEX_BITS = 24
_DOC_INDEX_MASK = (1 << _DOC_INDEX_BITS) - 1

# Approximate number of pairs scored per batch.
_PAIRS_PER_STEP = 1 << 19

# Shard-local term ids are stored as two halves of this many bits.
_HALF_BITS = 16

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)


class Terms(NamedTuple):
    """Term hashes for a batch of texts. Text i has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


class CorpusStatistics(NamedTuple):
    """Inverse document frequency (IDF) per term bucket, and the mean document length in terms."""

    rarities: np.ndarray
    mean_length: float


def extract_terms(texts: TextBuffer) -> Terms:
    """Tokenize texts into hashed terms, ignoring ASCII case and punctuation."""
    normalized = np.frombuffer(
        texts.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    starts, stops, term_offsets = find_word_spans(TextBuffer(normalized, texts.offsets))
    return Terms(hash_spans(normalized, starts, stops), term_offsets)


def get_frequency_buckets(terms: Terms) -> np.ndarray:
    """Return the bucket of each distinct term in each text, for counting document frequencies."""
    return _get_frequency_bucket(_build_postings(terms)[0])


def compute_corpus_statistics(
    frequencies: np.ndarray, documents: int, total_terms: int
) -> CorpusStatistics:
    """Compute IDF and mean document length from document frequencies and corpus size."""
    doc_freqs = np.minimum(frequencies, documents)
    idf = np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(
        idf.astype(np.float32), max(total_terms, 1) / max(documents, 1)
    )


class ShardIndex:
    """An inverted index over one shard. Documents are identified by their index in the shard."""

    def __init__(self, terms: Terms, stats: CorpusStatistics):
        doc_lengths = np.diff(terms.offsets)
        postings, term_freqs = _build_postings(terms)
        doc_indices = (postings & _DOC_INDEX_MASK).view(np.int64)
        length_norms = K1 * (1 - B + B * doc_lengths / stats.mean_length)
        saturated_tf = term_freqs * (K1 + 1) / (term_freqs + length_norms[doc_indices])
        weights = stats.rarities[_get_frequency_bucket(postings)] * saturated_tf
        self._fill(postings >> _DOC_INDEX_BITS, doc_indices, weights, len(doc_lengths))

    @classmethod
    def of(
        cls,
        term_hashes: np.ndarray,
        doc_indices: np.ndarray,
        weights: np.ndarray,
        documents: int,
    ) -> Self:
        """Build an index from postings with precomputed weights."""
        order = np.argsort(term_hashes)
        index = cls.__new__(cls)
        index._fill(term_hashes[order], doc_indices[order], weights[order], documents)
        return index

    def to_bytes(self) -> bytes:
        """Serialize to plain arrays, with postings grouped by document, for ``SerializedIndex``."""
        (offsets, term_ids), weights = self._by_document
        return _serialize_index(self._words, offsets, term_ids, weights)

    def queries(self) -> QueryBlock:
        """Build one query per document from all of its terms."""
        query_terms, _ = self._by_document
        return build_query_block(
            self._words, RaggedArray(self._list_offsets, self._places), query_terms
        )

    def scores(self, seed_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's terms as the query."""
        (offsets, term_ids), _ = self._by_document
        posting_indices, _ = get_group_indices(
            self._list_offsets, term_ids[offsets[seed_index] : offsets[seed_index + 1]]
        )
        return np.bincount(
            self._places[posting_indices],
            self._weights[posting_indices],
            self.documents,
        )

    def _fill(
        self,
        term_hashes: np.ndarray,
        doc_indices: np.ndarray,
        weights: np.ndarray,
        documents: int,
    ) -> None:
        starts = find_run_starts(term_hashes)
        self.documents = documents
        self._words = term_hashes[starts]
        self._list_offsets = np.append(starts, len(term_hashes))
        self._places = doc_indices.astype(np.min_scalar_type(documents))
        self._weights = weights.astype(np.float32)

    @cached_property
    def _by_document(self) -> tuple[RaggedArray, np.ndarray]:
        """The forward index: each document's term ids and their weights."""
        order = np.argsort(self._places, kind="stable")
        offsets = counts_to_offsets(np.bincount(self._places, minlength=self.documents))
        term_ids = offsets_to_group_ids(self._list_offsets).astype(np.int32).take(order)
        return RaggedArray(offsets, term_ids), self._weights.take(order)


class SerializedIndex:
    """A serialized ``ShardIndex`` from which any document subset can be read without re-sorting."""

    def __init__(self, serialized: bytes):
        self._words, self._offsets, self._weights, self._high, self._low = pickle.loads(
            serialized
        )

    def postings(
        self, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the documents' postings: term hashes, positions in ``doc_indices`` and weights."""
        posting_indices, sizes = get_group_indices(self._offsets, doc_indices)
        return (
            self._words[self._terms(posting_indices)],
            offsets_to_group_ids(counts_to_offsets(sizes)),
            self._weights[posting_indices],
        )

    def to_bytes(self, doc_indices: np.ndarray) -> bytes:
        """Serialize the selected documents, keeping their indices and leaving the others empty."""
        offsets, term_ids, weights = self._only(doc_indices)
        is_used = np.bincount(term_ids, minlength=len(self._words)) > 0
        return _serialize_index(
            self._words[is_used],
            offsets,
            counts_to_offsets(is_used).take(term_ids),
            weights,
        )

    def block_scores(
        self, queries: QueryBlock, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of document indices with their 32-bit BM25 scores (documents x queries)."""
        return self.scores_by(BlockScorer(queries), doc_indices)

    def scores_by(
        self, block_scorer: BlockScorer, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``block_scores``, but with a scorer that can be reused across shards."""
        queries = block_scorer.queries
        offsets, term_ids, weights = self._only(doc_indices)
        query_term_ids = _lookup_term_indices(queries.words, self._words).take(term_ids)
        nearest_groups = block_scorer.nearest_groups(offsets, query_term_ids)[
            doc_indices
        ]
        # Score likely matches first so that a top-k caller can skip later rows.
        order = np.lexsort((-np.diff(offsets)[doc_indices], nearest_groups))
        doc_indices = doc_indices[order]
        nearest_groups = nearest_groups[order]
        for start, stop in pairwise(
            [*find_run_starts(nearest_groups).tolist(), len(doc_indices)]
        ):
            group = queries.groups[nearest_groups[start]]
            scorer = block_scorer.by_group[nearest_groups[start]]
            batch_size = _PAIRS_PER_STEP // max(queries.size, len(group.common)) + 1
            for batch in np.split(
                doc_indices[start:stop], range(batch_size, stop - start, batch_size)
            ):
                posting_indices, sizes = get_group_indices(offsets, batch)
                yield batch, scorer.scores(
                    counts_to_offsets(sizes),
                    query_term_ids.take(posting_indices),
                    weights.take(posting_indices),
                )

    def _only(
        self, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document offsets, term ids and weights, treating unselected documents as empty."""
        sizes = np.diff(self._offsets)
        doc_mask = np.zeros(len(sizes), bool)
        doc_mask[doc_indices] = True
        posting_mask = np.repeat(doc_mask, sizes)
        return (
            counts_to_offsets(sizes * doc_mask),
            self._terms(posting_mask),
            self._weights[posting_mask],
        )

    def _terms(self, selection: np.ndarray) -> np.ndarray:
        """Return the term ids of the postings selected by an index array or mask."""
        term_ids = self._high[selection].astype(np.intp)
        term_ids <<= _HALF_BITS
        term_ids |= self._low[selection]
        return term_ids


def _serialize_index(
    vocabulary: np.ndarray,
    offsets: np.ndarray,
    term_ids: np.ndarray,
    weights: np.ndarray,
) -> bytes:
    # Stored separately, the high halves of the term ids compress to almost nothing.
    halves = (term_ids >> _HALF_BITS).astype(np.uint16), term_ids.astype(np.uint16)
    return pickle.dumps((vocabulary, offsets, weights, *halves))


def _lookup_term_indices(vocabulary: np.ndarray, term_hashes: np.ndarray) -> np.ndarray:
    """Return each term's index in the sorted vocabulary, or ``len(vocabulary)`` if it is absent."""
    indices = np.searchsorted(vocabulary, term_hashes).astype(np.int32)
    if len(vocabulary):
        indices[vocabulary.take(indices, mode="clip") != term_hashes] = len(vocabulary)
    return indices


def _build_postings(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (term, document) postings, sorted by term, and their term frequencies."""
    term_bits = terms.hashes >> _DOC_INDEX_BITS << _DOC_INDEX_BITS
    occurrences = np.sort(
        term_bits | offsets_to_group_ids(terms.offsets).view(np.uint64)
    )
    starts = find_run_starts(occurrences)
    return occurrences[starts], np.diff(starts, append=len(occurrences))


def _get_frequency_bucket(postings: np.ndarray) -> np.ndarray:
    return (postings >> (64 - FREQUENCY_BITS)).view(np.int64)
