"""Latent Dirichlet allocation (LDA) by online variational Bayes, for large corpora of short texts.

Fits the same model as ``pyspark.ml.clustering.LDA`` given the same seed and row layout. Spark ML
runs inference one document at a time, which is mostly overhead for short documents. Here each task
runs vectorised inference on a batch, and Spark sums the tasks' counts by term. The driver holds
only the model.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev, Polynomial
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session

# The learning rate of the nth update is (n + 1) ** -_LEARNING_DECAY.
_LEARNING_DECAY = 0.51

# A document's topic mixture has converged when its mean absolute change is at most this value.
_TOLERANCE = 1e-3

# Initial values are sampled from a gamma distribution with this shape and a mean of 1.
_GAMMA_SHAPE = 100.0

# A fitted Spark ML model initialises every mixture from this seed, regardless of the training seed.
_LABELLING_SEED = 1421925485

# Large batches amortise the cost of slowly converging documents; small chunks fit in the CPU cache.
_ARROW_BATCH_CONFIG = ("spark.sql.execution.arrow.maxRecordsPerBatch", str(1 << 17))
_TERMS_PER_STEP = 1 << 13


class _LDAModel(NamedTuple):
    """LDA model parameters.

    ``places`` maps term ids to vocabulary indices. ``weights`` holds the term weights and
    ``affinities`` the topic-term matrix exp(E[log beta]), both by vocabulary index. ``prior`` is
    the document-topic prior (alpha).
    """

    places: np.ndarray
    weights: np.ndarray
    affinities: np.ndarray
    prior: np.ndarray


def with_dominant_topic(
    docs: DataFrame,
    term_weights: Mapping[int, float],
    num_topics: int,
    passes: int,
    seed: int,
) -> DataFrame:
    """Fit LDA, replace ``terms`` with each row's dominant ``topic`` and checkpoint the result.

    ``terms`` is a non-empty array of small integer ids; ``term_weights`` maps each to its weight.
    """
    spark = docs.sparkSession
    docs_with_ids = docs.select(F.monotonically_increasing_id().alias("text"), "terms")
    with session.setting(spark, *_ARROW_BATCH_CONFIG):
        with session.cached(docs_with_ids):
            model = _fit(docs_with_ids, term_weights, num_topics, passes, seed)
        broadcast_model = spark.sparkContext.broadcast(tuple(model))
        initial_mixture = _sample_initial_values(
            spark.sparkContext, _LABELLING_SEED, num_topics
        )

        @F.arrow_udf("int")
        def predict_topic(terms: pa.Array) -> pa.Array:
            topic_ids = np.zeros(len(terms), np.int32)
            for doc_indices, _, _, mixtures in _infer_by_length(
                terms, _LDAModel(*broadcast_model.value), initial_mixture
            ):
                topic_ids[doc_indices] = mixtures.argmax(axis=0)
            return pa.array(topic_ids)

        return session.checkpoint(
            docs.withColumn("topic", predict_topic("terms")).drop("terms")
        )


def _fit(
    docs: DataFrame,
    term_weights: Mapping[int, float],
    num_topics: int,
    passes: int,
    seed: int,
) -> _LDAModel:
    """Fit the model, updating it once per pass on a corpus-sized sample drawn with replacement."""
    term_to_index = np.zeros(max(term_weights) + 1, np.intp)
    term_to_index[list(term_weights)] = range(len(term_weights))
    vocabulary = term_to_index, np.array(list(term_weights.values()))
    sc = docs.sparkSession.sparkContext
    rng = sc._jvm.java.util.Random(seed)
    seeds = [rng.nextLong() for _ in range(2 * passes + 1)]
    topic_term_params = _sample_initial_values(
        sc, seeds.pop(0), num_topics * len(term_weights)
    ).reshape(num_topics, -1)
    prior = np.full(num_topics, 1 / num_topics)
    partition_ids = range(docs.rdd.getNumPartitions())
    num_updates = 0
    for _ in range(passes):
        sampled_docs = docs.sample(True, 1.0, seeds.pop(0))
        initial_mixtures = [
            _sample_initial_values(sc, seeds[0] + i, num_topics) for i in partition_ids
        ]
        model = _LDAModel(
            *vocabulary, _exp_dirichlet_expectation(topic_term_params.T).T, prior
        )
        term_counts, log_theta_sums, doc_counts, nonempty_counts = _unpack_stats(
            _compute_sufficient_stats(sampled_docs, model, initial_mixtures)
        )
        if doc_counts.any():
            seeds.pop(0)
            num_updates += 1
        if nonempty_counts.any():
            learning_rate = (num_updates + 1) ** -_LEARNING_DECAY
            topic_term_params = (
                1 - learning_rate
            ) * topic_term_params + learning_rate * (
                term_counts * model.affinities + 1 / num_topics
            )
            prior = _update_prior(
                prior, log_theta_sums / nonempty_counts, learning_rate
            )
    return _LDAModel(
        *vocabulary, _exp_dirichlet_expectation(topic_term_params.T).T, prior
    )


def _unpack_stats(stats: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split the packed sufficient statistics into views indexed by topic.

    The views hold term counts, summed log topic proportions, the number of documents and the
    number of documents with non-zero weight.
    """
    return stats[:, :-3], stats[:, -3], stats[:, -2], stats[:, -1]


def _compute_sufficient_stats(
    sampled_docs: DataFrame, model: _LDAModel, initial_mixtures: list[np.ndarray]
) -> np.ndarray:
    """Sum the sufficient statistics over the sample, in the layout read by ``_unpack_stats``.

    ``initial_mixtures`` holds one initial topic mixture per partition.
    """
    broadcast_model = sampled_docs.sparkSession.sparkContext.broadcast(tuple(model))
    topic_cols = [f"topic_{topic}" for topic in range(len(model.prior))]
    shape = len(topic_cols), len(model.weights) + 3

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(shape)
        for batch in batches:
            _accumulate_batch_stats(
                stats,
                batch,
                _LDAModel(*broadcast_model.value),
                initial_mixtures[TaskContext.get().partitionId()],
            )
        indices = np.flatnonzero(stats.any(axis=0))
        yield pa.record_batch(
            [indices, *stats.take(indices, axis=1)], ["place", *topic_cols]
        )

    schema = ", ".join(["place long", *(f"{name} double" for name in topic_cols)])
    stats_by_index = (
        sampled_docs.mapInArrow(compute_partition_stats, schema)
        .groupBy("place")
        .sum(*topic_cols)
    )
    try:
        indices, *topic_sums = stats_by_index.toArrow().columns
    finally:
        broadcast_model.destroy()
    total_stats = np.zeros(shape)
    total_stats[:, indices.to_numpy()] = [column.to_numpy() for column in topic_sums]
    return total_stats


def _accumulate_batch_stats(
    stats: np.ndarray,
    batch: pa.RecordBatch,
    model: _LDAModel,
    initial_mixture: np.ndarray,
) -> None:
    term_counts, log_theta_sums, doc_counts, nonempty_counts = _unpack_stats(stats)
    _, unique_indices, sample_counts = np.unique(
        batch["text"].to_numpy(), return_index=True, return_counts=True
    )
    doc_counts += len(batch)
    for doc_indices, terms, weights, mixtures in _infer_by_length(
        batch["terms"].take(unique_indices), model, initial_mixture
    ):
        log_theta = _digamma(mixtures) - _digamma(mixtures.sum(axis=0))
        topic_weights = np.exp(log_theta)
        by_topic = zip(model.affinities, topic_weights, strict=True)
        normaliser = sum(
            affinities.take(terms) * topic_weight
            for affinities, topic_weight in by_topic
        )
        scaled_weights = weights * sample_counts[doc_indices] / (normaliser + 1e-100)
        for topic_term_counts, topic_weight in zip(
            term_counts, topic_weights, strict=True
        ):
            topic_term_counts += np.bincount(
                terms.ravel(),
                (scaled_weights * topic_weight).ravel(),
                len(topic_term_counts),
            )
        log_theta_sums += (log_theta * sample_counts[doc_indices]).sum(axis=1)
        nonempty_counts += sample_counts[doc_indices].sum()


def _infer_by_length(
    docs: pa.Array, model: _LDAModel, initial_mixture: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket documents by length and yield each bucket's indices, terms, weights and mixtures.

    Each matrix has one column per document. Shorter documents are padded with zero weights, and
    documents whose weights are all zero are skipped.
    """
    offsets = docs.offsets.to_numpy()
    values = docs.values.to_numpy()
    lengths = np.diff(offsets)
    buckets = (2 * np.log2(lengths)).astype(int)
    for bucket in np.unique(buckets):
        doc_indices = np.flatnonzero(buckets == bucket)
        positions = np.arange(lengths[doc_indices].max())[:, None]
        terms = model.places[
            values[offsets[doc_indices] + positions % lengths[doc_indices]]
        ]
        weights = model.weights[terms] * (positions < lengths[doc_indices])
        nonempty_indices = np.flatnonzero(weights.any(axis=0))
        terms = terms.take(nonempty_indices, axis=1)
        weights = weights.take(nonempty_indices, axis=1)
        yield doc_indices[nonempty_indices], terms, weights, _infer_mixtures(
            terms, weights, model, initial_mixture
        )


def _infer_mixtures(
    terms: np.ndarray,
    weights: np.ndarray,
    model: _LDAModel,
    initial_mixture: np.ndarray,
) -> np.ndarray:
    """Iterate each document's topic mixture to convergence, rechunking unconverged documents."""
    max_length, num_docs = terms.shape
    mixtures = np.repeat(initial_mixture[:, None], num_docs, axis=1)
    is_pending = np.ones(num_docs, bool)
    while len(pending_indices := np.flatnonzero(is_pending)):
        chunk_size = _TERMS_PER_STEP // max_length + 1
        for doc_indices in np.split(
            pending_indices, range(chunk_size, len(pending_indices), chunk_size)
        ):
            affinities = model.affinities.take(terms.take(doc_indices, axis=1), axis=1)
            chunk_weights = weights.take(doc_indices, axis=1)
            current = mixtures.take(doc_indices, axis=1)
            is_active = np.ones(len(doc_indices), bool)
            chunk_mixtures = current.copy()
            while 3 * np.count_nonzero(is_active) > 2 * len(doc_indices):
                # Skip normalising the topic weights, because the common divisor cancels out.
                topic_weights = _exp_digamma(current)
                scaled_weights = chunk_weights / (
                    np.einsum("kwt,kt->wt", affinities, topic_weights) + 1e-100
                )
                updated = topic_weights * np.einsum(
                    "kwt,wt->kt", affinities, scaled_weights
                )
                updated += model.prior[:, None]
                np.copyto(chunk_mixtures, updated, where=is_active)
                is_active &= np.abs(updated - current).sum(axis=0) > _TOLERANCE * len(
                    initial_mixture
                )
                current = updated
            mixtures[:, doc_indices], is_pending[doc_indices] = (
                chunk_mixtures,
                is_active,
            )
    return mixtures


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Update the prior with one Newton step, given the documents' mean log topic proportions."""
    gradient = mean_log_theta - _digamma(prior) + _digamma(prior.sum())
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def _sample_initial_values(sc: SparkContext, seed: int, size: int) -> np.ndarray:
    """Sample gamma-distributed values near 1, using Spark ML's RNG so that seeds are compatible."""
    jvm = sc._jvm
    seed_ints = sc._gateway.new_array(jvm.int, 2)
    seed_ints[0], seed_ints[1] = np.array([seed], ">i8").view(">i4").tolist()
    rng = jvm.org.apache.commons.math3.random.MersenneTwister(seed_ints)
    distributions = jvm.breeze.stats.distributions
    gamma_dist = distributions.Gamma(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    samples = gamma_dist.samplesVector(size, jvm.scala.reflect.ClassTag.Double())
    buffer = jvm.java.nio.ByteBuffer.allocate(8 * size)
    buffer.asDoubleBuffer().put(samples.data())
    return np.frombuffer(buffer.array(), ">f8").astype(float)


def _exp_dirichlet_expectation(concentration: np.ndarray) -> np.ndarray:
    """Return exp(E[log X]) for the Dirichlet distribution parameterised by each column."""
    return np.asfortranarray(
        np.exp(_digamma(concentration) - _digamma(concentration.sum(axis=0)))
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma using six recurrence steps, combined in pairs, and the asymptotic series."""
    pair_product, inverse = x * (x + 5), 1 / (x + 6)
    recurrence_sum = (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    series = _evaluate_polynomial(
        (0, -1 / 12, 1 / 120, -1 / 252, 1 / 240, -1 / 132), inverse**2
    )
    return np.log(x + 6) - inverse / 2 + series - recurrence_sum


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to nine digits as exp(digamma(x + 1)) * exp(-1 / x)."""
    result = _evaluate_polynomial(_exp_digamma_coefficients(), 1 / (x + 1.5))
    result += x
    result *= np.exp(-1 / x)
    return result


@cache
def _exp_digamma_coefficients() -> np.ndarray:
    """Fit a polynomial in 1 / (x + 1.5) to the nearly constant exp(digamma(x + 1)) - x."""

    def residual(inverse: np.ndarray) -> np.ndarray:
        x = 1 / inverse - 1.5
        return np.exp(_digamma(x + 1)) - x

    return (
        Chebyshev.interpolate(residual, 8, [0, 1 / 1.5]).convert(kind=Polynomial).coef
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    inverse = 1 / (x + 12)
    series = _evaluate_polynomial(
        (1, 1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66), inverse**2
    )
    return (
        sum((x + step) ** -2 for step in range(12)) + inverse * series + inverse**2 / 2
    )


def _evaluate_polynomial(coefficients: Sequence[float], x: np.ndarray) -> np.ndarray:
    """Evaluate by Horner's rule without temporary arrays. The constant coefficient comes first."""
    result = x * coefficients[-1]
    for coefficient in coefficients[-2:0:-1]:
        result += coefficient
        result *= x
    result += coefficients[0]
    return result
