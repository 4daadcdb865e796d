"""Score document quality with a small set of interpretable rules over text statistics.

The rules are learned from a bounded sample of labelled documents and compiled into one column
expression, so scoring a corpus needs neither a Python UDF nor a shuffle.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.llm.rule_fit import Path, fit_rules
from seatkeeper.llm.text_statistics import compute_text_counts, text_ratios
from seatkeeper.operators.joins import lookup_join

# Oversample by this many standard deviations, so that the pre-filter leaves enough rows.
_MARGIN_STDDEVS = 10


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of matching rules.

    Attributes:
        intercept: Log odds when no rule matches.
        rules: Weights keyed by rule, an SQL predicate on the columns of
            ``extract_quality_features``.
    """

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        """Return an expression for the probability of good quality, from 0 to 1."""
        terms = [
            F.when(F.expr(rule), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def to_json(self) -> str:
        """Serialize the model to JSON that ``from_json`` can load."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Load a model serialized with ``to_json``."""
        return cls(**json.loads(text))


@dataclass(frozen=True)
class RuleLearner:
    """Trains a ``RuleEnsemble`` on labelled documents.

    Attributes:
        max_rows: Maximum number of training rows, sampled by a hash of the document id.
        trees: Number of boosted trees that generate candidate rules.
        depth: Maximum number of conditions per rule.
        penalty: Lasso penalty; higher values yield fewer rules.
        seed: Random seed for the training sample and each tree's row and feature subsampling.
    """

    max_rows: int = 20_000
    trees: int = 40
    depth: int = 3
    penalty: float = 0.001
    seed: int = 0

    def fit(self, features: DataFrame, labels: DataFrame) -> RuleEnsemble:
        """Train on ``extract_quality_features`` output and a table of ``doc_id`` and ``quality``.

        Only labels 0 and 1 are used, and documents with conflicting labels are excluded. With
        fewer than two classes, the model has no rules and predicts the smoothed positive rate.
        """
        consistent_labels = (
            labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .filter(F.col("label").isin(0, 1))
        )
        feature_names = features.columns[1:]
        # Each task sends its own smallest hashes, so first drop rows that cannot be in the sample.
        sample_hash = F.xxhash64("doc_id", F.lit(self.seed))
        sample_fraction = (
            self.max_rows + _MARGIN_STDDEVS * self.max_rows**0.5
        ) / max(consistent_labels.count(), 1)
        sampled_labels = consistent_labels.filter(
            sample_hash / 2.0**64 + 0.5 <= sample_fraction
        )
        sample = (
            lookup_join(features, sampled_labels, ["doc_id"], "inner")
            .distinct()
            .orderBy(sample_hash, *features.columns)
            .limit(self.max_rows)
            .select("label", *feature_names)
            .collect()
        )
        training_data = np.array(sample, float).reshape(-1, len(feature_names) + 1)
        intercept, weights = fit_rules(
            training_data[:, 1:],
            training_data[:, 0],
            self.trees,
            self.depth,
            self.penalty,
            self.seed,
        )
        return RuleEnsemble(
            intercept,
            {
                _path_to_sql_predicate(path, feature_names): w
                for path, w in weights.items()
            },
        )


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and per-row text statistics. Null text is treated as empty."""
    ratios = (ratio.alias(name) for name, ratio in text_ratios().items())
    counts = compute_text_counts(docs, F.col("doc_id"))
    return counts.select(F.col("carried").alias("doc_id"), "n_words", *ratios)


def score_quality(
    docs: DataFrame, labels: DataFrame, learner: RuleLearner | None = None
) -> DataFrame:
    """Train on the labelled documents and return ``doc_id`` and ``score`` for every row."""
    features = session.checkpoint(extract_quality_features(docs))
    model = (learner or RuleLearner()).fit(features, labels)
    return features.select("doc_id", model.score().alias("score"))


def _path_to_sql_predicate(path: Path, feature_names: list[str]) -> str:
    return " AND ".join(
        f"{feature_names[feature]} {'>' if above else '<='} {threshold!r}D"
        for feature, above, threshold in path
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow, even with many terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
