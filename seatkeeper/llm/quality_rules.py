"""Filter out documents that are too short, too repetitive, or outliers within their source.

Each text is represented as a feature vector of transformed statistics. A robust mean and covariance
are fitted per language and source, and outliers are rejected by Mahalanobis distance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.llm.columns import row_struct
from seatkeeper.llm.robust_distance import RobustDistance, chi_square_quantile
from seatkeeper.llm.text_statistics import compute_text_counts, text_ratios

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fraction of a normal distribution beyond the outlier threshold. Real texts have heavier tails.
FALSE_POSITIVE_RATE = 1e-6

# Minimum standard deviation of each feature's square root, used when the fitted one is near zero.
# Without it, one symbol or duplicate line would give an infinite distance in a group where most
# texts have none. In such a group, a text is rejected at about 20% digits or 45% duplicate lines.
# Repeated words have their own base rule.
MIN_FEATURE_SCALES = {
    "chars_per_word": 0.02,
    "symbols_per_word": 0.05,
    "stops_per_word": 0.02,
    "capital_share": 0.008,
    "digit_share": 0.07,
    "dup_line_share": 0.105,
    "repeat_share": 0.2,
}

# Short texts vary more than the fitted inliers, and their capitals correlate less strongly with
# sentence punctuation. To compensate, each fitted variance is inflated by this fraction.
RIDGE = 1.0


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts), or
    if more than half its words are in repeated trigrams. All other texts are kept unless they are
    outliers. A source too small for its own estimate falls back to its language, and a small
    language falls back to the corpus. Null languages and sources are treated as ordinary groups.
    """
    evaluated = _apply_quality_rules(
        docs, F.col("doc_id"), group_cols, false_positive_rate
    )
    return evaluated.withColumnRenamed("row", "doc_id")


def drop_low_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = GROUP_COLUMNS,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    return (
        _apply_quality_rules(docs, row_struct(), group_cols, false_positive_rate)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame,
    passthrough_col: Column,
    group_cols: Sequence[str],
    false_positive_rate: float,
) -> DataFrame:
    group_path = F.array(*(F.col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    counts = session.checkpoint(
        compute_text_counts(
            docs, F.struct(passthrough_col.alias("row"), group_path.alias("path"))
        )
    )

    ratios = text_ratios()
    feature_vector = F.array(
        *(F.sqrt(ratios[name]) / scale for name, scale in MIN_FEATURE_SCALES.items())
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    features = counts.select("carried.*", *counts.columns[1:]).withColumns(
        {
            "point": feature_vector,
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
        }
    )
    passes_base_rules = ~F.col("base_failed")
    outlier_threshold = chi_square_quantile(
        1 - false_positive_rate, len(MIN_FEATURE_SCALES)
    )
    return (
        RobustDistance(len(MIN_FEATURE_SCALES), ridge=RIDGE)
        .measure(features, fitted=passes_base_rules)
        .withColumn("distance", F.sqrt("squared_distance"))
        .withColumn(
            "kept", passes_base_rules & (F.col("squared_distance") <= outlier_threshold)
        )
        .drop("path", "point", "squared_distance")
    )
