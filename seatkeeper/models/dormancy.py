"""Predict the risk that an active user goes dormant for a full inactivity threshold (the horizon).

Training shifts the cutoff back by one horizon: features come from data available at that point,
and labels mark users who then stayed inactive until the cutoff. No post-cutoff data leaks in.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper.functions.times import DAY, elapsed

# Minimum history required: one horizon for the labels and two for the features.
MIN_HISTORY_HORIZONS = 3

# Lookback windows for active-day counts, used in addition to the last two horizons.
_RECENT_WINDOW_DAYS = (7, 21)
_FEATURE_COUNT = 8


def build_daily_history(queries: DataFrame, cutoff: datetime) -> DataFrame:
    """Count queries per user and ``age`` (whole days before the cutoff, negative after it)."""
    age = elapsed(F.col("log_time"), F.lit(cutoff), DAY).cast("int").alias("age")
    return queries.groupBy("user_email", age).agg(
        F.count_distinct("insert_id").alias("queries")
    )


def build_examples(history: DataFrame, horizon: int) -> DataFrame:
    """Build features and labels for users active in the ``horizon`` days before age 0."""
    age = F.col("age")

    def count_active_days(start: int, stop: int) -> Column:
        return F.count_if(age.between(start, stop - 1))

    idle_days = F.min(F.when(age >= 0, age))
    active_days = count_active_days(0, horizon)
    query_count = F.sum(F.when(age.between(0, horizon - 1), F.col("queries")))
    prior_active_days = count_active_days(horizon, 2 * horizon)
    # Expected active days missed during the current idle period, at the user's usual activity rate.
    missed_days = F.try_divide(
        idle_days * (active_days + prior_active_days), 2 * horizon - idle_days
    )
    count_features = [
        idle_days,
        missed_days,
        active_days,
        prior_active_days,
        query_count,
    ]
    count_features += [
        count_active_days(0, lookback) for lookback in _RECENT_WINDOW_DAYS
    ]
    return (
        history.filter(age.between(-horizon, 2 * horizon - 1))
        .groupBy("user_email")
        .agg(
            idle_days.alias("idle_days"),
            (F.min(age) >= 0).alias("went_dormant"),
            F.array(idle_days / horizon, *map(F.log1p, count_features)).alias(
                "features"
            ),
        )
        .filter(F.col("idle_days") < horizon)
    )


def train(history: DataFrame, horizon: int) -> LogisticRegressionModel:
    """Fit the model on the history up to the cutoff."""
    shifted_history = history.filter(F.col("age") >= 0).withColumn(
        "age", F.col("age") - horizon
    )
    labeled_examples = build_examples(shifted_history, horizon).select(
        "went_dormant", "features"
    )
    # Add one all-zero example per class so that fitting works with empty or single-class data.
    dummy_examples = history.sparkSession.range(0, 2, 1, 1).select(
        F.col("id") == 1, F.array_repeat(F.lit(0.0), _FEATURE_COUNT)
    )
    training_data = labeled_examples.union(dummy_examples).select(
        F.col("went_dormant").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    return LogisticRegression(regParam=0.001, maxIter=30).fit(training_data)


def score(
    model: LogisticRegressionModel, history: DataFrame, horizon: int
) -> DataFrame:
    """Return the predicted ``risk`` and actual outcome for each user active at the cutoff."""
    examples = build_examples(history, horizon).withColumn(
        "features", array_to_vector("features")
    )
    # Round for reproducibility: the last digits depend on task completion order.
    risk = F.round(vector_to_array("probability")[1], 6).alias("risk")
    return model.transform(examples).select(
        "user_email", "idle_days", "went_dormant", risk
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics, including AUC for the risk and an idle-days baseline."""
    # Both scores have bounded cardinality, so each histogram fits in a single window partition.
    histogram = (
        predictions.unpivot("went_dormant", ["risk", "idle_days"], "score", "value")
        .groupBy("score", "value")
        .agg(F.count("*").alias("users"), F.count_if("went_dormant").alias("dormant"))
    )
    negatives = F.col("users") - F.col("dormant")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("score").orderBy("value"))
        - negatives / 2
    )

    def sum_for_score(column: Column, score_name: str = "risk") -> Column:
        return F.sum(F.when(F.col("score") == score_name, column))

    num_users = sum_for_score(F.col("users"))
    num_dormant = sum_for_score(F.col("dormant"))
    num_pairs = num_dormant.cast("double") * (num_users - num_dormant)
    return histogram.withColumn("wins", F.col("dormant") * negatives_below).agg(
        F.zeroifnull(num_users).alias("users"),
        (num_dormant / num_users).alias("dormant_share"),
        (sum_for_score(F.col("value") * F.col("users")) / num_users).alias("mean_risk"),
        F.try_divide(sum_for_score(F.col("wins")), num_pairs).alias("risk_auc"),
        F.try_divide(sum_for_score(F.col("wins"), "idle_days"), num_pairs).alias(
            "idle_days_auc"
        ),
    )
