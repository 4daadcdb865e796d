"""Last activity and inactivity gaps per user."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper.functions.identity import is_human_user
from seatkeeper.functions.times import (
    DAY,
    MICROSECOND,
    elapsed,
    format_iso_date,
    period_index,
)
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.logs import get_service_calls
from seatkeeper.settings import Service

BACKTEST_THRESHOLDS = (7, 14, 30, 45, 60, 90)


def inactive_users(
    logs: DataFrame, service: Service, threshold_date: date
) -> DataFrame:
    """Return users whose last call of any kind was before ``threshold_date``, longest idle first.

    Scans the full log, because the result depends on old entries. Principals are returned as
    logged, and users who never made a call are not included.
    """
    last_day = F.col("last_day")
    return (
        get_service_calls(logs, service)
        .filter(is_human_user(F.col("principal_email"), service))
        .groupBy(F.col("principal_email").alias("user_email"))
        .agg(F.to_date(F.max("log_time")).alias("last_day"))
        .filter(last_day.isNull() | (last_day < threshold_date))
        .orderBy(last_day.asc_nulls_first(), "user_email")
        .select(
            "user_email",
            format_iso_date(last_day).alias("last_activity"),
            F.lit(threshold_date).alias("threshold_date"),
        )
    )


def get_principal_calls(logs: DataFrame, service: Service) -> DataFrame:
    """Return calls that have a principal, as ``user_email``, ``last_time`` and ``last_method``."""
    return (
        get_service_calls(logs, service)
        .filter(F.col("principal_email").isNotNull())
        .select(
            F.col("principal_email").alias("user_email"),
            F.col("log_time").alias("last_time"),
            F.col("method_name").alias("last_method"),
        )
    )


def latest_calls(calls: DataFrame) -> DataFrame:
    """Return each principal's latest call. Nulls sort lowest; ties take the greatest method."""
    latest = F.max(F.struct("last_time", "last_method")).alias("latest")
    return calls.groupBy("user_email").agg(latest).select("user_email", "latest.*")


def last_activity(users: DataFrame, last_calls: DataFrame, today: date) -> DataFrame:
    """Add the date, method and age of each user's latest call, matching ``user_email`` exactly."""
    return lookup_join(users, last_calls, ["user_email"]).select(
        *users.columns,
        format_iso_date(F.col("last_time")).alias("last_activity"),
        "last_method",
        F.datediff(F.lit(today), F.to_date("last_time")).alias("days_since_activity"),
    )


def compute_batch_totals(queries: DataFrame, batch_id: str) -> DataFrame:
    """Deduplicate one batch of queries and aggregate them into per-user totals."""
    latest = F.max(F.struct("log_time", "method_name"))
    return (
        queries.select("insert_id", "user_email", "log_time", "method_name")
        .distinct()
        .groupBy("user_email")
        .agg(
            F.min("log_time").alias("first_query_time"),
            latest["log_time"].alias("last_query_time"),
            latest["method_name"].alias("last_method"),
            F.count("*").alias("query_count"),
            F.create_map(F.lit(batch_id), F.count("*")).alias("batch_counts"),
        )
    )


def combine_query_totals(totals: DataFrame) -> DataFrame:
    """Merge totals into one row per user, regardless of input order.

    A repeated batch is counted once, using its highest count.
    """
    first_query_time = F.min("first_query_time").alias("first_query_time")
    latest = F.max(F.struct("last_query_time", "last_method")).alias("latest")
    batch_counts = F.map_from_entries(F.collect_list(F.struct("batch", "queries")))
    return (
        totals.select("*", F.explode("batch_counts").alias("batch", "queries"))
        .groupBy("user_email", "batch")
        .agg(first_query_time, latest, F.max("queries").alias("queries"))
        .groupBy("user_email")
        .agg(
            first_query_time,
            F.max("latest").alias("latest"),
            F.sum("queries").alias("query_count"),
            batch_counts.alias("batch_counts"),
        )
        .select(
            "user_email", "first_query_time", "latest.*", "query_count", "batch_counts"
        )
    )


def to_zero_length_spans(queries: DataFrame) -> DataFrame:
    """Convert each query to a span whose ``first_time`` and ``last_time`` are equal."""
    log_time = F.col("log_time")
    return queries.select(
        "user_email", log_time.alias("first_time"), log_time.alias("last_time")
    )


def condense_spans(spans: DataFrame, period: timedelta, as_of: datetime) -> DataFrame:
    """Merge each user's spans within each calendar period.

    This preserves every gap longer than ``period`` and bounds the rows per user by the number of
    periods. Timestamps after ``as_of`` are not merged, as a later cutoff may fall between them.
    """
    last_time = F.col("last_time")
    return (
        spans.groupBy(
            "user_email",
            period_index(last_time, period),
            F.when(last_time > as_of, last_time),
        )
        .agg(
            F.min("first_time").alias("first_time"), F.max(last_time).alias("last_time")
        )
        .select("user_email", "first_time", "last_time")
    )


def find_inactivity_gaps(
    spans: DataFrame, threshold: timedelta, as_of: datetime
) -> DataFrame:
    """Return the gap after each condensed span, flagged ``is_long`` if it exceeds the threshold.

    ``return_time`` is null for a gap that is still open at ``as_of``.
    """
    next_span_start = F.lead("first_time").over(
        Window.partitionBy("user_email").orderBy("last_time")
    )
    return (
        spans.filter(F.col("last_time") <= as_of)
        .select(
            "user_email",
            F.col("last_time").alias("last_query_time"),
            (F.col("last_time") + threshold).alias("due_time"),
            next_span_start.alias("return_time"),
        )
        .withColumn(
            "is_long", F.coalesce("return_time", F.lit(as_of)) > F.col("due_time")
        )
    )


def find_users_to_reevaluate(
    spans: DataFrame, threshold: timedelta, previous_as_of: datetime, as_of: datetime
) -> DataFrame:
    """Return users whose gap may have crossed the threshold or ended since ``previous_as_of``."""
    last_time = F.col("last_time")
    crosses_threshold = (last_time >= previous_as_of - threshold) & (
        last_time < as_of - threshold
    )
    is_new_activity = (last_time > previous_as_of) & (last_time <= as_of)
    return spans.filter(crosses_threshold | is_new_activity).select("user_email")


def backtest_thresholds(
    queries: DataFrame, as_of: datetime, thresholds: Sequence[int] = BACKTEST_THRESHOLDS
) -> DataFrame:
    """Count the gaps each threshold (in days) would have flagged, and how many later ended."""
    min_threshold = min(thresholds) * DAY
    spans = condense_spans(to_zero_length_spans(queries), min_threshold, as_of)
    gap_start = F.col("last_query_time")
    gap_end = F.coalesce("return_time", F.lit(as_of))
    threshold_days = F.explode(F.lit(sorted(set(thresholds)))).alias("threshold_days")
    gap_stats = (
        find_inactivity_gaps(spans, min_threshold, as_of)
        .filter("is_long")
        .select("*", threshold_days)
        .filter(
            elapsed(gap_start + MICROSECOND, gap_end, DAY) >= F.col("threshold_days")
        )
        .groupBy("threshold_days")
        .agg(
            F.count("*").alias("pauses_caught"),
            F.count_distinct("user_email").alias("users_caught"),
            F.count("return_time").alias("pauses_returned"),
            F.sum(elapsed(gap_start, gap_end, DAY) - F.col("threshold_days")).alias(
                "seat_days_saved"
            ),
        )
    )
    all_thresholds = queries.sparkSession.range(1).select(threshold_days)
    return all_thresholds.join(gap_stats, "threshold_days", "left").fillna(0)
