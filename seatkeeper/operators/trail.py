"""Analysis of the audit trail of past revocation runs. Redelivered records are deduplicated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.text import is_non_empty, strip
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.revocation import ATTEMPT_EVENT, SUMMARY_EVENT
from seatkeeper.operators.seat_usage import with_seat_count
from seatkeeper.operators.timeline import with_adjacent_queries
from seatkeeper.settings import Service


def reconcile_runs(trail: DataFrame) -> DataFrame:
    """Reconcile the totals in each run's latest summary with the attempts that the run logged."""
    is_attempt = F.col("event") == ATTEMPT_EVENT
    is_summary = F.col("event") == SUMMARY_EVENT
    reported_totals = F.struct("log_time", "insert_id", "total_revoked", "total_failed")
    records = trail.filter(is_attempt | is_summary).select(
        "insert_id",
        "run_id",
        "event",
        (is_attempt & F.col("revoked")).alias("revoked"),
        (is_attempt & _is_failed()).alias("failed"),
        F.when(is_summary, reported_totals).alias("claims"),
    )
    totals_match = (F.col("claimed_revoked") == F.col("counted_revoked")) & (
        F.col("claimed_failed") == F.col("counted_failed")
    )
    verdict = F.when(F.col("summaries") == 0, "no_summary").when(totals_match, "match")
    return (
        records.distinct()
        .groupBy("run_id")
        .agg(
            F.count_if(is_attempt).alias("attempts"),
            F.count_if("revoked").alias("counted_revoked"),
            F.count_if("failed").alias("counted_failed"),
            F.count_if(is_summary).alias("summaries"),
            F.max("claims").total_revoked.alias("claimed_revoked"),
            F.max("claims").total_failed.alias("claimed_failed"),
        )
        .withColumn("verdict", verdict.otherwise("mismatch"))
    )


def get_activity_after_revocation(
    trail: DataFrame,
    queries: DataFrame,
    licenses: DataFrame,
    service: Service,
    threshold: timedelta,
) -> DataFrame:
    """Return each revocation with the user's prior activity, next query and current seat status."""
    revocations = (
        _get_user_attempts(trail)
        .filter("revoked")
        .select(
            "insert_id",
            strip(F.lower("user_email")).alias("user_email"),
            F.col("log_time").alias("probe_time"),
        )
        .distinct()
    )
    was_active = F.col("previous_query") + threshold >= F.col("probe_time")
    revocation_activity = with_adjacent_queries(revocations, queries, ["insert_id"])
    return with_seat_count(revocation_activity, licenses, service).select(
        "insert_id",
        "user_email",
        F.col("probe_time").alias("revoked_at"),
        F.col("previous_query").alias("last_query_before"),
        F.col("next_query").alias("first_query_after"),
        was_active.eqNullSafe(True).alias("was_active"),
        (F.col("seats_held") > 0).alias("holds_seat"),
    )


def stuck_revocations(
    trail: DataFrame, licenses: DataFrame, service: Service
) -> DataFrame:
    """Return users whose latest non-dry-run attempt failed, with their current failure streak.

    The streak is every attempt after the last one that did not fail, so no sort is needed.
    """
    attempts = (
        _get_user_attempts(trail)
        .filter(~F.col("dry_run").eqNullSafe(True))
        .withColumn("user_email", F.lower("user_email"))
        .withColumn("place", F.struct("log_time", "insert_id"))
    )
    last_non_failures = (
        attempts.filter(~_is_failed())
        .groupBy("user_email")
        .agg(F.max("place").alias("break"))
    )
    failure_streaks = (
        lookup_join(attempts.filter(_is_failed()), last_non_failures, ["user_email"])
        .filter(F.col("break").isNull() | (F.col("place") > F.col("break")))
        .groupBy("user_email")
        .agg(
            F.count_distinct("insert_id").alias("failure_count"),
            F.min("log_time").alias("first_failure_time"),
            F.max("log_time").alias("last_failure_time"),
            F.max_by("error_text", "place").alias("last_error"),
        )
    )
    return with_seat_count(failure_streaks, licenses, service)


def _get_user_attempts(trail: DataFrame) -> DataFrame:
    return trail.filter(
        (F.col("event") == ATTEMPT_EVENT) & F.col("user_email").isNotNull()
    )


def _is_failed() -> Column:
    return ~F.col("revoked").eqNullSafe(True) & is_non_empty(F.col("error_text"))
