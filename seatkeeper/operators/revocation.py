"""Decide which licences to revoke and build the audit trail records. Performs no writes.

Both revocation paths, the dormancy cycle and administrator orders, produce an *outcome table* with
``parent_resource``, ``user_email``, ``last_activity``, ``dry_run``, ``outcome``, ``error_text``,
``revoked``, ``message`` and ``severity``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.text import is_non_empty, null_if_empty
from seatkeeper.functions.times import iso_instant
from seatkeeper.operators import listings
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.licenses import (
    SEAT_KEY,
    is_assigned,
    get_seat_rows,
    with_holder,
    with_status,
)
from seatkeeper.settings import Service

# Outcomes. A seat is skipped if still in use; an order is refused if there is no licence to revoke.
REVOKED = "revoked"
FAILED = "failed"
DRY_RUN = "dry_run"
SKIPPED = "skipped"
REFUSED = "refused"

# Audit trail event types, and the agent name attached to each record.
ATTEMPT_EVENT = "license_revocation"
SUMMARY_EVENT = "run_summary"
RESTORATION_EVENT = "license_restoration"
AGENT = "seatkeeper"

# Outcome messages.
_REVOKED_MESSAGE = "Successfully revoked %s license from %s."
_FAILED_MESSAGE = "License revocation failed."
_DRY_RUN_MESSAGE = "[DRY RUN] Would unassign license from %s in %s."
_REFUSED_MESSAGE = "User does not have an active license (State: %s)."
_NO_PARENT_MESSAGE = "License parent resource not found."
_NO_PARENT_ERROR = "Parent resource is missing from status."
_NO_REASON_ERROR = "The store refused without giving a reason."


def is_dormant(cutoff: datetime) -> Column:
    """Return whether the last login is null or before the cutoff."""
    last_login = F.col("last_login_time")
    return last_login.isNull() | (last_login < cutoff)


def get_dormant_rows(
    licenses: DataFrame, service: Service, cutoff: datetime
) -> DataFrame:
    """Return dormant rows assigned to human users, evaluated per row and reported as listed."""
    return (
        get_seat_rows(licenses, service)
        .filter(is_dormant(cutoff))
        .select(
            "row_order",
            F.col("user_principal").alias("user_email"),
            "parent_resource",
            iso_instant(F.col("last_login_time")).alias("last_activity"),
            F.lit(cutoff).alias("threshold_time"),
        )
    )


def find_candidates(
    licenses: DataFrame, service: Service, cutoff: datetime
) -> DataFrame:
    """Find seats with a dormant row. ``in_use`` flags those that also have a non-dormant row."""
    dormant = is_dormant(cutoff)
    return (
        get_seat_rows(licenses, service)
        .groupBy(*SEAT_KEY)
        .agg(
            F.max(F.when(dormant, F.col("last_login_time"))).alias("last_activity"),
            F.bool_or(dormant).alias("is_candidate"),
            F.bool_or(~dormant).alias("in_use"),
        )
        .filter("is_candidate")
        .drop("is_candidate")
    )


def recheck_against_listing(
    seats: DataFrame, pages: DataFrame, cutoff: datetime
) -> DataFrame:
    """Check each candidate seat against a fresh listing to decide if it can still be revoked."""
    current_seats = (
        with_holder(listings.get_valid_records(pages))
        .groupBy(*SEAT_KEY)
        .agg(
            F.bool_or(is_assigned()).alias("assigned"),
            F.max(F.when(is_assigned(), F.col("last_login_time"))).alias("fresh_login"),
        )
    )
    verified = listings.get_fully_listed_subscriptions(pages).withColumn(
        "verified", F.lit(True)
    )
    decision = (
        F.when(F.col("verified").isNull(), "unverified")
        .when(F.col("assigned").isNull(), "gone")
        .when(~F.col("assigned"), "unassigned")
        .when(F.col("fresh_login") >= cutoff, "active_again")
        .otherwise("revoke")
    )
    return lookup_join(
        seats.join(current_seats, list(SEAT_KEY), "left"), verified, ["parent_resource"]
    ).select(*SEAT_KEY, "fresh_login", decision.alias("decision"))


def build_cycle_outcomes(
    seats: DataFrame, subscriptions: DataFrame, service: Service
) -> DataFrame:
    """Build the outcome table for candidate seats. A subscription update error fails the revocation."""
    outcome = (
        F.when(F.col("in_use"), SKIPPED)
        .when(is_non_empty(F.col("update_error")), FAILED)
        .otherwise(REVOKED)
    )
    outcomes = _with_update_error(seats, subscriptions).select(
        *SEAT_KEY,
        "last_activity",
        F.lit(False).alias("dry_run"),
        outcome.alias("outcome"),
        F.when(outcome == FAILED, F.col("update_error")).alias("error_text"),
    )
    return _with_outcome_details(outcomes, service)


def build_dry_run_outcomes(seats: DataFrame, service: Service) -> DataFrame:
    """Build the dry-run outcome table for candidate seats. No store is called, so nothing fails."""
    outcomes = seats.select(
        *SEAT_KEY,
        "last_activity",
        F.lit(True).alias("dry_run"),
        F.when(F.col("in_use"), SKIPPED).otherwise(DRY_RUN).alias("outcome"),
        F.lit(None).cast("string").alias("error_text"),
    )
    return _with_outcome_details(outcomes, service)


def build_order_outcomes(
    orders: DataFrame, licenses: DataFrame, subscriptions: DataFrame, service: Service
) -> DataFrame:
    """Build the outcome table for revocation orders, including their ``request_id``.

    Orders are deduplicated to the first per user, so a repeated request does not revoke a second
    licence. The licence revoked is the one that determines the user's status.
    """
    first_order = F.min_by(
        F.struct("request_id", "user_email", "dry_run"), "request_id"
    )
    deduplicated_orders = (
        orders.filter(F.col("user_email").isNotNull())
        .groupBy(F.lower("user_email"))
        .agg(first_order.alias("first"))
        .select("first.*")
        .fillna({"dry_run": False})
    )
    missing_parent = F.col("has_license") & F.col("parent_resource").isNull()
    outcome = (
        F.when(~F.col("has_license") | missing_parent, REFUSED)
        .when(F.col("dry_run"), DRY_RUN)
        .when(is_non_empty(F.col("update_error")), FAILED)
        .otherwise(REVOKED)
    )
    error = (
        F.when(missing_parent, _NO_PARENT_ERROR)
        .when(outcome == FAILED, F.col("update_error"))
        .otherwise(F.col("error_text"))
    )
    orders_with_status = with_status(deduplicated_orders, licenses, subscriptions)
    outcomes = _with_update_error(orders_with_status, subscriptions).select(
        "request_id",
        *SEAT_KEY,
        "has_license",
        "state",
        F.col("last_login_time").alias("last_activity"),
        "dry_run",
        outcome.alias("outcome"),
        error.alias("error_text"),
    )
    refusal_messages = F.when(missing_parent, _NO_PARENT_MESSAGE), F.format_string(
        _REFUSED_MESSAGE, "state"
    )
    return _with_outcome_details(outcomes, service).withColumn(
        "message", F.coalesce("message", *refusal_messages)
    )


def revoked_keys(outcomes: DataFrame) -> DataFrame:
    """Return the subscription and lowercased holder email of each revoked seat."""
    holder = F.lower("user_email").alias("user_email")
    return outcomes.filter("revoked").select("parent_resource", holder)


def build_response_outcomes(responses: DataFrame, service: Service) -> DataFrame:
    """Build the outcome table from the ``revoked`` flag in the store's per-seat responses."""
    reason = F.coalesce(null_if_empty(F.col("error_text")), F.lit(_NO_REASON_ERROR))
    outcomes = responses.select(
        *SEAT_KEY,
        "last_activity",
        F.lit(False).alias("dry_run"),
        F.when(F.col("revoked"), REVOKED).otherwise(FAILED).alias("outcome"),
        F.when(~F.col("revoked"), reason).alias("error_text"),
    )
    return _with_outcome_details(outcomes, service)


def build_restoration_records(
    restored_rows: DataFrame, reverted_run: str, logged_at: datetime
) -> DataFrame:
    """Build one audit trail record per distinct restored seat."""
    seats = restored_rows.select(*SEAT_KEY).distinct()
    return seats.select(
        *SEAT_KEY,
        F.lit(RESTORATION_EVENT).alias("event"),
        F.lit(f"Restored the license that {reverted_run} revoked.").alias("message"),
        F.lit("NOTICE").alias("severity"),
        *_trail_metadata_columns(logged_at),
    )


def build_attempt_records(outcomes: DataFrame, logged_at: datetime) -> DataFrame:
    """Build one audit trail record per revocation attempt. Skipped seats are not attempts."""
    return outcomes.filter(F.col("outcome") != SKIPPED).select(
        *SEAT_KEY,
        F.lit(ATTEMPT_EVENT).alias("event"),
        iso_instant(F.col("last_activity")).alias("last_activity"),
        "revoked",
        "dry_run",
        "message",
        "error_text",
        "severity",
        *_trail_metadata_columns(logged_at),
    )


def build_summary_record(
    outcomes: DataFrame, inactivity_days: int, dry_run: bool, logged_at: datetime
) -> DataFrame:
    """Build a single audit trail record summarising a cycle, even if it found no candidates."""
    return outcomes.agg(
        F.lit(SUMMARY_EVENT).alias("event"),
        F.lit(inactivity_days).alias("inactivity_threshold_days"),
        F.count("*").alias("total_inactive_users"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"total_{outcome}")
            for outcome in (REVOKED, SKIPPED, FAILED)
        ),
        F.lit(dry_run).alias("dry_run"),
        F.lit("INFO").alias("severity"),
    ).select("*", *_trail_metadata_columns(logged_at))


def _with_update_error(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    errors = subscriptions.select("parent_resource", "update_error")
    return df.join(errors, "parent_resource", "left")


def _with_outcome_details(outcomes: DataFrame, service: Service) -> DataFrame:
    outcome = F.col("outcome")
    product = F.lit(service.default_product)
    dry_run_message = F.format_string(_DRY_RUN_MESSAGE, "user_email", "parent_resource")
    message = (
        F.when(
            outcome == REVOKED, F.format_string(_REVOKED_MESSAGE, product, "user_email")
        )
        .when(outcome == FAILED, _FAILED_MESSAGE)
        .when(outcome == DRY_RUN, dry_run_message)
    )
    severity = (
        F.when(outcome == REVOKED, "INFO")
        .when(is_non_empty(F.col("error_text")), "WARNING")
        .when(outcome != SKIPPED, "NOTICE")
    )
    return outcomes.withColumns(
        {"revoked": outcome == REVOKED, "message": message, "severity": severity}
    )


def _trail_metadata_columns(logged_at: datetime) -> list[Column]:
    return [
        F.uuid().alias("insert_id"),
        F.lit(logged_at).alias("log_time"),
        F.lit(logged_at.isoformat()).alias("logged_at"),
        F.lit(AGENT).alias("agent"),
    ]
