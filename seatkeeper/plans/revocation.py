"""Queries that find and revoke dormant seats and analyse past revocations."""

from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatkeeper.jobs.daily import run_governance, run_daily
from seatkeeper.jobs.licenses import (
    apply_updates,
    get_license_records,
    refresh_snapshot,
)
from seatkeeper.jobs.push import push_revocations
from seatkeeper.jobs.revocation import (
    read_licenses_before_run,
    execute_orders,
    restore_seats,
    get_revoked_seats,
    run_cycle,
)
from seatkeeper.operators import (
    identities,
    revocation,
    safeguards,
    seat_usage,
    trail,
    updates,
)
from seatkeeper.operators.licenses import (
    SEAT_KEY,
    STATE,
    with_configured_order,
    license_status,
    get_roster,
    source_errors,
    with_status,
)
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings
from seatkeeper.sources import schemas

# Licence updates in the sample data continue for two weeks after the next listing.
AFTER_UPDATES = Settings(as_of=DEFAULTS.as_of + timedelta(days=16))

CHOSEN_SUBSCRIPTIONS = Settings(
    subscriptions=tuple(
        f"projects/{project}/locations/global/userStores/staff"
        for project in ("labs", "bought-in", "hq-main", "archive", "field-crew")
    )
)


def daily_governance_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revoke dormant seats, export the audit, and return the union of outcomes and audit rows."""
    run = Run(spark, data_dir, settings)
    outcomes = run_daily(run).revocations.outcomes.select(
        F.lit("revocation").alias("section"), "user_email", "parent_resource", "outcome"
    )
    audit_report = run.outputs.reports.read([run.settings.as_of]).select(
        F.lit("audit").alias("section"), *schemas.REPORT_COLUMNS
    )
    return outcomes.unionByName(audit_report, allowMissingColumns=True)


def revocation_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revoke seats that exceed the inactivity threshold and return each candidate's outcome."""
    outcomes = run_cycle(Run(spark, data_dir, settings)).outcomes
    return outcomes.select(*SEAT_KEY, "last_activity", "outcome", "error_text")


def revocation_cycle_dry_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log and return the revocation cycle's simulated outcomes without modifying licences."""
    outcomes = run_cycle(Run(spark, data_dir, replace(settings, dry_run=True))).outcomes
    return outcomes.select(*SEAT_KEY, "outcome", "revoked", "message", "severity")


def revoke_licenses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Execute administrators' revocation orders and return one result per requested user."""
    return execute_orders(Run(spark, data_dir, settings)).outcomes.select(
        "request_id",
        "user_email",
        "dry_run",
        "parent_resource",
        "revoked",
        "message",
        "error_text",
        "severity",
    )


def licenses_after_revocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the revocation cycle and return the resulting licence snapshot."""
    return run_cycle(Run(spark, data_dir, settings)).licenses


def revocation_trail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run and retry the cycle, then return the audit trail with each attempt logged once."""
    run = Run(spark, data_dir, settings)
    run_cycle(run)
    run_cycle(run)
    return run.outputs.attempts.read(schemas.TRAIL_ATTEMPTS)


def revocation_run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the revocation cycle, then run it and return the audit trail summaries."""
    run = Run(spark, data_dir, settings)
    dry_run_settings = replace(
        settings,
        dry_run=True,
        run_id=settings.run_id and f"dry-{settings.run_id}",
        output_dir=run.outputs.root.path,
    )
    run_cycle(Run(spark, data_dir, dry_run_settings))
    run_cycle(run)
    return run.outputs.summaries.read(schemas.TRAIL_SUMMARIES)


def push_revocations_to_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Send the cycle's revocations to the subscription stores and return the response per seat."""
    return push_revocations(Run(spark, data_dir, settings))


def license_store_run(
    spark: SparkSession, data_dir: str, settings: Settings = AFTER_UPDATES
) -> DataFrame:
    """Refresh the snapshot, apply updates and run the revocation cycle on the same store.

    Returns each licence record with its outcome, roster membership and holder status.
    """
    run = Run(spark, data_dir, settings)
    join_keys = list(SEAT_KEY)
    run.tables.check(
        "user_licenses", "license_pages", "license_updates", "subscriptions"
    )
    refresh_snapshot(run)
    apply_updates(run)
    cycle = run_cycle(run)
    updated_licenses = with_configured_order(cycle.licenses, run.subscriptions())
    roster = get_roster(cycle.licenses).select(
        "parent_resource",
        F.lower("user_email").alias("user_email"),
        F.lit(True).alias("on_roster"),
    )
    records = updates.get_live_records(read_licenses_before_run(run, cycle.run_id))
    statuses = with_status(records.select("user_email").distinct(), updated_licenses)
    license_cols = (STATE, "last_login_time", "last_update_id")
    return (
        records.join(cycle.outcomes.select(*join_keys, "outcome"), join_keys, "left")
        .join(roster, join_keys, "left")
        .join(
            statuses.select("user_email", F.col("state").alias("holder_state")),
            "user_email",
        )
        .select(*join_keys, *license_cols, "outcome", "on_roster", "holder_state")
        .fillna({"on_roster": False})
    )


def multi_subscription_run(
    spark: SparkSession, data_dir: str, settings: Settings = CHOSEN_SUBSCRIPTIONS
) -> DataFrame:
    """Run orders, the revocation cycle, status lookups and the audit for the given subscriptions.

    Returns the combined results along with each subscription's listing status.
    """
    run = Run(spark, data_dir, settings)
    orders, daily = run_governance(run)
    requests = run.requests("status").select("request_id", "user_email")
    statuses = license_status(requests, daily.revocations.licenses, run.subscriptions())
    exploded = F.posexplode(F.lit([*settings.subscriptions])).alias(
        "source_order", "parent_resource"
    )
    errors = source_errors(run.subscriptions()).drop("parent_resource")
    sources = spark.range(1).select(exploded).join(errors, "source_order", "left")
    source_status = F.when(F.col("error_text").isNull(), "ok").otherwise("failed")
    sections = {
        "order": (orders.outcomes, F.col("message")),
        "cycle": (daily.revocations.outcomes, F.col("outcome")),
        "status": (statuses, F.col("state")),
        "audit": (
            run.outputs.reports.read([run.settings.as_of]),
            F.col("license_type"),
        ),
        "source": (
            sources.withColumnRenamed("list_error", "error_text"),
            source_status,
        ),
    }
    dfs = (
        df.withColumns({"section": F.lit(name), "detail": detail})
        for name, (df, detail) in sections.items()
    )
    columns = (
        "section",
        "request_id",
        "user_email",
        "parent_resource",
        "detail",
        "error_text",
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs).select(
        *columns
    )


def restore_revoked_seats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the cycle, apply updates, roll back the cycle twice and return each record's outcome."""
    run = Run(spark, data_dir, settings)
    join_keys = list(SEAT_KEY)
    run_id = run_cycle(run).run_id
    apply_updates(run)
    restore_seats(run, run_id)
    counts = (
        restore_seats(run, run_id)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("trail_records"))
    )
    outcome = F.when(F.col("trail_records").isNull(), "superseded").otherwise(
        "restored"
    )
    revoked = (
        get_revoked_seats(run, run_id)
        .join(counts, join_keys, "left")
        .withColumn("outcome", outcome)
    )
    license_cols = (STATE, "license_config", "create_time", "last_login_time")
    return (
        get_license_records(run)
        .join(revoked, join_keys, "full")
        .select(*join_keys, "outcome", *license_cols, "trail_records")
        .fillna({"outcome": "untouched", "trail_records": 0})
    )


def dormant_seats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return assigned user licences whose last login is missing or older than the threshold."""
    run = Run(spark, data_dir, settings)
    return revocation.get_dormant_rows(run.licenses(), run.service, settings.cutoff)


def recheck_dormant_seats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recheck revocation candidates against the next listing and return a decision for each."""
    run = Run(spark, data_dir, settings)
    candidates = revocation.find_candidates(
        run.licenses(), run.service, settings.cutoff
    )
    return revocation.recheck_against_listing(
        candidates, run.tables["license_pages"], settings.cutoff
    )


def revocation_objections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each revocation candidate with any objection raised by the safeguard checks."""
    run = Run(spark, data_dir, settings)
    licenses = run.licenses()
    service = run.service
    cutoff = settings.cutoff
    protected_seats = identities.alias_protected_seats(
        licenses, run.tables["log_entries"], service, cutoff, settings.as_of
    )
    return safeguards.check_revocation_safeguards(
        licenses, run.recent_queries(), protected_seats, service, cutoff
    )


def seat_reallocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match unlicensed users to seats that the cycle would free with no safeguard objection."""
    run = Run(spark, data_dir, settings)
    licenses = run.licenses()
    candidates = revocation.find_candidates(licenses, run.service, settings.cutoff)
    objections = revocation_objections(spark, data_dir, settings).dropna(
        subset="objection"
    )
    eligible_seats = candidates.join(objections, list(SEAT_KEY), "left_anti")
    outcomes = revocation.build_cycle_outcomes(
        eligible_seats, run.subscriptions(), run.service
    )
    unlicensed_users = seat_usage.find_unlicensed_users(run.recent_queries(), licenses)
    return safeguards.plan_reallocation(outcomes, unlicensed_users)


def trail_run_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each past run's reported totals with its logged attempts."""
    return trail.reconcile_runs(Run(spark, data_dir, settings).tables["trail_entries"])


def activity_after_revocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each past revocation with the user's nearest queries before and after it."""
    run = Run(spark, data_dir, settings)
    trail_entries = run.tables["trail_entries"]
    licenses = run.licenses()
    return trail.get_activity_after_revocation(
        trail_entries, run.all_queries(), licenses, run.service, settings.threshold
    )


def stuck_revocations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return users whose revocation keeps failing, with the error and when the failures began."""
    run = Run(spark, data_dir, settings)
    return trail.stuck_revocations(
        run.tables["trail_entries"], run.licenses(), run.service
    )
