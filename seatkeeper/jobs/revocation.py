"""Jobs that revoke licences.

A run computes its outcomes once and persists them. The new licence snapshot, the change table and
the audit log are derived from those outcomes, in that order, so they stay consistent and the audit
log never reports a revocation that was not written. A restart skips completed steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.jobs import restarts
from seatkeeper.jobs.licenses import (
    is_deduplicated,
    build_listing_report,
    publish_licenses,
    read_previous_version,
)
from seatkeeper.operators import revocation, updates
from seatkeeper.operators.joins import replace_groups
from seatkeeper.operators.licenses import SEAT_KEY
from seatkeeper.run import Run
from seatkeeper.sources.files import write_json_once


@dataclass(frozen=True)
class RevocationResult:
    """A run's persisted outputs: outcomes, resulting licences and, for a cycle, the summary.

    ``listings`` is the ``build_listing_report`` result for a cycle's input licences.
    """

    run_id: str
    outcomes: DataFrame
    licenses: DataFrame
    summary: DataFrame | None = None
    listings: dict | None = None


def get_cycle_inputs(run: Run) -> tuple[str, ...]:
    """Return the names of a cycle's input tables. A dry run does not read subscriptions."""
    return (
        ("user_licenses",)
        if run.settings.dry_run
        else ("user_licenses", "subscriptions")
    )


def run_cycle(run: Run) -> RevocationResult:
    """Find, recheck and revoke inactive seats (or simulate it); write the audit log and summary."""
    run.tables.check(*get_cycle_inputs(run))
    run_id = restarts.begin_run(run, "revocation_cycle", run.settings.run_name)
    listings = write_json_once(
        build_listing_report(run), run.outputs.run_folder(run_id) / "listings.json"
    )
    settings = run.settings
    licenses = run.licenses()
    candidates = revocation.find_candidates(licenses, run.service, settings.cutoff)
    if settings.dry_run:
        decisions = revocation.build_dry_run_outcomes(candidates, run.service)
    else:
        decisions = revocation.build_cycle_outcomes(
            candidates, run.subscriptions(), run.service
        )
    outcomes, updated_licenses = _apply_revocations(run, run_id, licenses, decisions)
    summary = revocation.build_summary_record(
        outcomes, settings.inactivity_days, settings.dry_run, datetime.now(UTC)
    )
    stored_summary = run.outputs.summaries.record(run_id, summary)
    return RevocationResult(
        run_id, outcomes, updated_licenses, stored_summary, listings
    )


def execute_orders(run: Run, emails: Sequence[str] = ()) -> RevocationResult:
    """Revoke one licence per user in ``emails``, defaulting to the users in the pending orders.

    A run first claims all unclaimed orders, so an order never revokes a second licence even if the
    requests table changes. Runs interrupted after claiming are completed first. If no run id is
    set, one is derived from the input. A dry run simulates every order.
    """
    run.tables.check("user_licenses", "subscriptions")
    dry_run_prefix = "dry-" if run.settings.dry_run else ""
    if emails:
        emails_hash = sha256(" ".join(emails).encode()).hexdigest()[:16]
        run_id = restarts.begin_run(
            run,
            "revoke_licenses",
            f"{dry_run_prefix}orders-{run.settings.today}-{emails_hash}",
        )
        return _apply_orders(run, run_id, run.requests("revoke", emails))

    claims = run.outputs.orders
    claimed_ids = claims.read("request_id bigint")
    pending_orders = run.requests("revoke").join(claimed_ids, "request_id", "left_anti")
    default_id = f"{dry_run_prefix}orders-{run.tables.fingerprint('user_requests')}"
    run_id = restarts.begin_run(run, "revoke_licenses", default_id)
    if dry_run_prefix:
        return _apply_orders(run, run_id, pending_orders)
    for interrupted_id in sorted(
        set(claims.labels()) - {run_id, *run.outputs.attempts.labels()}
    ):
        _apply_orders(
            run, interrupted_id, claims.record(interrupted_id, pending_orders)
        )
    return _apply_orders(run, run_id, claims.record(run_id, pending_orders))


def restore_seats(run: Run, target_run_id: str) -> DataFrame:
    """Restore the seats revoked by a run and return the restoration audit records.

    Seats updated or relisted since then are left unchanged. A run is rolled back at most once.
    """
    run.refuse_dry_run("restore licences")
    seats = get_revoked_seats(run, target_run_id)
    label = f"restore-{target_run_id}"
    previous = read_licenses_before_run(run, target_run_id)
    publish_restored_licenses(run, label, run.stored_licenses(), previous, seats)
    restored = updates.find_restorable_rows(
        read_previous_version(run, label), previous, seats
    )
    records = revocation.build_restoration_records(
        restored, target_run_id, datetime.now(UTC)
    )
    return run.outputs.restorations.record(target_run_id, records)


def get_revoked_seats(run: Run, run_id: str) -> DataFrame:
    """Return the revoked seat keys from a run's change table."""
    if not run.outputs.revoked_keys.has(run_id):
        raise ValueError(
            f"{run_id} is not a run that revoked licences in this output folder"
        )
    keys = run.outputs.revoked_keys.read(
        "run_id string, parent_resource string, user_email string"
    )
    return keys.filter(F.col("run_id") == run_id).drop("run_id")


def read_licenses_before_run(run: Run, run_id: str) -> DataFrame:
    """Read the licence snapshot that preceded the given run."""
    return read_previous_version(run, f"revoke-{run_id}")


def publish_restored_licenses(
    run: Run, label: str, current: DataFrame, previous: DataFrame, seats: DataFrame
) -> None:
    """Publish a licence snapshot with the given revoked seats restored from ``previous``."""
    restored = updates.find_restorable_rows(current, previous, seats)
    deduplicated = is_deduplicated(run)
    restored = updates.get_baseline_records(restored) if deduplicated else restored
    publish_licenses(
        run, label, replace_groups(current, restored, SEAT_KEY), deduplicated
    )


def _apply_orders(run: Run, run_id: str, orders: DataFrame) -> RevocationResult:
    if run.settings.dry_run:
        orders = orders.withColumn("dry_run", F.lit(True))
    licenses = run.licenses()
    decisions = revocation.build_order_outcomes(
        orders, licenses, run.subscriptions(), run.service
    )
    return RevocationResult(
        run_id, *_apply_revocations(run, run_id, licenses, decisions)
    )


def _apply_revocations(
    run: Run, run_id: str, licenses: DataFrame, decisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    outcomes = run.outputs.outcomes.record(run_id, decisions)
    if not run.settings.dry_run:
        keys = revocation.revoked_keys(outcomes)
        remaining = updates.apply_revocations(run.stored_licenses(), keys)
        published = publish_licenses(
            run, f"revoke-{run_id}", remaining, is_deduplicated(run)
        )
        licenses = run.licenses(published)
        run.outputs.revoked_keys.record(run_id, keys)
    run.outputs.attempts.record(
        run_id, revocation.build_attempt_records(outcomes, datetime.now(UTC))
    )
    return outcomes, licenses
