"""Tests for the revocation cycle, admin revocation orders and the daily run."""

from datetime import timedelta

import pytest

from seatkeeper.jobs.daily import run_daily
from seatkeeper.jobs.revocation import execute_orders, run_cycle
from seatkeeper.plans.revocation import daily_governance_run
from seatkeeper.settings import DEFAULTS
from seatkeeper.sources.schemas import TRAIL_ATTEMPTS, TRAIL_SUMMARIES
from seatkeeper.sources.tables import InputError
from tests.comparing import assert_same_rows
from tests.rows import (
    AS_OF,
    CUTOFF,
    GUESTS,
    LABS,
    MAIN,
    TICK,
    ago,
    audit_log_entry,
    license_row,
    request,
    subscription,
)
from tests.stopping import stopped_before

REVOKED = [(MAIN, "idle"), (MAIN, "never"), (LABS, "two")]


@pytest.fixture
def staffed(site):
    return site.add(
        user_licenses=[
            license_row("on-cutoff", CUTOFF),
            license_row("Idle", CUTOFF - TICK, config="c/gold"),
            license_row("IDLE", AS_OF, state="UNASSIGNED", config="c/gold"),
            license_row("never"),
            license_row("relisted", ago(days=50)),
            license_row("relisted", ago(days=1)),
            license_row("two", ago(days=1)),
            license_row("two", ago(days=50), LABS),
            license_row("locked", ago(days=50), GUESTS),
            license_row("bot@a.serviceaccount.example"),
            license_row("unassigned", state="UNASSIGNED"),
        ],
        subscriptions=[
            subscription(MAIN, update_error=""),
            subscription(GUESTS, None, "locked"),
        ],
        log_entries=[audit_log_entry("idle", AS_OF)],
    )


def attempts(site):
    return site.run().outputs.attempts.read(TRAIL_ATTEMPTS)


def summaries(site):
    return site.run().outputs.summaries.read(TRAIL_SUMMARIES)


def get_file_mtimes(site) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in site.output_dir.rglob("*")
        if path.is_file()
    }


def test_cycle_revokes_only_inactive_licenses(staffed):
    run = staffed.run()
    cycle = run_cycle(run)
    not_revoked = [
        (MAIN, "relisted", "skipped", None),
        (GUESTS, "locked", "failed", "locked"),
    ]
    assert_same_rows(
        cycle.outcomes.select("parent_resource", "user_email", "outcome", "error_text"),
        [(*key, "revoked", None) for key in REVOKED] + not_revoked,
    )
    removed_df = (
        run.tables["user_licenses"].exceptAll(cycle.licenses).select("user_principal")
    )
    assert_same_rows(removed_df, [("Idle",), ("IDLE",), ("never",), ("two",)])
    revoked_keys_df = run.outputs.revoked_keys.read(
        "parent_resource string, user_email string"
    )
    assert_same_rows(revoked_keys_df, REVOKED)


def test_audit_trail_records_each_attempt_once(staffed):
    trail_df = staffed.query("revocation_trail")
    staffed.assert_matches_sql("trail_attempts", trail_df.drop("logged_at", "agent"))
    assert all(
        row.logged_at.endswith("+00:00") and row.agent for row in trail_df.collect()
    )


def test_stored_audit_trail_reconciles(staffed):
    run_cycle(staffed.run())
    locations = {"trail_entries": str(staffed.output_dir / "trail")}
    reconciled = staffed.rows("trail_run_reconciliation", locations=locations)
    assert reconciled == [("run-2024-01-30", 4, 3, 1, 1, 3, 1, "match")]


def test_summaries_report_counts_per_run(staffed):
    columns = (
        "total_inactive_users",
        "total_revoked",
        "total_skipped",
        "total_failed",
        "dry_run",
    )
    assert sorted(staffed.rows("revocation_run_summary", "run_id", *columns)) == [
        ("dry-2024-01-30", 5, 0, 1, 0, True),
        ("run-2024-01-30", 5, 3, 1, 1, False),
    ]


def test_cycle_without_inactive_users_produces_summary(site):
    assert_same_rows(
        run_cycle(site.run()).summary.select("total_inactive_users"), [(0,)]
    )


def test_dry_run_logs_attempts_without_changing_licenses(staffed):
    run = staffed.run(dry_run=True)
    assert_same_rows(run_cycle(run).licenses, run.tables["user_licenses"])
    assert run.outputs.licenses.snapshots.latest() is None
    attempts_df = attempts(staffed).select("dry_run", "revoked", "severity")
    assert_same_rows(attempts_df, [(True, False, "NOTICE")] * 4)


def test_repeated_cycle_revokes_nothing_until_license_input_changes(staffed):
    first_cycle = run_cycle(staffed.run(run_id="first"))
    assert_same_rows(
        run_cycle(staffed.run(run_id="second")).licenses, first_cycle.licenses
    )
    run_cycle(staffed.add(user_licenses=[license_row("newcomer")]).run(run_id="third"))
    counts_df = summaries(staffed).select("run_id", "total_revoked")
    assert_same_rows(counts_df, [("first", 3), ("second", 0), ("third", 4)])


def test_nothing_is_logged_before_licenses_are_written(staffed):
    with stopped_before("licenses/version="):
        run_cycle(staffed.run())
    assert attempts(staffed).isEmpty() and summaries(staffed).isEmpty()


@pytest.mark.parametrize(
    "step",
    [
        "outcomes",
        "licenses",
        "revoked_keys",
        "attempts",
        "summaries",
        "usage_audit",
        "export.json",
    ],
)
def test_interrupted_daily_run_completes_on_restart(staffed, step):
    with stopped_before(step):
        run_daily(staffed.run())
    restart_settings = staffed.run(as_of=DEFAULTS.as_of + timedelta(minutes=5)).settings
    result_df = daily_governance_run(
        staffed.spark, str(staffed.data_dir), restart_settings
    )
    staffed.assert_matches_sql("daily_governance_run", result_df)
    assert (attempts(staffed).count(), summaries(staffed).count()) == (4, 1)


def test_daily_run_is_idempotent(staffed):
    run = staffed.run()
    first_result = run_daily(run)
    mtimes_before = get_file_mtimes(staffed)
    assert run_daily(staffed.run()).export == first_result.export
    assert get_file_mtimes(staffed) == mtimes_before
    report_df = run.outputs.reports.read().select("user_email", "license_type")
    assert_same_rows(report_df, [("idle", "Assist Enterprise")])


def test_daily_run_validates_all_inputs_before_writing(staffed):
    invalid_locations = {
        "product_names": str(staffed.data_dir / "subscriptions.parquet")
    }
    with pytest.raises(InputError, match="lookup_key is missing"):
        run_daily(staffed.run(locations=invalid_locations))
    assert not staffed.output_dir.exists()


def test_run_id_cannot_be_reused_with_different_settings(staffed):
    run_cycle(staffed.run(run_id="x", dry_run=True))
    with pytest.raises(ValueError, match="dry_run=True"):
        run_cycle(staffed.run(run_id="x"))


def test_orders_revoke_at_most_one_license_per_user_across_restarts(staffed):
    orders = [
        ("TWO", None),
        ("two", True),
        ("never", True),
        ("locked", False),
        ("nobody", False),
    ]
    staffed.add(user_requests=[request("revoke", *order) for order in orders])
    with stopped_before("attempts"):
        execute_orders(staffed.run())
    result = execute_orders(staffed.run())
    expected = [
        (True, "Successfully revoked Assist Enterprise license from TWO.", "INFO"),
        (False, f"[DRY RUN] Would unassign license from never in {MAIN}.", "NOTICE"),
        (False, "License revocation failed.", "WARNING"),
        (False, "User does not have an active license (State: NOT_FOUND).", "NOTICE"),
    ]
    assert_same_rows(result.outcomes.select("revoked", "message", "severity"), expected)
    assert_same_rows(
        attempts(staffed).select("revoked", "message", "severity"), expected
    )
    removed_df = staffed.run().tables["user_licenses"].exceptAll(result.licenses)
    assert_same_rows(
        removed_df.select("parent_resource", "user_principal"), [(MAIN, "two")]
    )


def test_dry_run_setting_overrides_live_orders(staffed):
    run = staffed.run(dry_run=True)
    assert_same_rows(
        execute_orders(run, ["two"]).outcomes.select("outcome"), [("dry_run",)]
    )
    assert run.outputs.licenses.snapshots.latest() is None


def test_license_without_subscription_is_not_revoked(site):
    site.add(user_licenses=[license_row("ann") | {"parent_resource": None}])
    outcomes_df = execute_orders(site.run(), ["ann"]).outcomes
    assert_same_rows(
        outcomes_df.select("revoked", "message", "severity"),
        [(False, "License parent resource not found.", "WARNING")],
    )


def test_objections_report_highest_priority_reason(site):
    site.add(
        user_licenses=[
            license_row("busy", created=ago(days=2)),
            license_row("old-name"),
            license_row("new", created=CUTOFF),
            license_row("idle", created=CUTOFF - TICK),
        ],
        log_entries=[
            audit_log_entry("busy", AS_OF),
            audit_log_entry("new-name", AS_OF, subject="p/subject/old-name"),
        ],
    )
    assert sorted(site.rows("revocation_objections", "user_email", "objection")) == [
        ("busy", "queried"),
        ("idle", None),
        ("new", "newly_assigned"),
        ("old-name", "renamed"),
    ]


def test_freed_seats_are_reallocated_to_most_active_unlicensed_users_first(site):
    users = ["light", "heavy", "heavy", "busy"]
    licenses = [license_row("idle"), license_row("busy")]
    site.add(
        user_licenses=licenses, log_entries=[audit_log_entry(u, AS_OF) for u in users]
    )
    assert sorted(site.rows("seat_reallocation")) == [
        (1, "heavy", 2, MAIN, "idle"),
        (2, "light", 1, None, None),
    ]
