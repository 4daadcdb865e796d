"""Tests for license lookups and the jobs that maintain the license table."""

from datetime import datetime

import pytest

from seatkeeper.jobs import licenses
from seatkeeper.operators import updates
from seatkeeper.sources.subscriptions import parse_subscriptions
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.rows import (
    AS_OF,
    GUESTS,
    LABS,
    MAIN,
    ago,
    license_row,
    page,
    record,
    request,
    subscription,
    update,
)
from tests.stopping import stopped_before


def test_status_uses_first_assigned_row_or_falls_back_to_last_row(site):
    site.add(
        user_licenses=[
            license_row("ann", parent=GUESTS),
            license_row("ANN", parent=LABS),
            license_row("ann", state="UNASSIGNED"),
            license_row("bo", parent=LABS, state="BLOCKED"),
            license_row("bo", state="UNASSIGNED"),
        ],
        user_requests=[request("status", user) for user in ("Ann", "bo", " ann")],
    )
    columns = ("user_email", "has_license", "state", "assigned_date", "parent_resource")
    assert sorted(site.rows("license_status", *columns)) == [
        (" ann", False, "NOT_FOUND", "N/A", None),
        ("Ann", True, "ASSIGNED", "N/A", LABS),
        ("bo", False, "BLOCKED", "N/A", LABS),
    ]


def test_failed_listing_sets_error_state_only_for_unmatched_users(site):
    site.add(
        user_licenses=[license_row("bo", state="UNASSIGNED")],
        subscriptions=[
            subscription(GUESTS, "a"),
            subscription(MAIN, ""),
            subscription(LABS, "b"),
        ],
        user_requests=[request("status", "bo"), request("status", "cy")],
    )
    rows = site.rows(
        "license_status_failed_sources", "user_email", "state", "error_text"
    )
    assert sorted(rows) == [("bo", "UNASSIGNED", None), ("cy", "ERROR", "b | a")]
    report = site.rows(
        "license_source_report", "parent_resource", "status", "roster_failed"
    )
    assert sorted(report) == [
        (GUESTS, "failed", True),
        (LABS, "failed", True),
        (MAIN, "ok", True),
    ]


def test_report_sorts_by_last_login_across_years(site):
    logins = {"never": None, "old": datetime(2023, 12, 31), "new": datetime(2024, 1, 1)}
    site.add(user_licenses=[license_row(user, login) for user, login in logins.items()])
    assert site.rows("license_report") == [
        (1, "new", "—", "01-01-2024", 3),
        (2, "old", "—", "12-31-2023", 3),
        (3, "never", "—", "—", 3),
    ]


def test_parse_subscriptions_trims_deduplicates_and_rejects_empty_input():
    assert parse_subscriptions(" b, ,a,b,") == ["b", "a"]
    for empty_value in (None, "", " , "):
        with pytest.raises(ValueError, match="at least one subscription"):
            parse_subscriptions(empty_value)


def test_roster_returns_rows_and_errors_for_selected_subscriptions(site):
    site.add(
        user_licenses=[
            license_row("Ann", parent=parent) for parent in (MAIN, LABS, GUESTS)
        ],
        subscriptions=[
            subscription(MAIN),
            subscription(LABS, "a"),
            subscription(GUESTS, "b"),
        ],
    )
    roster = licenses.list_assigned_licenses(site.run(subscriptions=("labs", MAIN)))
    assert_same_rows(roster.rows.select("parent_resource"), [(LABS,), (MAIN,)])
    assert_same_rows(roster.source_errors, [(0, LABS, "a")])


def test_roster_skips_and_reports_unreadable_listings(site, tmp_path):
    listing_df = (
        site.add(user_licenses=[license_row("Ann")]).run().tables["user_licenses"]
    )
    listings_dir = tmp_path / "listings"
    for name, df in {
        "a": listing_df,
        "b": listing_df,
        "thin": listing_df.drop("create_time"),
    }.items():
        df.write.parquet(str(listings_dir / name))
    # This file is intentionally corrupt.
    (listings_dir / "corrupt").write_text("not Parquet")
    run = site.run(subscriptions=("b", "absent", "a", "thin", "corrupt"))
    roster = licenses.list_assigned_licenses(run, str(listings_dir))
    assigned_df = roster.rows.select("user_email", "parent_resource")
    assert_same_rows(assigned_df, [("Ann", "a"), ("Ann", "b")])
    errors_df = roster.source_errors.drop("list_error")
    assert_same_rows(errors_df, [(1, "absent"), (3, "thin"), (4, "corrupt")])


def test_ingest_listing_quarantines_invalid_records_and_reports_page_errors(site):
    records = [None, record("ann"), record("bo", state=None), record("cy")]
    run = site.add(license_pages=[page(MAIN, records), page(LABS, None, "down")]).run()
    listing = licenses.ingest_listing(run)
    valid_df = listing.rows.select("user_principal", "item_no", "record_no")
    assert_same_rows(valid_df, [("ann", 2, 1), ("cy", 4, 2)])
    errors_df = listing.source_errors.select("parent_resource", "page_error")
    assert_same_rows(errors_df, [(LABS, "down")])
    quarantined_df = run.outputs.quarantine("license_pages").read(
        "item_no int, reason string"
    )
    assert_same_rows(quarantined_df, [(1, "no_principal"), (3, "no_state")])


def test_refresh_retains_rows_of_failed_subscriptions_and_recovers_from_crash(site):
    site.add(
        user_licenses=[
            license_row("old", parent=parent) for parent in (MAIN, LABS, GUESTS)
        ],
        license_pages=[
            page(MAIN, [record("new"), record("newer")]),
            page(LABS, [record("new")]),
            page(LABS, None, "broke off"),
        ],
    )
    with stopped_before("licenses/version="):
        licenses.refresh_snapshot(site.run())
    for run_id in (None, None, "again"):
        result = licenses.refresh_snapshot(site.run(run_id=run_id))
        site.assert_matches_sql(
            "refresh_license_snapshot", result.rows.drop("row_order", "source_order")
        )
        assert_same_rows(result.source_errors, [(LABS, "broke off"), (GUESTS, None)])
    stored_rows = site.run().licenses().orderBy("source_order", "row_order").collect()
    assert [row.user_principal for row in stored_rows] == ["new", "newer", "old", "old"]
    assert len({row.row_order for row in stored_rows}) == 4


@pytest.mark.parametrize("step", ["quarantine", "version=00000002", "deleted_keys"])
def test_apply_updates_is_idempotent_after_crash(site, step):
    invalid_update = update("", AS_OF)
    site.add(
        user_licenses=[license_row("Gone"), license_row("kept", AS_OF, config="c/old")],
        license_updates=[
            update("GONE", AS_OF, "UNASSIGNED", delete=True),
            update("gone", ago(days=1)),
            update("kept", AS_OF, "UNASSIGNED"),
            update("new", AS_OF, delete=True),
            update("never-listed", AS_OF, "UNASSIGNED", delete=True),
            invalid_update,
            invalid_update,
        ],
    )
    with stopped_before(step):
        licenses.apply_updates(site.run())
    for _ in range(2):
        site.assert_matches_sql(
            "apply_license_updates", licenses.apply_updates(site.run())
        )
    outputs = site.run().outputs
    assert_same_rows(outputs.deleted_keys.read("user_email string"), [("gone",)])
    quarantined_df = outputs.quarantine("license_updates").read("reason string")
    assert_same_rows(quarantined_df, [("no_principal",)])


@pytest.mark.parametrize("slice_rows", [1, 4])
def test_version_history_matches_sql_when_user_spans_multiple_slices(site, slice_rows):
    tables = site.add(**generate_edge_case_tables(seed=slice_rows)).run().tables
    history_df = updates.build_version_history(
        tables["user_licenses"], tables["license_updates"], slice_rows
    )
    site.assert_matches_sql("license_history", history_df)


@pytest.mark.parametrize("job", [licenses.refresh_snapshot, licenses.apply_updates])
def test_jobs_reject_dry_run_when_unsupported(site, job):
    with pytest.raises(ValueError, match="dry run"):
        job(site.run(dry_run=True))
    assert not site.output_dir.exists()
