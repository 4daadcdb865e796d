"""Check that the license table stays consistent across jobs, execution orders and reruns."""

import pytest

from seatkeeper.jobs.licenses import apply_updates
from seatkeeper.jobs.revocation import execute_orders, run_cycle
from seatkeeper.sources.tables import InputError
from tests.comparing import assert_same_rows
from tests.rows import (
    AS_OF,
    GUESTS,
    LABS,
    MAIN,
    ago,
    audit_log_entry,
    license_row,
    page,
    record,
    request,
    subscription,
    update,
)
from tests.stopping import stopped_before


def get_stored_license_keys(site):
    return site.run().licenses().select("parent_resource", "user_principal")


def test_revocation_orders_apply_exactly_once_when_requests_are_appended(site):
    site.add(
        user_licenses=[
            license_row("ann"),
            license_row("ann", parent=LABS),
            license_row("bo"),
        ],
        user_requests=[request("revoke", "ann"), request("revoke", "ANN")],
    )
    with stopped_before("licenses/version="):
        execute_orders(site.run())
    execute_orders(site.add(user_requests=[request("revoke", "bo")]).run())
    rerun_result = execute_orders(
        site.add(user_requests=[request("status", "cy")]).run()
    )
    assert rerun_result.outcomes.isEmpty()
    assert_same_rows(get_stored_license_keys(site), [(LABS, "ann")])


def test_rewriting_unchanged_listing_does_not_restore_revoked_seat(site):
    run_cycle(site.add(user_licenses=[license_row("idle")]).run())
    for file in (site.data_dir / "user_licenses.parquet").iterdir():
        file.touch()
    assert get_stored_license_keys(site.add(user_licenses=[])).isEmpty()


def test_redelivered_update_does_not_restore_revoked_seat(site):
    grant = update("idle", ago(days=60))
    apply_updates(site.add(license_updates=[grant]).run())
    run_cycle(site.run())
    assert apply_updates(site.add(license_updates=[grant]).run()).isEmpty()


@pytest.mark.parametrize("file_format", ["json", "orc", "parquet"])
def test_listing_without_last_login_column_is_rejected(site, tmp_path, file_format):
    listing_df = site.add(user_licenses=[license_row("ann", AS_OF)]).run().licenses()
    path = str(tmp_path / f"renamed.{file_format}")
    listing_df.withColumnRenamed("last_login_time", "last_login").write.save(
        path, file_format
    )
    for name in ("dormant_seats", "revocation_cycle", "seat_utilization"):
        with pytest.raises(InputError, match="last_login_time is missing"):
            site.query(name, locations={"user_licenses": path})


def test_lookups_are_consistent_after_refresh_updates_and_revocation_cycle(site):
    site.add(
        user_licenses=[
            license_row("left", AS_OF),
            license_row("Idle", parent=LABS, state="HELD"),
        ],
        license_pages=[
            page(MAIN, [record("Ann", AS_OF), record("gone", AS_OF), record("idle")])
        ],
        license_updates=[
            config_update := update("ann", AS_OF, config="c/gold"),
            update("gone", AS_OF, "UNASSIGNED", delete=True),
            grant := update("New", AS_OF, parent=GUESTS),
        ],
        subscriptions=[subscription(MAIN), subscription(GUESTS, None, "locked")],
        user_requests=[
            request("status", user) for user in ("ann", "gone", "left", "new")
        ],
        log_entries=[audit_log_entry("ann", AS_OF)],
    )

    def query_rows(name, *columns):
        return sorted(site.rows(name, *columns, output_dir=str(site.output_dir)))

    for _ in range(2):
        assert query_rows("license_store_run") == [
            (
                GUESTS,
                "new",
                "ASSIGNED",
                None,
                grant["update_id"],
                "failed",
                True,
                "ASSIGNED",
            ),
            (LABS, "idle", "HELD", None, None, None, False, "HELD"),
            (
                MAIN,
                "ann",
                "ASSIGNED",
                AS_OF,
                config_update["update_id"],
                None,
                True,
                "ASSIGNED",
            ),
            (MAIN, "idle", "ASSIGNED", None, None, "revoked", False, "HELD"),
        ]
    licensed_users = [
        user
        for user, has_license in query_rows(
            "license_status", "user_email", "has_license"
        )
        if has_license
    ]
    assert licensed_users == ["ann", "new"]
    assert query_rows("licensed_users", "user_email") == [("Ann",), ("New",)]
    assert query_rows("license_report", "user_email", "total_licensed") == [
        ("Ann", 2),
        ("New", 2),
    ]
    assert query_rows("dormant_seats", "user_email") == [("New",)]
    assert query_rows("usage_audit", "license_type") == [("Gold",)]


def test_jobs_process_only_configured_subscriptions(site):
    site.add(
        user_licenses=[
            *(
                license_row("ann", AS_OF, parent, config="c/gold")
                for parent in (MAIN, LABS)
            ),
            license_row("ann", AS_OF, GUESTS, config="c/tin"),
            license_row("idle"),
            license_row("outside", parent=GUESTS),
        ],
        subscriptions=[subscription(LABS, "slow"), subscription(GUESTS, "down")],
        user_requests=[request("revoke", "ann"), request("status", "outside")],
        log_entries=[audit_log_entry("ann", AS_OF)],
    )
    success_message = "Successfully revoked Assist Enterprise license from ann."
    settings = {"subscriptions": (LABS, MAIN), "output_dir": str(site.output_dir)}
    assert_same_rows(
        site.query("multi_subscription_run", **settings).drop("request_id"),
        [
            ("order", "ann", LABS, success_message, None),
            ("cycle", "idle", MAIN, "revoked", None),
            ("status", "outside", None, "ERROR", "slow"),
            ("audit", "ann", None, "Gold", None),
            ("source", None, LABS, "failed", "slow"),
            ("source", None, MAIN, "ok", None),
        ],
    )
    assert_same_rows(
        get_stored_license_keys(site),
        [(MAIN, "ann"), (GUESTS, "ann"), (GUESTS, "outside")],
    )


def test_revocation_rollback_preserves_later_updates(site):
    site.add(
        user_licenses=[
            license_row("back", config="c/first"),
            license_row("BACK", state="HELD", config="c/last"),
            *map(license_row, ("moved", "deleted")),
            license_row("busy", AS_OF),
        ],
        license_updates=[
            update("moved", AS_OF, config="c/new"),
            update("deleted", AS_OF, "UNASSIGNED", delete=True),
        ],
    )
    assert sorted(site.rows("restore_revoked_seats")) == [
        (MAIN, "back", "restored", "HELD", "c/last", None, None, 1),
        (MAIN, "busy", "untouched", "ASSIGNED", None, None, AS_OF, 0),
        (MAIN, "deleted", "superseded", None, None, None, None, 0),
        (MAIN, "moved", "superseded", "ASSIGNED", "c/new", None, None, 0),
    ]


def test_scan_report_distinguishes_failed_from_empty_scans(site):
    site.add(
        user_licenses=[license_row("idle", parent=LABS), license_row("busy", AS_OF)],
        subscriptions=[subscription(GUESTS, "down"), subscription(LABS, "slow")],
    )
    cutoff = "2023-12-16T21:00:00+00:00"
    now = "2024-01-30T21:00:00+00:00"
    assert_same_rows(
        site.query("inactivity_scan_report"),
        [
            ("log", None, "ok", 0, "2023-12-16", now, None),
            ("licenses", None, "incomplete", 1, cutoff, now, "slow | down"),
            ("subscription", MAIN, "ok", 0, cutoff, now, None),
            ("subscription", LABS, "incomplete", 1, cutoff, now, "slow"),
            ("subscription", GUESTS, "failed", 0, None, None, "down"),
        ],
    )
