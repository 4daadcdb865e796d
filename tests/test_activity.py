"""Tests for inactivity, last activity and engagement queries."""

from datetime import date, datetime, timedelta

from seatkeeper.jobs import logs
from tests.rows import (
    AS_OF,
    ASSIST,
    CUTOFF,
    SEARCH,
    SUGGEST,
    TICK,
    ago,
    audit_log_entry,
    request,
)
from tests.stopping import stopped_before


def test_inactive_users_compares_dates_and_sorts_oldest_first(site):
    cutoff_day = datetime(2023, 12, 16)
    site.add(
        log_entries=[
            audit_log_entry("on-the-day", cutoff_day),
            audit_log_entry("day-before", cutoff_day - TICK),
            audit_log_entry("untimed", None),
            audit_log_entry("Ann", ago(days=50)),
            audit_log_entry("ann", ago(days=50)),
            audit_log_entry("ann", ago(days=1), SUGGEST),
            audit_log_entry("bot@a.serviceaccount.example", ago(days=50)),
            audit_log_entry("elsewhere", ago(days=50), service="files.api.example"),
            audit_log_entry("", ago(days=50)),
            audit_log_entry(None, ago(days=50), subject="p/subject/bo"),
        ]
    )
    assert site.rows("inactive_users", "user_email", "last_activity") == [
        ("untimed", "never"),
        ("Ann", "2023-12-11"),
        ("day-before", "2023-12-15"),
    ]
    inactive_60_days = site.rows("inactive_users", inactivity_days=60)
    assert inactive_60_days == [("untimed", "never", date(2023, 12, 1))]


def test_last_activity_returns_one_row_per_request(site):
    site.add(
        log_entries=[
            audit_log_entry("ann", ago(days=10), ASSIST),
            audit_log_entry("ann", ago(days=10), SEARCH),
            audit_log_entry("ann", None, "z"),
            audit_log_entry("untimed", None, SUGGEST),
        ],
        user_requests=[
            request("last_activity", user) for user in ("ann", "Ann", "untimed", None)
        ],
    )
    assert [row[1:] for row in sorted(site.rows("user_last_activity"))] == [
        ("ann", "2024-01-20", SEARCH, 10),
        ("Ann", "never", None, None),
        ("untimed", "never", SUGGEST, None),
        (None, "never", None, None),
    ]


def test_sessions_split_only_on_gaps_over_thirty_minutes(site):
    session_gap = timedelta(minutes=30)
    start = datetime(2024, 1, 5, 23, 45)
    next_start = start + 2 * session_gap + TICK
    first_entry = audit_log_entry("ann", start)
    site.add(
        log_entries=[
            first_entry,
            first_entry,
            audit_log_entry(" ANN", start + session_gap, engine_id="wiki"),
            audit_log_entry("ann", next_start, engine_id=None),
        ]
    )
    assert sorted(site.rows("user_sessions")) == [
        ("ann", start, start + session_gap, 2, 2),
        ("ann", next_start, next_start, 1, 0),
    ]


def test_backtest_counts_only_gaps_strictly_above_threshold(site):
    site.add(
        log_entries=[
            audit_log_entry("exact", CUTOFF),
            audit_log_entry("longer", CUTOFF - TICK),
        ]
    )
    gap_counts = dict(
        site.rows("inactivity_policy_backtest", "threshold_days", "pauses_caught")
    )
    assert gap_counts == {7: 2, 14: 2, 30: 2, 45: 1, 60: 0, 90: 0}


def test_activity_backfill_resumes_and_upserts_new_entries_in_processed_month(site):
    duplicate_entry = audit_log_entry("ann", ago(days=40))
    late_entry = audit_log_entry("Ann", ago(days=70), ASSIST, receive_time=ago(days=5))
    site.add(
        log_entries=[
            duplicate_entry,
            duplicate_entry,
            late_entry,
            audit_log_entry("bo", ago(days=6)),
        ]
    )
    with stopped_before("version=00000002"):
        logs.backfill_activity(site.run())
    batches = logs.backfill_activity(site.run())
    assert not any(logs.upsert_activity(site.run(), batch) for batch in batches)

    run = site.add(log_entries=[audit_log_entry("bo", AS_OF), duplicate_entry]).run()
    logs.backfill_activity(run)
    table = logs.get_user_activity_table(run.outputs)
    assert table.snapshots.latest().number == 3
    site.assert_matches_sql("last_activity_upsert", table.read().drop("batch_counts"))
