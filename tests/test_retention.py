"""Test log expiry and the aggregates retained for expired entries."""

from datetime import datetime
from pathlib import Path

import pytest

from seatkeeper.jobs.logs import expire_log, merge_export
from seatkeeper.plans import QUERIES
from seatkeeper.settings import Settings
from tests.comparing import assert_same_rows
from tests.rows import (
    ASSIST,
    SEARCH,
    TICK,
    ago,
    audit_log_entry,
    export_line,
    prompt,
    request,
)
from tests.stopping import stopped_before

RETENTION_CUTOFF = datetime(2023, 11, 1)


@pytest.fixture
def aged(site):
    duplicate = audit_log_entry("gone@x.example", ago(days=150), ASSIST)
    entries = [
        duplicate,
        duplicate,
        audit_log_entry("gone@x.example", ago(days=150)),
        audit_log_entry("Edge@x.example", RETENTION_CUTOFF - TICK),
        audit_log_entry("Edge@x.example", RETENTION_CUTOFF, ASSIST),
        audit_log_entry("untimed@x.example", None, receive_time=ago(days=120)),
        audit_log_entry("untimed@x.example", None, ASSIST, receive_time=ago(days=30)),
        audit_log_entry("gone@x.example", ago(days=1), service="other.example"),
        prompt("an old question", ago(days=150)),
    ]
    user_requests = [
        request("last_activity", f"{name}@x.example")
        for name in ("gone", "Edge", "none")
    ]
    return site.add(log_entries=entries, user_requests=user_requests)


def counts(run) -> tuple[int, int]:
    retention = run.outputs.log_retention
    return retention.kept().count(), sum(
        row.entries for row in retention.totals().collect()
    )


def test_expiry_handles_boundaries_ties_and_null_timestamps(aged):
    expected = [
        ("gone@x.example", 0, 2, ago(days=150), SEARCH),
        ("Edge@x.example", 1, 1, RETENTION_CUTOFF, ASSIST),
        ("untimed@x.example", 1, 1, None, SEARCH),
        (None, 1, 1, ago(days=1), SEARCH),
    ]
    assert_same_rows(aged.query("expire_log_days"), expected)


def test_inactivity_reports_are_unchanged_after_deleting_expired_files(aged):
    run = aged.run()
    expire_log(run)
    for (path,) in run.outputs.log_retention.released_files().collect():
        Path(path.removeprefix("file:")).unlink()
    assert run.outputs.log.read().dropna(subset="json_payload").isEmpty()
    assert not expire_log(run) and counts(run) == (3, 5)
    settings = aged.run(locations={"log_entries": run.outputs.log.root.path}).settings
    for name in ("inactive_users", "user_last_activity"):
        assert_same_rows(
            QUERIES[name](aged.spark, str(aged.data_dir), settings), aged.query(name)
        )


def test_entries_are_counted_once_across_crash_late_data_and_retention_changes(aged):
    with stopped_before("log_expired"):
        expire_log(aged.run())
    assert counts(aged.run()) == (8, 0)
    assert expire_log(aged.run())
    merge_export(
        aged.add(log_export_lines=[export_line(log_time="2023-09-02T10:00:00Z")]).run()
    )
    assert expire_log(aged.run(retention_days=100)) and counts(aged.run()) == (3, 6)
    assert expire_log(aged.run(retention_days=10)) and counts(aged.run()) == (1, 8)


def test_handles_empty_log_and_rejects_invalid_settings(site):
    assert site.rows("expire_log_days") == []
    with pytest.raises(ValueError, match="retention_days"):
        Settings(retention_days=-1)
    with pytest.raises(ValueError, match="dry run"):
        expire_log(site.run(dry_run=True))
