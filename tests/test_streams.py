"""Tests that streams match batch results for any arrival order or batch size, across restarts."""

import random
from datetime import timedelta
from threading import Event

import pytest

from seatkeeper.settings import DEFAULTS
from seatkeeper.streaming import STREAMS
from seatkeeper.streaming.activity import InactivityAlerts, LastActivity
from seatkeeper.streaming.audit import IncrementalAudit
from seatkeeper.streaming.base import Stream
from seatkeeper.streaming.hourly import EngineActivity, PromptPairs
from seatkeeper.streaming.loads import LicenseUpdates
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.rows import (
    AS_OF,
    CUTOFF,
    ago,
    audit_log_entry,
    export_line,
    license_row,
    prompt,
    update,
)


def days_later(days: float):
    return DEFAULTS.as_of + timedelta(days)


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_input_with_replay_matches_batch_result(site, name):
    stream_cls = STREAMS[name]
    tables = generate_edge_case_tables(seed=2)
    # Use exact duplicates, since deduplicating conflicting lines is nondeterministic.
    lines = [export_line(insert_id=f"id{n % 20}") for n in range(50)]
    tables["log_export_lines"] = lines + [
        export_line("{"),
        export_line(log_time="unknown"),
    ]
    source_rows = tables.pop(stream_cls.source)
    random.Random(name).shuffle(source_rows)
    site.add(**tables)

    class FailBeforeCommitStream(stream_cls):
        def store(self, batch, label):
            super().store(batch, label)
            raise RuntimeError("stopped by the test")

    def add_batch(batch_index: int):
        return site.add(**{stream_cls.source: source_rows[batch_index::4]}).run()

    stream_cls(add_batch(0)).catch_up()
    with pytest.raises(Exception, match="stopped by the test"):
        FailBeforeCommitStream(add_batch(1)).catch_up()
    add_batch(2)
    result_df = stream_cls(add_batch(3)).catch_up(files_per_batch=1)
    site.assert_matches_sql(
        name if stream_cls is IncrementalAudit else f"stream_{name}", result_df
    )


def test_empty_source_directory_returns_empty_result(site, tmp_path):
    (tmp_path / "nothing").mkdir()
    run = site.run(locations={"log_entries": str(tmp_path / "nothing")})
    assert LastActivity(run).catch_up().isEmpty()


def run_twice(stream, on_first_wait):
    """Run a stream for two trigger intervals, calling `on_first_wait` between them."""
    wait_timeouts = []

    class FakeStopEvent(Event):
        def wait(self, timeout=None):
            wait_timeouts.append(timeout)
            return on_first_wait() if len(wait_timeouts) == 1 else self.set()

    stream.keep_running("100 milliseconds", stop=FakeStopEvent())
    assert wait_timeouts == [0.1, 0.1]
    return stream.result()


def test_running_stream_processes_new_files(site):
    result_df = run_twice(
        LastActivity(site.run()),
        lambda: site.add(log_entries=[audit_log_entry("ann", AS_OF)]),
    )
    assert_same_rows(result_df.select("user_email", "last_time"), [("ann", AS_OF)])


@pytest.mark.parametrize("kind", [InactivityAlerts, IncrementalAudit])
def test_running_stream_updates_when_clock_advances_without_new_files(
    site, monkeypatch, kind
):
    stream = kind(site.add(log_entries=[audit_log_entry("ann", ago(hours=-1))]).run())
    monkeypatch.setattr(Stream, "clock", lambda _: days_later(0))

    def advance_clock():
        assert stream.result().isEmpty()
        monkeypatch.setattr(Stream, "clock", lambda _: days_later(50))

    assert_same_rows(run_twice(stream, advance_clock).select("user_email"), [("ann",)])


@pytest.mark.parametrize(
    ("kind", "results"),
    [
        (IncrementalAudit, "2024/**/*.csv"),
        (EngineActivity, "engine_activity/**/*.parquet"),
    ],
)
def test_redelivered_entries_do_not_rewrite_output(site, kind, results):
    entries = [audit_log_entry("ann", ago(hours=30)), prompt("hello", ago(hours=30))]
    kind(site.add(log_entries=entries).run()).catch_up()
    files_before = sorted(site.output_dir.glob(results))
    assert kind(site.add(log_entries=entries).run()).catch_up().count() == 1
    assert files_before and sorted(site.output_dir.glob(results)) == files_before


@pytest.mark.parametrize("kind", [EngineActivity, PromptPairs])
def test_late_entry_rewrites_only_its_hourly_partition(site, kind):
    entries = [audit_log_entry("ann", ago(hours=hours)) for hours in (1.5, 2.5, 3.5)]
    entries.append(audit_log_entry("bo", ago(hours=2.5), engine_id="other"))
    kind(site.add(log_entries=entries).run()).catch_up()
    stream = kind(
        site.add(log_entries=[entries[0], audit_log_entry("cy", ago(hours=2.25))]).run()
    )
    before = stream.table.latest().folders
    site.assert_matches_sql(f"stream_{kind.name}", stream.catch_up())
    after = stream.table.latest().folders
    assert after.keys() == before.keys()
    assert [hour for hour in after if after[hour] != before[hour]] == ["2024013018"]


def test_reports_are_written_on_window_close_and_updated_by_late_prompts(site):
    def refresh_reports(**settings):
        return (
            IncrementalAudit(site.run(**settings))
            .catch_up()
            .select("user_email", "prompt")
        )

    site.add(
        log_entries=[
            audit_log_entry("old", ago(days=3.5)),
            audit_log_entry("ann", ago(hours=1)),
        ]
    )
    site.add(log_entries=[audit_log_entry("tomorrow", ago(hours=-1))])
    assert_same_rows(refresh_reports(), [("old", ""), ("ann", "")])
    unaffected_paths = sorted((site.output_dir / "2024/01/27").rglob("*"))

    site.add(log_entries=[prompt("late", ago(hours=1))])
    assert_same_rows(refresh_reports(), [("old", ""), ("ann", "late")])
    assert_same_rows(
        refresh_reports(as_of=days_later(1)),
        [("old", ""), ("ann", "late"), ("tomorrow", "")],
    )
    assert sorted((site.output_dir / "2024/01/27").rglob("*")) == unaffected_paths


def test_alerts_are_opened_closed_and_retracted(site):
    def refresh_alerts(**settings):
        return (
            InactivityAlerts(site.run(**settings))
            .catch_up()
            .select("user_email", "return_time")
        )

    site.add(
        log_entries=[audit_log_entry(user, ago(days=60)) for user in ("ann", "bo")]
    )
    site.add(
        log_entries=[
            audit_log_entry("bo", ago(hours=-1)),
            audit_log_entry("cy", CUTOFF),
        ]
    )
    assert_same_rows(refresh_alerts(), [("ann", None), ("bo", None)])

    site.add(log_entries=[audit_log_entry("ann", ago(days=30))])
    assert_same_rows(refresh_alerts(), [("bo", None)])
    assert_same_rows(
        refresh_alerts(as_of=days_later(1)), [("bo", ago(hours=-1)), ("cy", None)]
    )
    with pytest.raises(ValueError, match="inactivity_days=45"):
        refresh_alerts(inactivity_days=30)


def test_late_prompt_from_previous_day_replaces_unmatched_row(site):
    midnight = ago(hours=21)
    site.add(log_entries=[audit_log_entry("ann", midnight, insert_id="q")])
    assert_same_rows(PromptPairs(site.run()).catch_up(), [("q", None, "ann", None)])
    site.add(
        log_entries=[prompt("hello", midnight - timedelta(seconds=2), insert_id="p")]
    )
    assert_same_rows(PromptPairs(site.run()).catch_up(), [("q", "p", "ann", 2000)])


def test_batch_rewrites_only_affected_daily_partitions(site):
    site.add(log_entries=[audit_log_entry("ann", ago(days=days)) for days in range(3)])
    EngineActivity(site.run()).catch_up()
    stream = EngineActivity(
        site.add(log_entries=[audit_log_entry("bo", ago(days=1))]).run()
    )
    assert_same_rows(stream.catch_up().select("user_count"), [(1,), (2,), (1,)])
    rewritten_partitions = stream.table.root.glob("version=00000002-*/day=*")
    assert [folder.name for folder in rewritten_partitions] == ["day=2024-01-29"]


def test_late_update_does_not_restore_deleted_record(site):
    deletion = update("ann", AS_OF, "UNASSIGNED", delete=True)
    site.add(user_licenses=[license_row("Ann")], license_updates=[deletion])
    assert LicenseUpdates(site.run()).catch_up().isEmpty()
    site.add(license_updates=[update("ann", ago(days=1))])
    assert LicenseUpdates(site.run()).catch_up().isEmpty()
