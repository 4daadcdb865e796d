"""Tests for the usage audit and its CSV reports."""

import csv
from datetime import datetime

from seatkeeper.jobs import audit
from tests.comparing import assert_same_rows
from tests.rows import (
    AS_OF,
    LABS,
    SUGGEST,
    TICK,
    ago,
    audit_log_entry,
    license_row,
    prompt,
)

HEADER = [
    "user_email",
    "license_assigned_date",
    "license_type",
    "last_used_date",
    "prompt",
]
REPORT = "2024/01/30/21-00/usage_audit.csv"


def read_report(site, path=REPORT) -> list[list[str]]:
    """Read a report's data rows with Python's CSV reader, checking each part file's header."""
    rows = []
    part_files = sorted((site.output_dir / path).glob("*.csv"))
    assert part_files
    for part_file in part_files:
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == HEADER
        rows += data_rows
    return rows


def test_audit_includes_window_bounds_and_sorts_latest_first(site):
    site.add(
        log_entries=[
            audit_log_entry("too-early", ago(hours=24) - TICK),
            audit_log_entry("at-start", ago(hours=24)),
            audit_log_entry("at-end", AS_OF),
            audit_log_entry("too-late", AS_OF + TICK),
            audit_log_entry("no-query", ago(hours=1), SUGGEST),
        ]
    )
    assert site.rows("usage_audit") == [
        ("at-end", "N/A", "Assist Enterprise", "01-30-2024", ""),
        ("at-start", "N/A", "Assist Enterprise", "01-29-2024", ""),
    ]
    assert len(site.rows("usage_audit", hours_back=168)) == 3


def test_callers_are_resolved_and_joined_to_their_last_license_row(site):
    site.add(
        log_entries=[
            audit_log_entry("Ann", ago(hours=1)),
            audit_log_entry("ann", ago(hours=2)),
            audit_log_entry(" ann", ago(hours=3)),
            audit_log_entry(None, ago(hours=4), subject="p/subject/Bo"),
            audit_log_entry("", ago(hours=5), subject="p/subject/cy"),
            audit_log_entry("BOT@a.ServiceAccount.example ", ago(hours=6)),
        ],
        user_licenses=[
            license_row(
                "ANN", parent=LABS, state="UNASSIGNED", config="c/team_plan-2x"
            ),
            license_row("ann", created=datetime(2023, 5, 1)),
            license_row("bo", created=datetime(2024, 1, 15)),
        ],
    )
    assert site.rows("usage_audit", *HEADER[:3]) == [
        ("ann", "N/A", "Team Plan 2X"),
        ("ann", "N/A", "Team Plan 2X"),
        ("bo", "01-15-2024", "Assist Enterprise"),
    ]


def test_prompt_matches_only_under_thirty_seconds_apart_and_inside_window(site):
    site.add(
        log_entries=[
            audit_log_entry("edge", AS_OF),
            prompt("outside", ago(seconds=-1)),
            audit_log_entry("near", ago(hours=1)),
            prompt("just in reach", ago(hours=1, seconds=30) + TICK),
            audit_log_entry("far", ago(hours=2)),
            prompt("out of reach", ago(hours=2, seconds=30)),
            audit_log_entry("tie", ago(hours=3)),
            prompt("earlier", ago(hours=3, seconds=5) - 999 * TICK),
            prompt("closer by microseconds", ago(hours=3, seconds=-5)),
        ]
    )
    expected = {"edge": "", "near": "just in reach", "far": "", "tie": "earlier"}
    assert dict(site.rows("usage_audit", "user_email", "prompt")) == expected


def test_csv_report_round_trips_edge_case_values(site):
    # Synthetic prompts that cover CSV writer edge cases.
    texts = [
        'a,"b"',
        '"',
        "x\\",
        '\\"',
        "1\r\n2\r3\n",
        "  spaced ",
        "#",
        "日本語 🙂",
        "\0",
        "",
    ]
    texts += ["null", ",".join(HEADER), "long " * 20_000]
    entries = [audit_log_entry(f"u{n}", ago(minutes=n)) for n in range(len(texts))]
    entries += [prompt(text, ago(minutes=n)) for n, text in enumerate(texts)]
    run = site.add(log_entries=entries).run()
    assert audit.export(run) == audit.AuditSummary(
        "01-29-2024 21:00:00 UTC", "01-30-2024 21:00:00 UTC", 24, len(texts), REPORT
    )
    assert [row[4] for row in read_report(site)] == texts
    assert_same_rows(run.outputs.reports.read().drop("report_time"), read_report(site))


def test_empty_audit_includes_header_and_period(site):
    assert audit.export(site.run()).row_count == 0
    assert read_report(site) == []
    period = ("01-23-2024 21:00:00 UTC", "01-30-2024 21:00:00 UTC")
    assert site.rows("audit_report") == [(0, None, None, None, None, None, *period, 0)]


def test_event_level_audit_handles_nulls_and_duplicate_ids(site):
    assert site.rows("event_level_audit") == []
    query_time, null_id_time, null_text_time = (ago(hours=hours) for hours in range(3))
    # These users and prompts are synthetic test data.
    entries = [
        audit_log_entry("ann", query_time, insert_id="q1"),
        audit_log_entry("bo", query_time, insert_id="q1"),
        audit_log_entry("ann", null_id_time, insert_id=None),
        audit_log_entry("ann", null_text_time, insert_id="q2"),
        audit_log_entry("ann", None),
        audit_log_entry(None, query_time),
        prompt("why", query_time - 2_500 * TICK, insert_id="p1"),
        prompt("how", null_id_time, insert_id=None),
        prompt(None, null_text_time),
        prompt("when", None),
    ]
    licenses = [
        license_row("Ann", config="configs/gold"),
        license_row(None, config="configs/tin"),
    ]
    assert_same_rows(
        site.add(log_entries=entries * 2, user_licenses=licenses * 2).query(
            "event_level_audit"
        ),
        [
            ("q1", "ann", query_time, "p1", "why", 2, "Gold"),
            ("q1", "bo", query_time, "p1", "why", 2, "Assist Enterprise"),
            (None, "ann", null_id_time, None, "how", 0, "Gold"),
            ("q2", "ann", null_text_time, None, "", None, "Gold"),
        ],
    )


def test_report_drops_extra_columns_and_leaves_missing_columns_empty(site):
    run = site.run()
    df = site.spark.createDataFrame([("ann", "x")], "user_email string, extra string")
    run.outputs.reports.publish(run.settings.as_of, df)
    assert read_report(site) == [["ann", "", "", "", ""]]


def test_reruns_overwrite_only_their_own_reports(site):
    previous_report = "2024/01/29/21-00/usage_audit.csv"
    site.add(
        log_entries=[
            audit_log_entry("on-the-hour", ago(days=1)),
            audit_log_entry("ann", ago(hours=1)),
        ]
    )
    for _ in range(2):
        assert len(audit.backfill(site.run())) == 2
    assert [row[0] for row in read_report(site)] == ["ann", "on-the-hour"]
    files_before = sorted((site.output_dir / previous_report).iterdir())

    audit.export(site.add(log_entries=[audit_log_entry("bo", AS_OF)]).run())
    assert [row[0] for row in read_report(site)] == ["bo", "ann", "on-the-hour"]
    assert [row[0] for row in read_report(site, previous_report)] == ["on-the-hour"]
    assert sorted((site.output_dir / previous_report).iterdir()) == files_before
    assert site.run().outputs.reports.read().count() == 4
