"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from seatkeeper.cli import main
from seatkeeper.plans import QUERIES
from tests.rows import (
    AS_OF,
    LABS,
    MAIN,
    ago,
    audit_log_entry,
    license_row,
    page,
    record,
    subscription,
)


@pytest.fixture
def seatkeeper(site, capsys):
    """Provide a CLI runner over a small dataset that checks the exit code and returns the output."""
    site.add(
        user_licenses=[
            license_row("ann", ago(days=10)),
            license_row("bo", parent=LABS),
        ],
        subscriptions=[subscription(LABS, "down", "locked")],
        log_entries=[
            audit_log_entry("ann", ago(hours=30)),
            audit_log_entry("cy", AS_OF, service="other.example"),
        ],
        license_pages=[page(MAIN, [record("new")])],
    )

    def run_cli(*arguments: str, code: int = 0) -> str:
        path_options = ["--data", str(site.data_dir), "--output", str(site.output_dir)]
        assert main([*arguments, *path_options, "--as-of", AS_OF.isoformat()]) == code
        captured = capsys.readouterr()
        return captured.err if code else captured.out

    return run_cli


def report(output: str) -> dict:
    return json.loads(output.splitlines()[-1])


def test_daily_run_reports_counts_and_export_path(seatkeeper):
    options = ["--inactivity-days", "7", "--hours-back", "48", "--run-id", "nightly"]
    expected = {
        "run_id": "nightly",
        "total_revoked": 1,
        "errors": {"locked": 1},
        "window_start": "01-28-2024 21:00:00 UTC",
        "row_count": 1,
        "export_path": "2024/01/30/21-00/usage_audit.csv",
    }
    assert report(seatkeeper("daily-run", *options)).items() >= expected.items()


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            ["revocation-cycle", "--dry-run"],
            {"run_id": "dry-2024-01-30", "dry_run": True},
        ),
        (["revoke", "ANN", "nobody"], {"revoked": 1, "refused": 1}),
        (["push-revocations"], {"pending": 1}),
        (["usage-audit"], {"hours_back": 24, "row_count": 0}),
        (["export-audit", "--hours-back", "31"], {"row_count": 1}),
        (["refresh-licenses"], {"license_rows": 2}),
        (
            ["register-log", "--dataset", "from_cli"],
            {"view": "all_logs", "is_new": True},
        ),
        (["forecast-seats"], {"days_compared": 0}),
    ],
)
def test_jobs_print_json_report(seatkeeper, arguments, expected):
    assert report(seatkeeper(*arguments)).items() >= expected.items()


def test_lookups_print_rows_and_source_errors(seatkeeper):
    for output in seatkeeper("status", "Ann"), seatkeeper(
        "roster", "--subscriptions", "labs"
    ):
        assert "ASSIGNED" in output
        assert [source["list_error"] for source in report(output)["source_errors"]] == [
            "down"
        ]
    assert "2024-01-29" in seatkeeper("last-activity", "ann")


def test_named_query_saves_results_with_custom_service_config(seatkeeper, tmp_path):
    config_path = tmp_path / "service.json"
    save_dir = tmp_path / "saved"
    config_path.write_text('{"name": "other.example"}')
    options = [
        "--service",
        str(config_path),
        "--save",
        str(save_dir),
        "--format",
        "json",
    ]
    seatkeeper("query", "user_query_extract", *options)
    lines = [
        line
        for part in save_dir.glob("*.json")
        for line in part.read_text().splitlines()
    ]
    assert [json.loads(line)["user_email"] for line in lines] == ["cy"]


def test_revocation_cycle_fails_with_source_errors_when_no_listing_is_available(
    site, capsys
):
    site.add(
        subscriptions=[subscription(LABS, "down")], user_licenses=[license_row("ann")]
    )
    path_options = ["--data", str(site.data_dir), "--output", str(site.output_dir)]
    assert main(["revocation-cycle", "--subscriptions", " labs,", *path_options]) == 1
    (source_error,) = report(capsys.readouterr().out)["source_errors"]
    assert (source_error["parent_resource"], source_error["list_error"]) == (
        LABS,
        "down",
    )


def test_lookups_reflect_earlier_revocations(seatkeeper):
    seatkeeper("revoke", "ann")
    assert "ASSIGNED" not in seatkeeper("status", "ann")


def test_stream_materializes_table_for_stored_lookups(seatkeeper):
    assert "nothing has been written" in seatkeeper(
        "last-activity", "ann", "--stored", code=2
    )
    assert "ann" in seatkeeper("stream", "last_activity")
    missing_log_options = ["--table", "log_entries=/nowhere"]
    assert "2024-01-29" in seatkeeper(
        "last-activity", "ann", "--stored", *missing_log_options
    )


def test_invalid_settings_exit_with_error_message(seatkeeper, site):
    assert "at least 1" in seatkeeper("daily-run", "--inactivity-days", "0", code=2)
    assert "at least one subscription" in seatkeeper("roster", code=2)
    assert "log_entries" in seatkeeper(
        "daily-run", "--table", "log_entries=/nowhere", code=2
    )
    assert not site.output_dir.exists()


def test_list_command_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_docs_include_every_query_with_its_docstring_summary():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in query_docs
