"""Tests for log and usage export ingestion."""

import shutil
from datetime import date

import pytest

from seatkeeper.jobs import logs
from seatkeeper.jobs.usage import load_metrics
from tests.comparing import assert_same_rows
from tests.rows import AS_OF, Site, ago, audit_log_entry, export_line, metric
from tests.stopping import stopped_before


def test_invalid_lines_are_quarantined_with_raw_text_and_reason(site):
    # All but the last two lines are intentionally invalid.
    cases = [
        (export_line('{"insert_id":"cut off'), "malformed"),
        (export_line("[{}]"), "malformed"),
        (export_line(export_line()["line_text"] * 2), "malformed"),
        (export_line() | {"line_text": None}, "malformed"),
        (export_line(insert_id=None, INSERT_ID="a"), "missing_field"),
        (export_line(insert_id="a", log_time="31/01/2024 10:00"), "bad_time"),
        (export_line(insert_id="a", log_time=None, labels={"unknown": 1}), "loaded"),
        (export_line(insert_id="a"), "repeat"),
    ]
    run = site.add(log_export_lines=[line for line, _ in cases]).run()
    result_df = logs.ingest_export(run).select("line_id", "verdict")
    assert_same_rows(result_df, [(line["line_id"], verdict) for line, verdict in cases])
    assert_same_rows(
        run.outputs.log.read().select("insert_id", "log_date"), [("a", None)]
    )
    quarantine = run.outputs.quarantine("log_export_lines")
    assert_same_rows(
        quarantine.read(
            "line_id bigint, file_name string, line_text string, reason string"
        ),
        [(*line.values(), verdict) for line, verdict in cases[:-2]],
    )


def test_merge_inserts_only_new_entries_and_recovers_from_crash(site):
    existing_entry = audit_log_entry("ann", ago(days=3), insert_id="known")
    site.add(
        log_entries=[existing_entry, existing_entry],
        log_export_lines=[
            export_line(insert_id="known"),
            export_line(insert_id="late", log_time="2023-12-01T23:30:00-01:00"),
        ],
    )
    with stopped_before("quarantine"):
        logs.merge_export(site.run())
    files_before = sorted((site.output_dir / "log").rglob("*.parquet"))
    for run_id in (None, "another"):
        merged_df = logs.merge_export(site.run(run_id=run_id)).select(
            "insert_id", "log_date"
        )
        assert_same_rows(
            merged_df, [("known", date(2024, 1, 27)), ("late", date(2023, 12, 2))]
        )
    assert sorted((site.output_dir / "log").rglob("*.parquet")) == files_before


def test_ingest_ignores_uncommitted_task_output_from_killed_job(site, tmp_path):
    lines = [export_line(insert_id="once")]
    scratch_site = Site(site.spark, tmp_path / "killed").add(log_export_lines=lines)
    logs.ingest_export(scratch_site.run())
    # Hadoop stages a completed task's files here until the job commits.
    staging_dir = site.output_dir / "log" / "_temporary" / "0" / "task_1_0001_m_000000"
    shutil.copytree(scratch_site.output_dir / "log", staging_dir)
    run = site.add(log_export_lines=lines).run()
    logs.ingest_export(run)
    assert_same_rows(run.outputs.log.read().select("insert_id"), [("once",)])


def test_merge_stores_existing_log_when_export_was_ingested_first(site):
    entries = [
        audit_log_entry("ann", AS_OF, insert_id=entry_id)
        for entry_id in ("both", "old")
    ]
    site.add(log_entries=entries, log_export_lines=[export_line(insert_id="both")])
    logs.ingest_export(site.run())
    assert_same_rows(
        logs.merge_export(site.run()).select("insert_id"), [("both",), ("old",)]
    )


@pytest.mark.parametrize("faithful", [False, True])
def test_merge_prunes_unrelated_date_partitions(site, faithful):
    lines = [
        export_line(insert_id="timed"),
        export_line(insert_id="untimed", log_time=None),
    ]
    site.add(log_entries=[audit_log_entry("ann", ago(days=3))], log_export_lines=lines)
    logs.merge_export(site.run())
    # Corrupt an unrelated date partition to verify that it is not read.
    for file in (site.output_dir / "log" / "log_date=2024-01-27").glob("*.parquet"):
        file.write_text("not Parquet")
    site.add(log_export_lines=[export_line(insert_id="new")])
    merged_df = logs.merge_export(site.run(faithful_redeliveries=faithful))
    readable_df = merged_df.filter(
        "log_date IS DISTINCT FROM DATE '2024-01-27'"
    ).select("insert_id")
    assert_same_rows(readable_df, [("timed",), ("untimed",), ("new",)])


def test_registered_log_includes_new_partitions_and_works_as_audit_source(site):
    site.add(
        log_entries=[audit_log_entry("ann", AS_OF), audit_log_entry("bo", None)],
        log_export_lines=[export_line()],
    )
    assert logs.register(site.run(), "ops_logs", "everything").is_new
    logs.ingest_export(site.run())
    dates_df = site.spark.table("ops_logs.everything").select("log_date")
    assert_same_rows(dates_df, [(None,), (date(2024, 1, 30),), (date(2024, 1, 31),)])
    assert not logs.register(site.run(), "ops_logs", "everything").is_new
    catalog_locations = {"log_entries": "catalog:ops_logs.everything"}
    assert site.rows("usage_audit", "user_email", locations=catalog_locations) == [
        ("ann",)
    ]


@pytest.mark.parametrize("first", ["register", "merge"])
def test_register_and_merge_are_order_independent(site, first):
    entry = audit_log_entry("ann", AS_OF, insert_id="old")
    lines = [export_line(insert_id="old"), export_line(insert_id="new", log_time=None)]
    site.add(log_entries=[entry, entry], log_export_lines=lines)
    dataset = f"{first}_first"
    jobs = {
        "register": lambda run: logs.register(run, dataset),
        "merge": logs.merge_export,
    }
    for job in (jobs.pop(first), *jobs.values()):
        job(site.run())
    assert_same_rows(
        site.run().outputs.log.read().select("insert_id"), [("old",), ("new",)]
    )
    view_df = site.spark.table(f"{dataset}.all_logs").select("insert_id")
    assert_same_rows(view_df, [("old",), ("old",), ("new",)])


def test_activity_upsert_includes_entries_added_behind_high_water_mark(site):
    def get_query_counts():
        columns = ("user_email", "query_count")
        output_dir = str(site.output_dir)
        return dict(site.rows("last_activity_upsert", *columns, output_dir=output_dir))

    entry = audit_log_entry("ann", AS_OF)
    site.add(log_entries=[entry, audit_log_entry("ann", ago(days=40))])
    assert get_query_counts() == {"ann": 2}
    site.add(
        log_entries=[
            entry,
            audit_log_entry("ann", ago(seconds=1)),
            audit_log_entry("bo", AS_OF),
        ]
    )
    assert get_query_counts() == {"ann": 3, "bo": 1}


def test_rerun_rebuilds_sketches_only_for_changed_partitions(site):
    site.add(
        log_entries=[audit_log_entry("ann", AS_OF), audit_log_entry("ann", ago(days=1))]
    )
    logs.store_user_sketches(site.run())
    sketches_df = logs.store_user_sketches(
        site.add(log_entries=[audit_log_entry("bo", AS_OF)]).run()
    )
    assert_same_rows(sketches_df.select("query_count"), [(1,), (2,)])
    rebuilt_partitions = site.output_dir.glob(
        "user_sketches/version=00000002-*/activity_day=*"
    )
    assert [partition.name for partition in rebuilt_partitions] == [
        "activity_day=2024-01-30"
    ]


def test_register_rejects_name_used_by_another_log(spark, tmp_path):
    logs.register(Site(spark, tmp_path / "one").run(), "taken")
    with pytest.raises(ValueError, match="already names"):
        logs.register(Site(spark, tmp_path / "two").run(), "taken")


def test_invalid_usage_rows_are_quarantined_unchanged(site):
    cases = [
        (metric(None, -1.0), "no_date"),
        (metric("2024-01-32", 1.0), "bad_date"),
        (metric("2024-01-05", float("nan"), answer_count=1.0), "bad_measure"),
        (metric("2024-01-05", 2.0, seats_claimed=float("inf")), "bad_measure"),
        (metric("2024-01-05", -3.0), "bad_measure"),
    ]
    site.add(
        usage_metrics=[row for row, _ in cases] + [metric("2024-01-05", engine=None)]
    )
    result = load_metrics(site.run())
    assert_same_rows(
        result.loaded.select("usage_day", "engine_id"), [(date(2024, 1, 5), None)]
    )
    assert_same_rows(
        result.refused.select("usage_date", "search_count", "reason"),
        [(row["usage_date"], row["search_count"], reason) for row, reason in cases],
    )


def test_usage_load_overwrites_only_dates_present_in_export(site, tmp_path):
    site.add(usage_metrics=[metric(f"2024-01-0{day}", 1.0) for day in (1, 1, 2, 3)])
    load_metrics(site.run())
    load_metrics(site.run(run_id="again"))
    corrected_site = Site(site.spark, tmp_path / "corrected")
    corrected_site.add(
        usage_metrics=[metric("2024-01-02", 5.0), metric("2024-01-03", -1.0)]
    )
    run = site.run(
        locations={
            "usage_metrics": str(corrected_site.data_dir / "usage_metrics.parquet")
        }
    )
    load_metrics(run)
    stored_df = run.outputs.usage_metrics.read().selectExpr(
        "day(usage_day)", "search_count"
    )
    assert_same_rows(stored_df, [(1, 1.0), (1, 1.0), (2, 5.0)])


def test_daily_usage_sorts_latest_first_and_has_no_upper_date_bound(site):
    days = ["2024-01-22", "2024-01-23", "2024-01-23", "2024-03-01", "pending"]
    site.add(usage_metrics=[metric(day, 2.0, seats_claimed=5.0) for day in days])
    columns = ("usage_day", "search_count", "answer_count", "seats_claimed")
    assert site.rows("daily_usage", *columns, days_back=7) == [
        (date(2024, 3, 1), 2.0, None, 5.0),
        (date(2024, 1, 23), 4.0, None, 5.0),
    ]
