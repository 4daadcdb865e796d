"""Jobs that build usage audits and publish them as CSV reports."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from seatkeeper.functions.times import REPORT_TIMESTAMP_FORMAT
from seatkeeper.operators import audit
from seatkeeper.operators.licenses import license_details
from seatkeeper.run import Run
from seatkeeper.sources.report_archive import report_path

AUDIT_INPUTS = ("log_entries", "user_licenses", "license_configs", "product_names")


@dataclass(frozen=True)
class AuditSummary:
    """An audit's window, row count and, if exported, its path relative to the output folder."""

    window_start: str
    window_end: str
    hours_back: int
    row_count: int
    export_path: str | None = None


def build_audit(run: Run, licenses_df: DataFrame | None = None) -> DataFrame:
    """Audit the window ending at ``as_of``, enriched with ``licenses_df`` or the run's licences."""
    settings = run.settings
    effective_licenses_df = run.licenses() if licenses_df is None else licenses_df
    details_df = license_details(effective_licenses_df, run.products())
    return audit.build_window_audit(
        run.tables["log_entries"],
        details_df,
        run.service,
        settings.window_start,
        settings.as_of,
    )


def summarise_audit(
    run: Run, audit_df: DataFrame, export_path: str | None = None
) -> AuditSummary:
    """Return an audit's window bounds and row count."""
    settings = run.settings
    start, end = (
        t.strftime(REPORT_TIMESTAMP_FORMAT)
        for t in (settings.window_start, settings.as_of)
    )
    return AuditSummary(start, end, settings.hours_back, audit_df.count(), export_path)


def export(run: Run, licenses_df: DataFrame | None = None) -> AuditSummary:
    """Publish the audit for ``as_of``, overwriting only that report, and summarise the output."""
    run.tables.check(*AUDIT_INPUTS)
    as_of = run.settings.as_of
    reports = run.outputs.reports
    reports.publish(as_of, audit.format_report(build_audit(run, licenses_df)))
    return summarise_audit(run, reports.read([as_of]), report_path(as_of))


def backfill(run: Run) -> list[datetime]:
    """Publish a report for every past daily window with activity, in a single log scan."""
    run.tables.check(*AUDIT_INPUTS)
    logs_df = run.tables["log_entries"]
    settings = run.settings
    audits_df = audit.build_daily_audits(
        logs_df,
        run.license_details(),
        run.service,
        settings.report_hour,
        settings.as_of,
    )
    return run.outputs.reports.publish_many(audits_df)
