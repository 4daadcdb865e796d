"""Queries that audit service usage and user prompts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatkeeper.jobs.audit import build_audit, backfill, export
from seatkeeper.operators import attribution, audit
from seatkeeper.operators.exclusive import match_one_to_one
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings

LAST_WEEK = Settings(hours_back=7 * 24)


def usage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the users active in the window with their licence and nearest prompt, latest first."""
    return audit.format_report(build_audit(Run(spark, data_dir, settings)))


def audit_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the usage audit's window and row count without reading prompts or licences."""
    run = Run(spark, data_dir, settings)
    entries = run.tables["log_entries"]
    return audit.summarise_window(
        entries, run.service, settings.window_start, settings.as_of
    )


def daily_audit_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the usage audit as a dated CSV and return its rows with the path and row count."""
    run = Run(spark, data_dir, settings)
    summary = export(run)
    return (
        run.outputs.reports.read([settings.as_of])
        .drop("report_time")
        .withColumn("export_path", F.lit(summary.export_path))
        .withColumn("row_count", F.lit(summary.row_count).cast("bigint"))
    )


def audit_report(
    spark: SparkSession, data_dir: str, settings: Settings = LAST_WEEK
) -> DataFrame:
    """Format the usage audit for display, with row numbers, reporting period and user count.

    Covers the last week by default.
    """
    rows = build_audit(Run(spark, data_dir, settings))
    return audit.format_for_display(rows, settings.window_start, settings.as_of)


def audit_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill all daily reports from the full log and return their rows with window bounds."""
    run = Run(spark, data_dir, settings)
    return audit.with_window_bounds(run.outputs.reports.read(backfill(run)))


def audit_archive_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the report archive and summarise each user's appearances in it."""
    run = Run(spark, data_dir, settings)
    backfill(run)
    return audit.summarise_archive(run.outputs.reports.read())


def event_level_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each query with its nearest prompt and the user's product."""
    run = Run(spark, data_dir, settings)
    return audit.event_level_audit(
        run.tables["log_entries"], run.license_details(), run.service
    )


def keyed_prompt_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each query to its engine's nearest prompt and count the candidates within tolerance."""
    run = Run(spark, data_dir, settings)
    tolerance_ms = run.service.prompt_tolerance_ms
    return attribution.match_by_engine(
        run.all_queries(), run.all_prompts(), tolerance_ms
    )


def exclusive_prompt_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match queries to prompts one-to-one, closest pairs first."""
    run = Run(spark, data_dir, settings)
    return match_one_to_one(
        run.all_queries(), run.all_prompts(), run.service.prompt_tolerance_ms
    )


def prompt_attribution_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the prompts that matching by time alone would attribute to multiple users."""
    run = Run(spark, data_dir, settings)
    tolerance_ms = run.service.prompt_tolerance_ms
    queries = run.all_queries()
    prompts = run.all_prompts()
    matches = attribution.match_by_time(
        queries, prompts, tolerance_ms, columns=["prompt_time"]
    )
    return attribution.with_prompt_id(attribution.find_conflicts(matches), prompts)
