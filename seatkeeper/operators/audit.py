"""Usage audit: the users active in a time window, with their licence and latest prompt."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.times import (
    DASH,
    DAY,
    HOUR,
    MICROSECOND,
    NOT_AVAILABLE,
    REPORT_TIMESTAMP_FORMAT,
    next_report_time,
    format_report_date,
)
from seatkeeper.operators import logs as log_views
from seatkeeper.operators.attribution import (
    match_by_time,
    with_nearest_prompt,
    with_prompt_text,
)
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.ordering import assign_row_numbers
from seatkeeper.settings import Service
from seatkeeper.sources.schemas import REPORT_COLUMNS


def build_audit_rows(
    queries: DataFrame,
    prompts: DataFrame,
    license_details: DataFrame,
    service: Service,
    window_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one report row per caller, including its ``last_query_time``.

    ``license_details`` is the output of ``licenses.license_details``. If ``window_cols`` names
    columns of the queries and prompts, each combination of their values is audited separately.
    """
    latest_queries = queries.groupBy(*window_cols, "caller", "user_email").agg(
        F.max("log_time").alias("last_query_time")
    )
    matched = with_nearest_prompt(
        latest_queries,
        prompts,
        "last_query_time",
        service.prompt_tolerance_ms,
        window_cols,
    )
    # Each user has few rows here, so the join can reuse the partitioning of license_details.
    return (
        _with_defaults(matched.join(license_details, "user_email", "left"), service)
        .withColumn("last_used_date", format_report_date(F.col("last_query_time")))
        .select(*window_cols, *REPORT_COLUMNS, "last_query_time")
    )


def build_window_audit(
    logs: DataFrame,
    license_details: DataFrame,
    service: Service,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Build audit rows for one window with inclusive bounds. Prompts outside it never match."""
    window_logs = log_views.filter_by_time_range(logs, start, end)
    queries = log_views.get_user_queries(window_logs, service)
    prompts = log_views.get_prompts(window_logs, service)
    return build_audit_rows(queries, prompts, license_details, service)


def summarise_window(
    logs: DataFrame, service: Service, start: datetime, end: datetime
) -> DataFrame:
    """Return one row with the window's bounds, length in hours and audit row count."""
    queries = log_views.get_user_queries(
        log_views.filter_by_time_range(logs, start, end), service
    )
    return queries.agg(
        *_period_columns(start, end),
        F.lit((end - start) // HOUR).alias("hours_back"),
        F.count_distinct("caller").alias("row_count"),
    )


def build_daily_audits(
    logs: DataFrame,
    license_details: DataFrame,
    service: Service,
    report_hour: int,
    as_of: datetime,
) -> DataFrame:
    """Build audit rows, with ``window_end``, for every daily window that has ended by ``as_of``."""
    past_logs = log_views.filter_by_time_range(logs, None, as_of)

    def assign_closed_windows(df: DataFrame, time_col: str) -> DataFrame:
        return assign_daily_windows(df, time_col, report_hour).filter(
            F.col("window_end") <= as_of
        )

    queries = assign_closed_windows(
        log_views.get_user_queries(past_logs, service), "log_time"
    )
    prompts = assign_closed_windows(
        log_views.get_prompts(past_logs, service), "prompt_time"
    )
    return build_audit_rows(queries, prompts, license_details, service, ["window_end"])


def assign_daily_windows(df: DataFrame, time_col: str, report_hour: int) -> DataFrame:
    """Add ``window_end``. Bounds are inclusive, so a row on a boundary belongs to two windows."""
    event_time = F.col(time_col)
    window_ends = F.array(
        *(
            next_report_time(t, report_hour)
            for t in (event_time, event_time + MICROSECOND)
        )
    )
    return df.withColumn("window_end", F.explode(F.array_distinct(window_ends)))


def format_report(audit_rows: DataFrame) -> DataFrame:
    """Select the five report columns, sorted with the most recent activity first."""
    return audit_rows.orderBy(*_report_order()).select(*REPORT_COLUMNS)


def format_for_display(
    audit_rows: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Number the rows, replace missing values with dashes and add the period and user count.

    If there is no activity, a placeholder row numbered 0 still shows the period and count.
    """
    display_rows, row_count = assign_row_numbers(audit_rows, _report_order(), "line_no")
    display_rows = (
        display_rows.select("line_no", *REPORT_COLUMNS)
        .replace(NOT_AVAILABLE, DASH, "license_assigned_date")
        .replace("", DASH, "prompt")
    )
    if row_count == 0:
        placeholder = audit_rows.sparkSession.range(1).toDF("line_no")
        display_rows = display_rows.unionByName(placeholder, allowMissingColumns=True)
    active_users = F.lit(row_count).cast("bigint").alias("active_users")
    return display_rows.select("*", *_period_columns(start, end), active_users)


def event_level_audit(
    logs: DataFrame, license_details: DataFrame, service: Service
) -> DataFrame:
    """Return every query in the log with its nearest prompt and the user's licence type."""
    queries = log_views.get_user_queries(logs, service)
    prompts = log_views.get_prompts(logs, service)
    matched = match_by_time(
        queries, prompts, service.prompt_tolerance_ms, columns=["prompt_time"]
    )
    # Join the prompt text last to avoid shuffling it again by user.
    with_licenses = lookup_join(matched, license_details, ["user_email"])
    return _with_defaults(with_prompt_text(with_licenses, prompts), service).select(
        "insert_id",
        "user_email",
        "log_time",
        "prompt_id",
        "prompt",
        "distance_ms",
        "license_type",
    )


def with_window_bounds(archive: DataFrame) -> DataFrame:
    """Replace ``report_time`` with the start and end of each daily report's window."""
    end = F.col("report_time")
    bounds = (end - DAY).alias("window_start"), end.alias("window_end")
    return archive.select(*bounds, *REPORT_COLUMNS)


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Return each user's archived report count, first and last report times and prompt stats."""
    return archive.groupBy("user_email").agg(
        F.count_distinct("report_time").alias("report_count"),
        F.min("report_time").alias("first_report_time"),
        F.max("report_time").alias("last_report_time"),
        F.count_if(F.col("prompt") != "").alias("prompt_rows"),
        F.max(F.length("prompt")).alias("longest_prompt"),
    )


def _period_columns(start: datetime, end: datetime) -> list[Column]:
    bounds = {"window_start": start, "window_end": end}
    return [
        F.lit(bound.strftime(REPORT_TIMESTAMP_FORMAT)).alias(name)
        for name, bound in bounds.items()
    ]


def _report_order() -> list[Column]:
    return [F.desc("last_query_time"), F.asc("user_email")]


def _with_defaults(df: DataFrame, service: Service) -> DataFrame:
    """Fill missing licence details and prompts with the report's default values."""
    return df.withColumns(
        {
            "license_assigned_date": F.coalesce("assigned_date", F.lit(NOT_AVAILABLE)),
            "license_type": F.coalesce("license_type", F.lit(service.default_product)),
            "prompt": F.coalesce("prompt", F.lit("")),
        }
    )
