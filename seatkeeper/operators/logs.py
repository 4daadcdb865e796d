"""Extract service calls, user queries and prompts from the nested log.

These three views do not deduplicate redelivered entries: most consumers take a minimum or maximum,
so deduplication would only add a shuffle. They support both streaming and batch DataFrames.
"""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions import identity
from seatkeeper.functions.evaluation import prevent_pushdown
from seatkeeper.functions.json_values import with_json_scalar
from seatkeeper.functions.text import is_non_empty, strip
from seatkeeper.functions.times import next_report_time
from seatkeeper.settings import Service

SERVICE_NAME = "proto_payload.audit_log.service_name"
METHOD_NAME = "proto_payload.audit_log.method_name"
PRINCIPAL_EMAIL = "proto_payload.audit_log.authentication_info.principal_email"
PRINCIPAL_SUBJECT = "proto_payload.audit_log.authentication_info.principal_subject"


def filter_by_time_range(
    logs: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return entries between ``start`` (optional) and ``end``, inclusive.

    If the log is partitioned by ``log_date``, partitions outside the range are pruned.
    """

    def in_range(column: str, lower: object, upper: object) -> Column:
        return (
            F.col(column) <= upper
            if lower is None
            else F.col(column).between(lower, upper)
        )

    if "log_date" in logs.columns:
        start_date = None if start is None else F.to_date(F.lit(start))
        logs = logs.filter(in_range("log_date", start_date, F.to_date(F.lit(end))))
    return logs.filter(in_range("log_time", start, end))


def get_service_calls(logs: DataFrame, service: Service) -> DataFrame:
    """Return calls to the service for all callers and methods, with the audit fields flattened."""
    return logs.filter(F.col(SERVICE_NAME) == service.name).select(
        "insert_id",
        "log_time",
        "severity",
        "engine_id",
        METHOD_NAME,
        PRINCIPAL_EMAIL,
        PRINCIPAL_SUBJECT,
    )


def get_query_calls(logs: DataFrame, service: Service) -> DataFrame:
    """Return timestamped query calls, including those from service accounts and unknown callers."""
    is_query = reduce(
        operator.or_, map(F.col("method_name").contains, service.query_methods)
    )
    return get_service_calls(logs, service).filter(
        F.col("log_time").isNotNull() & is_query
    )


def get_user_queries(logs: DataFrame, service: Service) -> DataFrame:
    """Return queries by human users, with ``caller`` and its stripped form, ``user_email``."""
    caller = identity.caller_identity(
        F.col("principal_email"), F.col("principal_subject")
    )
    return (
        get_query_calls(logs, service)
        .withColumn("caller", caller)
        .withColumn("user_email", prevent_pushdown(strip(F.col("caller"))))
        .filter(identity.is_human_user(F.col("user_email"), service))
    )


def get_prompts(logs: DataFrame, service: Service) -> DataFrame:
    """Return the ID, time, engine and ``prompt`` of prompt log entries with a timestamp and text."""
    prompt_logs = logs.filter(
        (F.col("log_name") == service.prompt_log) & F.col("log_time").isNotNull()
    )
    parsed = with_json_scalar(
        prompt_logs, "prompt", F.col("json_payload"), service.prompt_path
    )
    return parsed.select(
        F.col("insert_id").alias("prompt_id"),
        F.col("log_time").alias("prompt_time"),
        "engine_id",
        prevent_pushdown(F.col("prompt")).alias("prompt"),
    ).filter(F.col("prompt").isNotNull())


def user_query_extract(logs: DataFrame, service: Service) -> DataFrame:
    """Build a flat, deduplicated table of user queries, with the source field of each identity."""
    source = F.when(F.col("principal_email").isNull(), "subject").otherwise("email")
    columns = ["insert_id", "log_time", "user_email", source.alias("identity_source")]
    return (
        get_user_queries(logs, service)
        .select(*columns, "method_name", "engine_id")
        .distinct()
    )


def prompt_extract(logs: DataFrame, service: Service) -> DataFrame:
    """Build a deduplicated table of prompt entries with their full text."""
    return (
        get_prompts(logs, service)
        .withColumnRenamed("prompt_id", "insert_id")
        .distinct()
    )


def build_quality_report(
    logs: DataFrame, service: Service, report_hour: int
) -> DataFrame:
    """Count entries with each data quality issue that affects the audit, by receive date and log."""
    is_service_call = F.col(SERVICE_NAME) == service.name
    in_prompt_log = F.col("log_name") == service.prompt_log
    missing_timestamp = F.col("log_time").isNull()
    user = strip(
        identity.caller_identity(F.col(PRINCIPAL_EMAIL), F.col(PRINCIPAL_SUBJECT))
    )
    quality_flags = {
        "untimed": missing_timestamp,
        "missed_audit": F.col("receive_time")
        > next_report_time(F.col("log_time"), report_hour),
        "anonymous_calls": is_service_call & ~is_non_empty(user),
        "machine_calls": is_service_call & identity.is_service_account(user, service),
        "unusable_prompts": in_prompt_log
        & (missing_timestamp | F.col("prompt").isNull()),
    }
    payload = F.when(in_prompt_log, F.col("json_payload"))
    # Reduce entries to flags before deduplicating to avoid shuffling payloads.
    entries = (
        with_json_scalar(logs, "prompt", payload, service.prompt_path)
        .withColumns({"receive_day": F.to_date("receive_time"), **quality_flags})
        .groupBy("receive_day", "log_name", "insert_id", *quality_flags)
        .agg(F.count("*").alias("deliveries"))
    )
    return entries.groupBy("receive_day", "log_name").agg(
        F.sum("deliveries").alias("row_count"),
        F.count("*").alias("entry_count"),
        *(F.count_if(flag).alias(flag) for flag in quality_flags),
    )
