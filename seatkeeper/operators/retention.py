"""Aggregates preserved after log entries expire: counts and latest calls, but no text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.operators.logs import METHOD_NAME, PRINCIPAL_EMAIL, SERVICE_NAME
from seatkeeper.settings import Service


def retention_day() -> Column:
    """Return an entry's retention start date: the log date, falling back to the receive date."""
    return F.to_date(F.coalesce("log_time", "receive_time"))


def compute_principal_totals(entries: DataFrame, service: Service) -> DataFrame:
    """Compute the ``entries`` count and latest entry for each principal that called the service.

    Principals are not normalised. All other entries are grouped under a null ``user_email``.
    """
    principal = F.when(F.col(SERVICE_NAME) == service.name, F.col(PRINCIPAL_EMAIL))
    return combine_totals(
        entries.select(
            principal.alias("user_email"),
            F.lit(1).alias("entries"),
            F.col("log_time").alias("last_time"),
            F.col(METHOD_NAME).alias("last_method"),
        )
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Sum each principal's counts and keep the latest entry. Ties go to the greatest method name."""
    count_columns = [name for name in totals.columns if name.endswith("entries")]
    latest = F.max(F.struct("last_time", "last_method")).alias("latest")
    return (
        totals.groupBy("user_email")
        .agg(*(F.sum(name).alias(name) for name in count_columns), latest)
        .select("user_email", *count_columns, "latest.*")
    )


def build_retention_report(retained: DataFrame, expired: DataFrame) -> DataFrame:
    """Report retained and expired counts per principal, with the latest entry across both."""
    combined = retained.withColumnRenamed("entries", "kept_entries").unionByName(
        expired.withColumnRenamed("entries", "expired_entries"),
        allowMissingColumns=True,
    )
    return combine_totals(combined.fillna(0, ["kept_entries", "expired_entries"]))


def with_last_calls(
    entries: DataFrame, totals: DataFrame, service: Service
) -> DataFrame:
    """Append a synthetic log entry for each principal's latest call in ``totals``.

    This keeps last-activity results the same whether or not old log entries have been purged.
    """
    authentication_info = F.struct(F.col("user_email").alias("principal_email"))
    audit_log = F.struct(
        F.lit(service.name).alias("service_name"),
        F.col("last_method").alias("method_name"),
        authentication_info.alias("authentication_info"),
    )
    last_calls = totals.dropna(subset="user_email").select(
        F.col("last_time").alias("log_time"),
        F.struct(audit_log.alias("audit_log")).alias("proto_payload"),
    )
    return entries.unionByName(last_calls, allowMissingColumns=True)
