"""Queries that ingest the log, flatten it and measure its data quality."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatkeeper.jobs.logs import (
    DEFAULT_DATASET,
    expire_log,
    ingest_export,
    merge_export,
    register,
)
from seatkeeper.operators import estimates, logs, retention
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings
from seatkeeper.sources.log_store import INITIAL_LOAD


def register_log_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the log partitioned by day, register it and summarise the view by date and log name.

    Registration runs twice to exercise idempotency. The dataset name is derived from the output
    directory, so logs in different directories do not collide.
    """
    run = Run(spark, data_dir, settings)
    dataset = f"{DEFAULT_DATASET}_{zlib.crc32(run.outputs.root.path.encode()):08x}"
    register(run, dataset)
    registered = register(run, dataset)
    return (
        spark.table(f"{registered.dataset}.{registered.view}")
        .groupBy("log_date", "log_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(logs.SERVICE_NAME) == run.service.name).alias(
                "service_rows"
            ),
            F.count("json_payload").alias("payload_rows"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
    )


def ingest_log_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest raw JSON log lines, quarantine invalid ones and return each line's status."""
    return ingest_export(Run(spark, data_dir, settings))


def merge_log_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge exported entries into the stored log and return daily counts before and after.

    The merge runs twice to exercise idempotency.
    """
    run = Run(spark, data_dir, settings)
    merge_export(run)
    stored = merge_export(run)
    is_initial_load = F.col("load_id") == INITIAL_LOAD
    return stored.groupBy("log_date").agg(
        F.count_if(is_initial_load).alias("entries_before"),
        F.count_if(~is_initial_load).alias("entries_added"),
        F.count("*").alias("entries_after"),
        F.max("receive_time").alias("last_receive_time"),
    )


def expire_log_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expire old log entries and return each principal's resulting counts and latest entry.

    Expiry runs twice to exercise idempotency. Expired entries are aggregated and their files are
    no longer referenced, but no file is deleted.
    """
    run = Run(spark, data_dir, settings)
    expire_log(run)
    expire_log(run)
    retention_store = run.outputs.log_retention
    retained_totals = retention.compute_principal_totals(
        retention_store.kept(), run.service
    )
    return retention.build_retention_report(retained_totals, retention_store.totals())


def log_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily data quality metrics for the log.

    Covers entries that are redelivered, missing a timestamp, anonymous, malformed or late.
    """
    run = Run(spark, data_dir, settings)
    return logs.build_quality_report(
        run.tables["log_entries"], run.service, settings.report_hour
    )


def approx_arrival_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate percentiles of arrival lag for each day's entries."""
    return estimates.estimate_arrival_lag(
        Run(spark, data_dir, settings).tables["log_entries"]
    )


def user_query_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return user queries as a flat table with resolved identities."""
    run = Run(spark, data_dir, settings)
    return logs.user_query_extract(run.tables["log_entries"], run.service)


def prompt_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the submitted text of every prompt."""
    run = Run(spark, data_dir, settings)
    return logs.prompt_extract(run.tables["log_entries"], run.service)


def approx_frequent_prompts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the most frequent prompts and return them with their counts."""
    return estimates.estimate_frequent_prompts(
        Run(spark, data_dir, settings).all_prompts()
    )
