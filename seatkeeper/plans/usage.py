"""Queries over the vendor's usage export."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatkeeper.jobs.usage import load_metrics
from seatkeeper.operators import logs, usage
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings


def daily_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return usage totals and peak seats per day, engine and data source, latest day first."""
    start_date = settings.today - timedelta(days=settings.days_back)
    return usage.daily_usage(
        Run(spark, data_dir, settings).tables["usage_metrics"], start_date
    )


def load_usage_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the export by day and summarise loaded and quarantined rows per day and verdict."""
    result = load_metrics(Run(spark, data_dir, settings))
    return (
        result.loaded.unionByName(result.refused, allowMissingColumns=True)
        .groupBy("usage_day", F.coalesce("reason", F.lit("loaded")).alias("verdict"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("search_count").alias("search_count"),
            F.sum("answer_count").alias("answer_count"),
        )
    )


def usage_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily query counts, seven-day totals and week-over-week growth per engine."""
    return usage.compute_trend(Run(spark, data_dir, settings).tables["usage_metrics"])


def monthly_usage_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum monthly usage by engine and data source with subtotals, for reports and chargeback."""
    return usage.compute_monthly_rollup(
        Run(spark, data_dir, settings).tables["usage_metrics"]
    )


def seat_shortage_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the date ranges in which an engine had no available seats."""
    return usage.find_shortage_periods(
        Run(spark, data_dir, settings).tables["usage_metrics"]
    )


def usage_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days on which an engine's query count was an outlier for that day of the week."""
    return usage.detect_anomalies(
        Run(spark, data_dir, settings).tables["usage_metrics"]
    )


def usage_log_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the vendor's metered queries with logged calls, per day and engine."""
    run = Run(spark, data_dir, settings)
    calls = logs.get_query_calls(run.tables["log_entries"], run.service)
    return usage.reconcile_with_logs(run.tables["usage_metrics"], calls)
