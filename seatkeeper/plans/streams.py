"""Queries that run a stream over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings
from seatkeeper.streaming.activity import InactivityAlerts, LastActivity, UnlicensedUse
from seatkeeper.streaming.audit import IncrementalAudit
from seatkeeper.streaming.hourly import EngineActivity, PromptPairs
from seatkeeper.streaming.loads import DailyUsage, LicenseUpdates, LogIngest


def incremental_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish daily audit reports from the log stream and return the rows of all closed windows."""
    return IncrementalAudit(Run(spark, data_dir, settings)).catch_up()


def stream_log_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest raw log lines as a stream and return the stored entries and quarantined lines."""
    return LogIngest(Run(spark, data_dir, settings)).catch_up()


def stream_last_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each principal's latest call from the log stream."""
    return LastActivity(Run(spark, data_dir, settings)).catch_up()


def stream_inactivity_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return open and closed alerts from the log stream for inactivity exceeding the threshold."""
    return InactivityAlerts(Run(spark, data_dir, settings)).catch_up()


def stream_prompt_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match streaming queries to prompts logged close in time on the same engine."""
    return PromptPairs(Run(spark, data_dir, settings)).catch_up()


def stream_engine_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count hourly queries, distinct users and errors per engine from the log stream."""
    return EngineActivity(Run(spark, data_dir, settings)).catch_up()


def stream_unlicensed_use(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit one alert per day for each user who queries without an assigned licence."""
    return UnlicensedUse(Run(spark, data_dir, settings)).catch_up()


def stream_daily_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update daily usage totals incrementally as export rows arrive."""
    return DailyUsage(Run(spark, data_dir, settings)).catch_up()


def stream_license_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain licence records from a stream that may contain duplicate or out-of-order updates."""
    return LicenseUpdates(Run(spark, data_dir, settings)).catch_up()
