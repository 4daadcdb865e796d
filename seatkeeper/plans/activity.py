"""Queries about user activity in the log."""

from pyspark.sql import DataFrame, SparkSession

from seatkeeper.jobs import logs
from seatkeeper.operators import activity, engagement, estimates, identities, scans
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings


def inactive_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return principals whose last logged call is older than the threshold, longest idle first."""
    run = Run(spark, data_dir, settings)
    return activity.inactive_users(
        run.call_history(), run.service, settings.cutoff.date()
    )


def inactivity_scan_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each scan's threshold, time and count, distinguishing failed scans from empty ones."""
    run = Run(spark, data_dir, settings)
    inactive = inactive_users(spark, data_dir, settings)
    return scans.build_scan_report(
        inactive, run.licenses(), run.subscriptions(), settings
    )


def user_last_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the time, method and age in days of each requested user's latest service call."""
    run = Run(spark, data_dir, settings)
    requested_users = run.requests("last_activity").select("request_id", "user_email")
    return activity.last_activity(requested_users, run.latest_calls(), settings.today)


def last_activity_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the log into the user activity table in monthly batches and return the table.

    The last batch is replayed to exercise idempotency.
    """
    run = Run(spark, data_dir, settings)
    batches = logs.backfill_activity(run)
    logs.upsert_activity(run, batches[-1])
    return logs.get_user_activity_table(run.outputs).read().drop("batch_counts")


def rolling_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return exact counts of daily, weekly, monthly and 45-day active users, and of new users."""
    return engagement.rolling_active_users(Run(spark, data_dir, settings).all_queries())


def approx_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store user sketches per day and engine, then use them to estimate monthly users per engine."""
    return estimates.estimate_active_users(
        logs.store_user_sketches(Run(spark, data_dir, settings))
    )


def user_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each user's queries to distinguish sustained use from one-off queries."""
    return engagement.user_sessions(Run(spark, data_dir, settings).all_queries())


def top_users_per_engine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each engine's top ten users and their share of queries, to detect shared accounts."""
    return engagement.top_users_per_engine(Run(spark, data_dir, settings).all_queries())


def inactivity_policy_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest six thresholds, reporting the activity gaps flagged and how often users returned."""
    return activity.backtest_thresholds(
        Run(spark, data_dir, settings).past_queries(), settings.as_of
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the email addresses that belong to the same user by following renames in the log."""
    run = Run(spark, data_dir, settings)
    return identities.identity_clusters(run.tables["log_entries"], run.service)
