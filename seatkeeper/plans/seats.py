"""Queries that measure the utilisation of paid seats."""

from pyspark.sql import DataFrame, SparkSession

from seatkeeper.operators import estimates, identities, seat_usage
from seatkeeper.operators.licenses import aggregate_seats
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings


def seat_utilization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count used, dormant and never-used licences by subscription and product, for renewals."""
    run = Run(spark, data_dir, settings)
    return seat_usage.compute_utilization(
        run.licenses(), run.products(), settings.cutoff
    )


def duplicate_seats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find users with seats in multiple subscriptions and identify which seat to keep."""
    run = Run(spark, data_dir, settings)
    return seat_usage.duplicate_seats(run.licenses(), run.service)


def dormancy_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the seats freed and users losing access for each threshold from 1 to 180 days."""
    run = Run(spark, data_dir, settings)
    return seat_usage.sweep_thresholds(run.licenses(), run.service, settings.as_of)


def approx_idle_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate percentiles of seat idle time per subscription."""
    run = Run(spark, data_dir, settings)
    seats = aggregate_seats(run.licenses(), run.service)
    return estimates.estimate_idle_percentiles(seats, settings.as_of)


def dormancy_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each seat's last login with its user's queries to find dormancy false positives."""
    run = Run(spark, data_dir, settings)
    return seat_usage.dormancy_reconciliation(
        run.licenses(), run.past_queries(), run.service, settings.cutoff
    )


def alias_protected_seats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find seats that appear unused only because the user is active under another email address."""
    run = Run(spark, data_dir, settings)
    return identities.alias_protected_seats(
        run.licenses(),
        run.tables["log_entries"],
        run.service,
        settings.cutoff,
        settings.as_of,
    )


def unlicensed_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find users who queried within the inactivity threshold but have no assigned licence."""
    run = Run(spark, data_dir, settings)
    return seat_usage.find_unlicensed_users(run.recent_queries(), run.licenses())


def license_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each monthly licence cohort still querying in each later month."""
    run = Run(spark, data_dir, settings)
    return seat_usage.compute_cohort_retention(
        run.licenses(), run.all_queries(), run.service
    )


def time_to_first_use(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time to first query and the first-week usage for each licence."""
    run = Run(spark, data_dir, settings)
    return seat_usage.time_to_first_use(
        run.licenses(), run.tables["log_entries"], run.service
    )
