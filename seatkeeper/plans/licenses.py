"""Queries that look up, load and maintain licences."""

from pyspark.sql import DataFrame, SparkSession

from seatkeeper.jobs.licenses import (
    apply_updates,
    ingest_listing,
    list_assigned_licenses,
    look_up_status,
    refresh_snapshot,
)
from seatkeeper.operators import licenses, listings, products, updates
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings


def license_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each requested user's licence status, assuming every subscription is readable."""
    run = Run(spark, data_dir, settings)
    requested_users = run.requests("status").select("request_id", "user_email")
    return licenses.license_status(requested_users, run.licenses()).drop("error_text")


def license_status_failed_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return licence status, distinguishing 'unknown' (a listing failed) from 'not found'."""
    run = Run(spark, data_dir, settings)
    return look_up_status(
        run, run.requests("status").select("request_id", "user_email")
    ).rows


def licensed_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all assigned licences.

    Filter with ``Settings.subscriptions``. Use ``list_assigned_licenses`` to also get source errors.
    """
    return list_assigned_licenses(Run(spark, data_dir, settings)).rows


def license_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format the roster for display, numbered by latest use, with dash placeholders and a total."""
    return licenses.build_roster_report(Run(spark, data_dir, settings).licenses())


def license_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one licence description per holder, as used by the audit."""
    return Run(spark, data_dir, settings).license_details()


def license_product_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each licence configuration in use with its product name and the matching rule."""
    run = Run(spark, data_dir, settings)
    return products.get_configs_in_use(run.licenses(), run.products())


def license_source_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each subscription's contribution to the listing, to detect an incomplete roster."""
    run = Run(spark, data_dir, settings)
    return licenses.build_source_report(run.licenses(), run.subscriptions())


def ingest_license_listing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest raw listing pages and return the licence table with each record's source and order."""
    return ingest_listing(Run(spark, data_dir, settings)).rows.drop("row_order")


def refresh_license_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the licence snapshot from a new listing, skipping subscriptions that failed to list."""
    return refresh_snapshot(Run(spark, data_dir, settings)).rows.drop(
        *licenses.SCAN_ORDER
    )


def license_listing_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the changes between consecutive listings for fully listed subscriptions."""
    run = Run(spark, data_dir, settings)
    return listings.diff_listing(run.licenses(), run.tables["license_pages"])


def apply_license_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge pending inserts, updates and deletes, and return the remaining licence records."""
    return apply_updates(Run(spark, data_dir, settings))


def license_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each licence's SCD Type 2 history from the listing and subsequent updates."""
    run = Run(spark, data_dir, settings)
    return updates.build_version_history(run.licenses(), run.tables["license_updates"])
