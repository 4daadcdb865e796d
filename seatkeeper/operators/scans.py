"""Report the result of each inactivity scan, including scans that found no inactive users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.identity import is_human_user
from seatkeeper.functions.text import null_if_empty
from seatkeeper.operators.licenses import (
    concat_listing_errors,
    is_assigned,
    with_holder,
)
from seatkeeper.operators.revocation import is_dormant
from seatkeeper.settings import Settings


def build_scan_report(
    inactive_users: DataFrame,
    licenses: DataFrame,
    subscriptions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build a report with one row for the log scan, one for all licences and one per subscription.

    A scan whose listing failed is ``incomplete`` if it still returned an assigned row and ``failed``
    otherwise, so it cannot be mistaken for a successful scan with no inactive users.
    """
    dormant = is_human_user(F.col("user_email"), settings.service) & is_dormant(
        settings.cutoff
    )
    count_conditions = {
        "assigned": is_assigned(),
        "inactive_count": is_assigned() & dormant,
    }
    license_counts = (
        with_holder(licenses)
        .groupBy("parent_resource")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    subscription_scans = license_counts.join(
        subscriptions, "parent_resource", "full"
    ).withColumns(
        {
            "scan_kind": F.lit("subscription"),
            "error_text": null_if_empty(F.col("list_error")),
        }
    )
    overall_scan = license_counts.agg(
        *(F.sum(name).alias(name) for name in count_conditions)
    ).withColumns(
        {
            "scan_kind": F.lit("licenses"),
            "error_text": concat_listing_errors(subscriptions),
        }
    )
    log_scan = inactive_users.agg(
        F.lit("log").alias("scan_kind"), F.count("*").alias("inactive_count")
    )

    status = (
        F.when(F.col("error_text").isNull(), "ok")
        .when(F.col("assigned") > 0, "incomplete")
        .otherwise("failed")
    )
    log_threshold = F.when(
        F.col("scan_kind") == "log", settings.cutoff.date().isoformat()
    )
    threshold = log_threshold.otherwise(settings.cutoff.isoformat())
    scans = subscription_scans.unionByName(overall_scan, allowMissingColumns=True)
    return scans.unionByName(log_scan, allowMissingColumns=True).select(
        "scan_kind",
        "parent_resource",
        status.alias("status"),
        F.zeroifnull("inactive_count").alias("inactive_count"),
        F.when(status != "failed", threshold).alias("threshold_date"),
        F.when(status != "failed", settings.as_of.isoformat()).alias("queried_at"),
        "error_text",
    )
