"""Usage metrics for paid seats. ``queries`` is always the output of ``logs.get_user_queries``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.functions.times import DAY, MICROSECOND, SECOND, elapsed
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.licenses import (
    SCAN_ORDER,
    SEAT_KEY,
    is_assigned,
    get_seat_rows,
    aggregate_seats,
    filter_unlicensed,
    with_holder,
)
from seatkeeper.operators.logs import get_user_queries
from seatkeeper.operators.products import ProductCatalog
from seatkeeper.operators.timeline import with_adjacent_queries
from seatkeeper.settings import Service


def compute_utilization(
    licenses: DataFrame, products: ProductCatalog, cutoff: datetime
) -> DataFrame:
    """Count in-use, dormant and never-used assigned rows by subscription and product, with subtotals."""
    login = F.col("last_login_time")
    categories = {
        "never_used": login.isNull(),
        "dormant": login < cutoff,
        "in_use": login >= cutoff,
    }
    grain = F.lit(["both", "subscription", "product", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        products.resolve(with_holder(licenses.filter(is_assigned())))
        .cube("parent_resource", "license_type")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("license_rows"),
            F.count_distinct("user_email").alias("holder_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in categories.items()
            ),
        )
        .select(
            "grain",
            "parent_resource",
            "license_type",
            "license_rows",
            "holder_count",
            *categories,
            (F.col("in_use") / F.col("license_rows")).alias("used_share"),
        )
    )


def duplicate_seats(licenses: DataFrame, service: Service) -> DataFrame:
    """Find users with seats in multiple subscriptions and pick the most recently used one to keep.

    ``removes_kept_seat`` warns that revoking by user, which targets the first seat in scan order,
    would remove that seat. Each holder's array has at most one element per subscription.
    """
    seats = (
        get_seat_rows(licenses, service)
        .groupBy(*SEAT_KEY)
        .agg(
            F.max("last_login_time").alias("login"),
            F.min(F.struct(*SCAN_ORDER)).alias("place"),
        )
    )
    recency_key = F.struct(
        F.isnull("login"), -F.unix_micros("login"), "parent_resource"
    )
    return (
        seats.groupBy("user_email")
        .agg(
            F.count("*").alias("seat_count"),
            F.min_by("parent_resource", recency_key).alias("keep_resource"),
            F.array_sort(F.collect_list("parent_resource")).alias("resources"),
            F.min_by("parent_resource", "place").alias("first_resource"),
        )
        .filter(F.col("seat_count") > 1)
        .select(
            "user_email",
            "seat_count",
            "keep_resource",
            F.array_remove("resources", F.col("keep_resource")).alias(
                "spare_resources"
            ),
            "first_resource",
            (F.col("first_resource") == F.col("keep_resource")).alias(
                "removes_kept_seat"
            ),
        )
    )


def sweep_thresholds(
    licenses: DataFrame, service: Service, as_of: datetime, max_days: int = 180
) -> DataFrame:
    """Count seats freed, users affected and users losing all seats at thresholds 1 to ``max_days``.

    Seats are bucketed by the largest threshold at which they are dormant, so only that small
    histogram is replicated per threshold.
    """
    idle_days = elapsed(F.col("last_login_time") + MICROSECOND, F.lit(as_of), DAY)
    clamped_days = F.greatest(F.least(idle_days, F.lit(max_days)), F.lit(0))
    seats = aggregate_seats(licenses, service).select(
        "user_email", clamped_days.alias("days")
    )
    holders = seats.groupBy("user_email").agg(
        F.max("days").alias("holders_affected"),
        F.min("days").alias("holders_losing_all"),
    )
    measures = ["dormant_seats", "holders_affected", "holders_losing_all"]
    histogram = (
        holders.unpivot([], measures[1:], "measure", "days")
        .unionByName(seats.select(F.lit(measures[0]).alias("measure"), "days"))
        .groupBy("measure", "days")
        .count()
    )

    def sum_counts(measure: str, min_days: Column) -> Column:
        condition = (F.col("measure") == measure) & (F.col("days") >= min_days)
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    threshold = F.col("threshold_days")
    # The placeholder row keeps every threshold in the result when there are no seats.
    placeholder = licenses.sparkSession.range(1).select(F.lit(0).alias("count"))
    return (
        histogram.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("threshold_days", F.explode(F.sequence(F.lit(1), F.lit(max_days))))
        .groupBy(threshold)
        .agg(
            *(sum_counts(measure, threshold).alias(measure) for measure in measures),
            sum_counts("dormant_seats", F.lit(0)).alias("all_seats"),
        )
        .withColumn("dormant_share", F.try_divide("dormant_seats", "all_seats"))
        .drop("all_seats")
    )


def get_last_query_times(queries: DataFrame) -> DataFrame:
    """Return each user's ``last_query_time``."""
    return queries.groupBy("user_email").agg(F.max("log_time").alias("last_query_time"))


def dormancy_reconciliation(
    licenses: DataFrame, queries: DataFrame, service: Service, cutoff: datetime
) -> DataFrame:
    """Classify each seat by whether its login, its holder's queries, both or neither are recent."""
    logged_in = F.col("last_login_time") >= cutoff
    queried = F.col("last_query_time") >= cutoff
    activity_status = (
        F.when(logged_in & queried, "active")
        .when(logged_in, "login_only")
        .when(queried, "queries_only")
        .otherwise("dormant")
    )
    return (
        aggregate_seats(licenses, service)
        .join(get_last_query_times(queries), "user_email", "left")
        .select(
            *SEAT_KEY,
            "last_login_time",
            "last_query_time",
            activity_status.alias("verdict"),
        )
    )


def find_unlicensed_users(queries: DataFrame, licenses: DataFrame) -> DataFrame:
    """Find users in ``queries`` who have no assigned licence, with their usage metrics."""
    usage = (
        queries.groupBy("user_email", F.to_date("log_time"))
        .agg(
            F.count_distinct("insert_id").alias("queries"),
            F.max("log_time").alias("last"),
        )
        .groupBy("user_email")
        .agg(
            F.sum("queries").alias("query_count"),
            F.count("*").alias("active_days"),
            F.max("last").alias("last_query_time"),
        )
    )
    return filter_unlicensed(usage, licenses).select(
        "user_email", "state", "query_count", "active_days", "last_query_time"
    )


def compute_cohort_retention(
    licenses: DataFrame, queries: DataFrame, service: Service
) -> DataFrame:
    """Group users by first licence month and compute the share who queried in each month since."""
    user_cohorts = (
        get_seat_rows(licenses, service)
        .filter(F.col("create_time").isNotNull())
        .groupBy("user_email")
        .agg(F.trunc(F.min("create_time"), "month").alias("cohort_month"))
    )
    month = F.trunc("log_time", "month").alias("activity_month")
    user_months = queries.select("user_email", month).distinct()
    # Keep users without a cohort under a null key so their months still count as activity months.
    active_counts = session.checkpoint(
        user_months.join(user_cohorts, "user_email", "left")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("active_holders"))
    )
    activity_months = active_counts.agg(F.collect_set("activity_month")).scalar()
    return (
        user_cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("months", activity_months)
        .select(
            "cohort_month", F.explode("months").alias("activity_month"), "cohort_size"
        )
        .filter(F.col("activity_month") >= F.col("cohort_month"))
        .join(active_counts, ["cohort_month", "activity_month"], "left")
        .fillna({"active_holders": 0})
        .withColumn("retention", F.col("active_holders") / F.col("cohort_size"))
    )


def time_to_first_use(
    licenses: DataFrame, logs: DataFrame, service: Service
) -> DataFrame:
    """Compute time to first query and first-week query count for each row assigned to a human user.

    ``predates_log`` flags licences older than the log, whose actual first use is unknown.
    """
    created_at = F.col("create_time")
    is_start = F.col("is_start")
    # Probe just before each boundary, because the week is the half-open interval [start, end).
    probe_time = (
        F.when(is_start, created_at).otherwise(created_at + 7 * DAY) - MICROSECOND
    )
    probes = (
        get_seat_rows(licenses, service)
        .filter(created_at.isNotNull())
        .select("row_order", "user_email", created_at)
        .withColumn("is_start", F.explode(F.lit([True, False])))
        .withColumn("probe_time", probe_time)
    )
    running_count = F.col("queries_so_far")
    log_start = logs.agg(F.min("log_time")).scalar()
    return (
        with_adjacent_queries(probes, get_user_queries(logs, service), ["row_order"])
        .groupBy("row_order", "user_email", created_at)
        .agg(
            F.min("next_query").alias("first_query_time"),
            F.sum(F.when(is_start, -running_count).otherwise(running_count)).alias(
                "first_week_queries"
            ),
        )
        .select(
            "row_order",
            "user_email",
            "first_query_time",
            elapsed(created_at, F.col("first_query_time"), SECOND).alias(
                "wait_seconds"
            ),
            "first_week_queries",
            F.coalesce(created_at < log_start, F.lit(False)).alias("predates_log"),
        )
    )


def with_seat_count(df: DataFrame, licenses: DataFrame, service: Service) -> DataFrame:
    """Add ``seats_held``, the number of subscriptions in which each ``user_email`` has a seat."""
    seat_counts = (
        get_seat_rows(licenses, service)
        .groupBy("user_email")
        .agg(F.count_distinct("parent_resource").alias("seats_held"))
    )
    return lookup_join(df, seat_counts, ["user_email"]).fillna({"seats_held": 0})
