"""Licence assignments, status lookups and roster reports.

A listing may contain several rows for one user, and precedence depends on the order in which the
subscriptions were read. That *scan order* is stored in ``source_order``, then ``row_order``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.identity import is_human_user
from seatkeeper.functions.text import is_non_empty, null_if_empty
from seatkeeper.functions.times import DASH, format_report_date
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.ordering import assign_row_numbers
from seatkeeper.operators.products import ProductCatalog
from seatkeeper.settings import Service

STATE = "license_assignment_state"
ASSIGNED = "ASSIGNED"
UNASSIGNED = "UNASSIGNED"
NOT_FOUND = "NOT_FOUND"
ERROR = "ERROR"

SEAT_KEY = ("parent_resource", "user_email")
SCAN_ORDER = ("source_order", "row_order")


def is_assigned() -> Column:
    """Return a predicate for licence rows in the ``ASSIGNED`` state."""
    return F.col(STATE) == ASSIGNED


def with_holder(records: DataFrame) -> DataFrame:
    """Add the holder as ``user_email``: the lowercased principal, without trimming whitespace."""
    return records.withColumn("user_email", F.lower("user_principal"))


def get_seat_rows(licenses: DataFrame, service: Service) -> DataFrame:
    """Return human users' assigned rows. Rows sharing a subscription and holder form one *seat*."""
    return with_holder(licenses).filter(
        is_assigned() & is_human_user(F.col("user_email"), service)
    )


def aggregate_seats(licenses: DataFrame, service: Service) -> DataFrame:
    """Return one row per seat with its latest ``last_login_time``."""
    latest_login = F.max("last_login_time").alias("last_login_time")
    return get_seat_rows(licenses, service).groupBy(*SEAT_KEY).agg(latest_login)


def get_last_record_per_key(
    records: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str] = SCAN_ORDER,
) -> DataFrame:
    """Return ``columns`` from the last record per key. Keys may include the derived ``user_email``."""
    last_record = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("last")
    return with_holder(records).groupBy(*keys).agg(last_record).select(*keys, "last.*")


def license_details(licenses: DataFrame, catalog: ProductCatalog) -> DataFrame:
    """Return the date, product and subscription of each holder's last scanned row, in any state."""
    columns = ["create_time", "license_config", "parent_resource"]
    return catalog.resolve(
        get_last_record_per_key(licenses, ["user_email"], columns)
    ).select(
        "user_email",
        format_report_date(F.col("create_time")).alias("assigned_date"),
        "license_type",
        "parent_resource",
    )


def with_status(
    users: DataFrame, licenses: DataFrame, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Add each user's effective licence and status, matching ``user_email`` case-insensitively.

    The effective licence is the first assigned row in scan order, falling back to the last row.
    With no matching row, ``state`` is ``NOT_FOUND``. If one of the given subscriptions could not be
    listed, it is ``ERROR`` instead, with ``error_text``, since the user may be in that one.
    """
    sort_keys = [
        F.when(is_assigned(), F.col(c)).otherwise(F.bitwise_not(c)) for c in SCAN_ORDER
    ]
    row = F.struct(STATE, "parent_resource", "create_time", "last_login_time")
    statuses = (
        licenses.groupBy(F.lower("user_principal").alias("_holder"))
        .agg(F.min_by(row, F.struct(~is_assigned(), *sort_keys)).alias("row"))
        .select("_holder", "row.*")
    )
    errors = (
        F.lit(None).cast("string")
        if subscriptions is None
        else concat_listing_errors(subscriptions)
    )
    fallback_state = F.when(F.col("error_text").isNull(), NOT_FOUND).otherwise(ERROR)
    return (
        lookup_join(
            users.withColumn("_holder", F.lower("user_email")), statuses, ["_holder"]
        )
        .withColumn("error_text", F.when(F.col(STATE).isNull(), errors))
        .withColumn("state", F.coalesce(STATE, fallback_state))
        .withColumn("has_license", F.col("state") == ASSIGNED)
        .drop("_holder", STATE)
    )


def license_status(
    users: DataFrame, licenses: DataFrame, subscriptions: DataFrame | None = None
) -> DataFrame:
    """Format the result of ``with_status`` for administrators, with dates as strings."""
    return with_status(users, licenses, subscriptions).select(
        *users.columns,
        "has_license",
        "state",
        format_report_date(F.col("create_time")).alias("assigned_date"),
        format_report_date(F.col("last_login_time")).alias("last_used_date"),
        "parent_resource",
        "error_text",
    )


def filter_unlicensed(df: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return rows whose ``user_email`` has no assigned licence, with its last listed ``state``."""
    return (
        with_status(df, licenses)
        .filter(~F.col("has_license"))
        .select(*df.columns, "state")
    )


def get_roster(licenses: DataFrame) -> DataFrame:
    """Return every assigned row as listed, including service accounts and duplicate users."""
    return licenses.filter(is_assigned()).select(
        "row_order",
        F.col("user_principal").alias("user_email"),
        F.col(STATE).alias("state"),
        format_report_date(F.col("create_time")).alias("assigned_date"),
        format_report_date(F.col("last_login_time")).alias("last_used_date"),
        "parent_resource",
    )


def build_roster_report(licenses: DataFrame) -> DataFrame:
    """Format the roster, numbered by latest login first, with dashes for null dates and a total."""
    assigned = licenses.filter(is_assigned()).select(
        "user_principal", "create_time", "last_login_time", *SCAN_ORDER
    )
    sort_keys = [F.desc_nulls_last("last_login_time"), "user_principal", *SCAN_ORDER]
    numbered, total = assign_row_numbers(assigned, sort_keys, "line_no")
    return numbered.select(
        "line_no",
        F.col("user_principal").alias("user_email"),
        format_report_date(F.col("create_time"), DASH).alias("assigned_date"),
        format_report_date(F.col("last_login_time"), DASH).alias("last_used_date"),
        F.lit(total).cast("bigint").alias("total_licensed"),
    )


def filter_by_subscriptions(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter to the named subscriptions and set ``source_order`` to their index in ``names``.

    A name is a full ``parent_resource``, or the project in ``projects/<project>/...``.
    """
    parent = F.col("parent_resource")
    positions = (
        F.nullifzero(F.array_position(F.lit(list(names)), name))
        for name in (parent, F.regexp_extract(parent, "^projects/([^/]+)", 1))
    )
    return df.withColumn("source_order", F.least(*positions) - 1).dropna(
        subset="source_order"
    )


def with_configured_order(licenses: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Reassign ``source_order`` as currently configured; unknown subscriptions go last, by name."""
    keys = ["parent_resource"]
    parents = licenses.select(*keys).distinct().join(subscriptions, keys, "left")
    numbered, _ = assign_row_numbers(
        parents, [F.asc_nulls_last("source_order"), *keys], "source_order"
    )
    return lookup_join(
        licenses.drop("source_order"), numbered.select(*keys, "source_order"), keys
    )


def source_errors(subscriptions: DataFrame) -> DataFrame:
    """Return the subscriptions whose listing failed, with the error."""
    failed = subscriptions.filter(is_non_empty(F.col("list_error")))
    return failed.select("source_order", "parent_resource", "list_error")


def concat_listing_errors(subscriptions: DataFrame) -> Column:
    """Concatenate the configured subscriptions' listing errors in source order; null if none."""
    sorted_errors = F.array_sort(F.collect_list(F.struct("*")))
    error_text = null_if_empty(F.array_join(sorted_errors["list_error"], " | "))
    return source_errors(subscriptions).agg(error_text).scalar()


def build_source_report(licenses: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Report the listing status and row counts of each subscription.

    ``roster_failed`` is true when any listing failed and the roster is empty.
    """
    listing_counts = (
        with_holder(licenses)
        .groupBy("parent_resource")
        .agg(
            F.count("*").alias("listed_rows"),
            F.count_if(is_assigned()).alias("assigned_rows"),
            F.count_distinct("user_email").alias("holder_count"),
        )
    )
    status = (
        F.when(F.col("source_order").isNull(), "unconfigured")
        .when(~is_non_empty(F.col("list_error")), "ok")
        .when(F.col("listed_rows") > 0, "incomplete")
        .otherwise("failed")
    )
    roster_size = licenses.filter(is_assigned()).agg(F.count("*")).scalar()
    count_columns = ("listed_rows", "assigned_rows", "holder_count")
    return (
        listing_counts.join(subscriptions, "parent_resource", "full")
        .select(
            "parent_resource",
            status.alias("status"),
            *(F.zeroifnull(column).alias(column) for column in count_columns),
            concat_listing_errors(subscriptions).alias("source_errors"),
        )
        .withColumn(
            "roster_failed", F.col("source_errors").isNotNull() & (roster_size == 0)
        )
    )
