"""Parse raw licence listing pages and reconcile them with the stored licences.

Users missing from a partial listing may still hold a licence. Only *fully listed* subscriptions,
which returned pages and no errors, are compared or replaced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.text import is_non_empty
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.licenses import SEAT_KEY, STATE, get_last_record_per_key
from seatkeeper.operators.ordering import assign_row_numbers
from seatkeeper.operators.updates import to_stored_schema
from seatkeeper.sources.schemas import LICENSE_RECORD_COLUMNS

_LISTING_ORDER = ("page_id", "item_no")


def get_valid_records(pages: DataFrame) -> DataFrame:
    """Return records that have a principal and a state, with their page and 1-based position."""
    return _explode_pages(pages).filter(F.col("reason").isNull()).drop("reason")


def get_rejected_records(pages: DataFrame) -> DataFrame:
    """Return records missing a principal or a state, with the rejection ``reason``."""
    return _explode_pages(pages).filter(F.col("reason").isNotNull())


def summarise_page_errors(pages: DataFrame) -> DataFrame:
    """Return each subscription's distinct errors, with their page count and first page id."""
    return (
        pages.filter(is_non_empty(F.col("page_error")))
        .groupBy("parent_resource", "page_error")
        .agg(F.count("*").alias("page_count"), F.min("page_id").alias("first_page_id"))
    )


def get_fully_listed_subscriptions(pages: DataFrame) -> DataFrame:
    """Return the ``parent_resource`` of each subscription whose listing is complete."""
    return (
        pages.groupBy("parent_resource")
        .agg(F.bool_or(is_non_empty(F.col("page_error"))).alias("failed"))
        .filter(~F.col("failed"))
        .select("parent_resource")
    )


def build_license_table(pages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Convert all valid records to licence rows, keeping their source page and position.

    ``record_no`` is the row number within a subscription; ``row_order`` is the global row number.
    """
    records, _ = assign_row_numbers(
        get_valid_records(pages), ["parent_resource", *_LISTING_ORDER], "row_order"
    )
    subscription_offsets = (
        records.groupBy("parent_resource")
        .agg(F.min("row_order").alias("first_row"))
        .join(
            subscriptions.select("parent_resource", "source_order"),
            "parent_resource",
            "left",
        )
    )
    return lookup_join(records, subscription_offsets, ["parent_resource"]).select(
        *_LISTING_ORDER,
        "parent_resource",
        "source_order",
        (F.col("row_order") - F.col("first_row") + 1).alias("record_no"),
        *LICENSE_RECORD_COLUMNS,
        "row_order",
    )


def refresh_licenses(licenses: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace the licences of each fully listed subscription and flag the new rows ``refreshed``.

    Scan order is preserved: new rows are numbered after the stored ones, an existing subscription
    keeps its ``source_order``, and new subscriptions follow in the order of their first page.
    """
    fully_listed = get_fully_listed_subscriptions(pages)
    keys = ["parent_resource"]
    incoming = lookup_join(get_valid_records(pages), fully_listed, keys, "left_semi")
    records, _ = assign_row_numbers(incoming, _LISTING_ORDER, "arrival")

    def offset_by_stored_max(column: str) -> Column:
        return licenses.agg(F.zeroifnull(F.max(column))).scalar() + F.col("arrival")

    stored_orders = licenses.groupBy(*keys).agg(F.min("source_order").alias("place"))
    source_orders = (
        records.groupBy(*keys)
        .agg(F.min("arrival").alias("arrival"))
        .join(stored_orders, keys, "left")
        .select(
            *keys,
            F.coalesce("place", offset_by_stored_max("source_order")).alias(
                "source_order"
            ),
        )
    )
    refreshed = lookup_join(records, source_orders, keys).withColumn(
        "row_order", offset_by_stored_max("row_order")
    )
    unchanged = lookup_join(licenses, fully_listed, keys, "left_anti")
    return (
        to_stored_schema(unchanged)
        .withColumn("refreshed", F.lit(False))
        .unionByName(to_stored_schema(refreshed).withColumn("refreshed", F.lit(True)))
    )


def stale_subscriptions(licenses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the subscriptions that a refresh skips, with one row per distinct error.

    ``page_error`` is null for subscriptions that returned no pages.
    """
    return (
        licenses.select("parent_resource")
        .union(pages.select("parent_resource"))
        .distinct()
        .join(
            get_fully_listed_subscriptions(pages).withColumn("complete", F.lit(True)),
            "parent_resource",
            "left",
        )
        .filter(F.col("complete").isNull())
        .join(summarise_page_errors(pages), "parent_resource", "left")
        .select("parent_resource", "page_error")
    )


def diff_listing(licenses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the changes between each holder's last stored record and last incoming record."""
    diff_columns = [STATE, "license_config", "last_login_time"]
    record = F.struct(*diff_columns)
    stored = get_last_record_per_key(licenses, SEAT_KEY, diff_columns)
    incoming = get_last_record_per_key(
        get_valid_records(pages), SEAT_KEY, diff_columns, _LISTING_ORDER
    )
    joined = stored.select(*SEAT_KEY, record.alias("old")).join(
        incoming.select(*SEAT_KEY, record.alias("new")), list(SEAT_KEY), "full"
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old[STATE] != new[STATE], "state")
        .when(~old.license_config.eqNullSafe(new.license_config), "config")
        .when(~old.last_login_time.eqNullSafe(new.last_login_time), "login")
    )
    changes = joined.select(
        *SEAT_KEY,
        change_kind.alias("change_kind"),
        old[STATE].alias("old_state"),
        new[STATE].alias("new_state"),
        old.license_config.alias("old_config"),
        new.license_config.alias("new_config"),
    ).filter(F.col("change_kind").isNotNull())
    return lookup_join(
        changes, get_fully_listed_subscriptions(pages), ["parent_resource"], "left_semi"
    )


def _explode_pages(pages: DataFrame) -> DataFrame:
    reason = F.when(F.col("record.user_principal").isNull(), "no_principal").when(
        F.col(f"record.{STATE}").isNull(), "no_state"
    )
    return pages.select(
        "page_id", "parent_resource", F.posexplode("licenses").alias("index", "record")
    ).select(
        "page_id",
        (F.col("index") + 1).alias("item_no"),
        "parent_resource",
        "record.*",
        reason.alias("reason"),
    )
