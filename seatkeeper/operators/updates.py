"""Merge updates into licence records and build their version history.

A *record* is the single current licence for a subscription and holder. Updates are applied in
order of ``update_time`` and then ``update_id``, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper.functions.text import is_non_empty
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.licenses import (
    SEAT_KEY,
    STATE,
    UNASSIGNED,
    get_last_record_per_key,
    with_holder,
)
from seatkeeper.operators.ordering import POSITION, SLICE, SLICE_ROWS, sort_into_slices

DELETED = "DELETED"

_VALUE_COLUMNS = (STATE, "license_config")
_LISTING_TIME_COLUMNS = ("create_time", "last_login_time")
_ORIGIN_COLUMNS = ("row_order", "source_order", "user_principal")
_RECORD_COLUMNS = (
    *_ORIGIN_COLUMNS,
    *_VALUE_COLUMNS,
    *_LISTING_TIME_COLUMNS,
    "update_time",
    "update_id",
    "deleted",
)
_SORT_LAST = 1 << 48


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates missing a principal or state, with the rejection ``reason``."""
    return (
        updates.withColumn("reason", _rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def to_stored_schema(licenses: DataFrame) -> DataFrame:
    """Conform licence rows to the stored schema, adding the holder and update metadata if absent."""
    update_defaults = {
        "update_time": F.lit(None).cast("timestamp"),
        "update_id": F.lit(None).cast("bigint"),
        "deleted": F.lit(False),
    }
    rows = (
        licenses
        if "deleted" in licenses.columns
        else licenses.withColumns(update_defaults)
    )
    return (
        with_holder(rows).fillna({"deleted": False}).select(*SEAT_KEY, *_RECORD_COLUMNS)
    )


def get_baseline_records(licenses: DataFrame) -> DataFrame:
    """Return the last scanned row per subscription and holder, as the baseline for updates."""
    return get_last_record_per_key(
        to_stored_schema(licenses), SEAT_KEY, _RECORD_COLUMNS
    )


def with_scan_order(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Set each change's ``source_order`` from its subscription; unknown subscriptions sort last."""
    source_orders = stored.groupBy("parent_resource").agg(
        F.min("source_order").alias("source_order")
    )
    joined = lookup_join(
        changes.drop("source_order"), source_orders, ["parent_resource"]
    )
    return joined.withColumn(
        "source_order", F.coalesce("source_order", F.lit(_SORT_LAST))
    )


def apply_revocations(stored: DataFrame, seats: DataFrame) -> DataFrame:
    """Remove all stored rows for the given seats, regardless of state or principal spelling.

    Records set by an update are kept as tombstones so that a redelivery cannot recreate them.
    """
    is_revoked = F.col("revoked").isNotNull()
    return (
        stored.join(
            seats.select(*SEAT_KEY, F.lit(True).alias("revoked")),
            list(SEAT_KEY),
            "left",
        )
        .filter(~is_revoked | F.col("update_id").isNotNull())
        .withColumn("deleted", F.col("deleted") | is_revoked)
        .drop("revoked")
    )


def find_restorable_rows(
    stored: DataFrame, previous_snapshot: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return the previous rows of the given revoked seats, excluding seats modified since."""
    revoked_rows = previous_snapshot.filter(~F.col("deleted")).join(
        seats, list(SEAT_KEY), "left_semi"
    )
    tombstones = revoked_rows.select(
        *SEAT_KEY, "update_id", F.lit(True).alias("deleted")
    )
    return revoked_rows.join(
        stored.join(tombstones, tombstones.columns, "left_anti"),
        list(SEAT_KEY),
        "left_anti",
    )


def to_change_records(updates: DataFrame) -> DataFrame:
    """Convert valid updates to change records, flagging deletes with ``deleted``."""
    is_delete = (F.col(STATE) == UNASSIGNED) & F.col("delete_unassigned").eqNullSafe(
        True
    )
    return with_holder(updates.filter(_rejection_reason().isNull())).select(
        *SEAT_KEY,
        *(
            F.lit(None).cast("bigint").alias(column)
            for column in ("row_order", "source_order")
        ),
        "user_principal",
        *_VALUE_COLUMNS,
        *(
            F.lit(None).cast("timestamp").alias(column)
            for column in _LISTING_TIME_COLUMNS
        ),
        "update_time",
        "update_id",
        is_delete.alias("deleted"),
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Merge listing and change records into the latest record per subscription and holder.

    Deleted records are kept as tombstones so that a late-arriving older update cannot recreate
    them. The result is independent of input order, batching and duplicates.
    """
    latest = F.max(
        F.struct("update_time", "update_id", "deleted", *_VALUE_COLUMNS)
    ).alias("latest")
    origin = F.max(F.struct(*_ORIGIN_COLUMNS)).alias("origin")
    return (
        records.groupBy(*SEAT_KEY)
        .agg(
            latest,
            origin,
            *(F.max(column).alias(column) for column in _LISTING_TIME_COLUMNS),
        )
        .select(*SEAT_KEY, "origin.*", "latest.*", *_LISTING_TIME_COLUMNS)
    )


def get_live_records(records: DataFrame) -> DataFrame:
    """Return the non-deleted records with the ID of their last update, if any."""
    return records.filter(~F.col("deleted")).select(
        *SEAT_KEY,
        *_VALUE_COLUMNS,
        *_LISTING_TIME_COLUMNS,
        F.col("update_id").alias("last_update_id"),
    )


def build_version_history(
    licenses: DataFrame, updates: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Build each record's SCD Type 2 history, with version numbers and validity periods.

    Updates that change neither state nor configuration extend the previous version. Holders with
    many updates are split across multiple slices to limit skew.
    """
    tombstone = F.struct(
        F.lit(DELETED).alias(STATE), F.lit(None).alias("license_config")
    )
    value = (
        F.when(F.col("deleted"), tombstone)
        .otherwise(F.struct(*_VALUE_COLUMNS))
        .alias("value")
    )
    sort_columns = [*SEAT_KEY, "update_time", "update_id"]
    records = get_baseline_records(licenses).unionByName(
        to_change_records(updates).distinct()
    )
    sorted_records = sort_into_slices(
        records.select(*sort_columns, value), sort_columns, slice_rows
    )

    slice_key = [*SEAT_KEY, SLICE]
    slice_window = Window.partitionBy(*slice_key).orderBy(POSITION)
    cross_slice_window = Window.partitionBy(*SEAT_KEY).orderBy(SLICE)

    previous_slice_values = (
        sorted_records.groupBy(*slice_key)
        .agg(F.max_by("value", POSITION).alias("value"))
        .select(*slice_key, F.lag("value").over(cross_slice_window).alias("inherited"))
        .dropna(subset="inherited")
    )
    versions = (
        sorted_records.join(previous_slice_values, slice_key, "left")
        .withColumn(
            "previous", F.coalesce(F.lag("value").over(slice_window), "inherited")
        )
        .filter(~F.col("value").eqNullSafe(F.col("previous")))
    )
    slice_boundaries = (
        versions.groupBy(*slice_key)
        .agg(F.count("*").alias("versions"), F.min("update_time").alias("start"))
        .select(
            *slice_key,
            (F.sum("versions").over(cross_slice_window) - F.col("versions")).alias(
                "earlier_versions"
            ),
            F.lead("start").over(cross_slice_window).alias("next_start"),
        )
    )
    return versions.join(slice_boundaries, slice_key, "left").select(
        *SEAT_KEY,
        (F.col("earlier_versions") + F.row_number().over(slice_window))
        .cast("int")
        .alias("version_no"),
        "value.*",
        F.col("update_time").alias("valid_from"),
        F.coalesce(F.lead("update_time").over(slice_window), "next_start").alias(
            "valid_to"
        ),
    )


def _rejection_reason() -> Column:
    return F.when(~is_non_empty(F.col("user_principal")), "no_principal").when(
        ~is_non_empty(F.col(STATE)), "no_state"
    )
