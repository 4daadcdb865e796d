"""Jobs that load and maintain the stored licences.

Loads are idempotent, keyed by the run id or, if there is none, the fingerprint of the input files.
Reloading the same input completes any unfinished steps and changes nothing else.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seatkeeper.operators import licenses, listings, updates
from seatkeeper.operators.licenses import SEAT_KEY
from seatkeeper.run import Run
from seatkeeper.sources.schemas import LICENSE_COLUMNS
from seatkeeper.sources.subscriptions import read_listings

_RECORDS = "records"


@dataclass(frozen=True)
class ListingResult:
    """Licence rows, plus errors for the subscriptions that could not be read."""

    rows: DataFrame
    source_errors: DataFrame


def publish_licenses(
    run: Run, label: str, df: DataFrame, as_records: bool
) -> DataFrame:
    """Write ``df`` as a new licence snapshot unless ``label`` exists, and return that snapshot.

    ``as_records`` marks the data as deduplicated to one row per subscription and holder.
    """
    store, tables = run.outputs.licenses, run.tables
    if existing_snapshot := store.snapshots.labelled(label):
        return store.read(existing_snapshot)
    current = run.license_snapshot()
    metadata = {
        "files": tables.fingerprint("user_licenses"),
        "listing": (
            current.notes["listing"] if current else tables.digest("user_licenses")
        ),
        "form": _RECORDS if as_records else "rows",
    }
    return store.read(store.replace(label, df, metadata))


def is_deduplicated(run: Run) -> bool:
    """Check whether the stored licences are deduplicated to one row per subscription and holder."""
    snapshot = run.license_snapshot()
    return snapshot is not None and snapshot.notes["form"] == _RECORDS


def read_previous_version(run: Run, label: str) -> DataFrame:
    """Read the version of the licence table that the labelled snapshot was derived from."""
    store = run.outputs.licenses
    snapshot = store.snapshots.labelled(label)
    previous = store.snapshots.before(snapshot)
    if previous and previous.notes["listing"] == snapshot.notes["listing"]:
        return updates.to_stored_schema(store.read(previous))
    return updates.to_stored_schema(run.tables["user_licenses"])


def list_assigned_licenses(run: Run, listings_dir: str | None = None) -> ListingResult:
    """Return the assigned licences and source errors for the governed subscriptions.

    If ``listings_dir`` is set, each subscription is read from its own subfolder instead of the
    ``user_licenses`` table, and the subscriptions must be specified explicitly.
    """
    if listings_dir:
        licenses_df, sources_df = read_listings(
            run.spark, listings_dir, require_subscriptions(run)
        )
    else:
        licenses_df = run.licenses()
        sources_df = run.subscriptions()
    return ListingResult(
        licenses.get_roster(licenses_df), licenses.source_errors(sources_df)
    )


def require_subscriptions(run: Run) -> list[str]:
    """Return the configured subscriptions. Raise if there are none instead of defaulting to all."""
    if not run.settings.subscriptions:
        raise ValueError("name at least one subscription")
    return list(run.settings.subscriptions)


def build_listing_report(run: Run) -> dict:
    """Report listing errors, and whether they left no assigned licences to process."""
    errors = [
        row.asDict()
        for row in sorted(licenses.source_errors(run.subscriptions()).collect())
    ]
    listing_failed = (
        bool(errors) and run.licenses().filter(licenses.is_assigned()).isEmpty()
    )
    return {"source_errors": errors, "listing_failed": listing_failed}


def look_up_status(run: Run, users_df: DataFrame) -> ListingResult:
    """Return the licence status of each ``user_email``, plus errors for failed subscriptions."""
    sources_df = run.subscriptions()
    statuses_df = licenses.license_status(users_df, run.licenses(), sources_df)
    return ListingResult(statuses_df, licenses.source_errors(sources_df))


def ingest_listing(run: Run) -> ListingResult:
    """Load raw pages into one licence table, quarantining invalid records and recording errors."""
    run.tables.check("license_pages", "subscriptions")
    pages_df = run.tables["license_pages"]
    outputs = run.outputs
    load_id = run.load_id("license_pages")
    outputs.quarantine("license_pages").record(
        load_id, listings.get_rejected_records(pages_df)
    )
    errors_df = outputs.listing_errors.record(
        load_id, listings.summarise_page_errors(pages_df)
    )
    snapshot = outputs.listing.labelled(load_id) or outputs.listing.replace(
        load_id, listings.build_license_table(pages_df, run.tables["subscriptions"])
    )
    return ListingResult(outputs.listing.read(snapshot), errors_df)


def refresh_snapshot(run: Run) -> ListingResult:
    """Refresh subscriptions with complete listings in one new snapshot, and report stale ones."""
    run.refuse_dry_run("refresh licences")
    run.tables.check("user_licenses", "license_pages")
    pages_df = run.tables["license_pages"]
    outputs = run.outputs
    load_id = run.load_id("license_pages")
    current_df = run.stored_licenses()
    stale_df = outputs.stale_subscriptions.record(
        load_id, listings.stale_subscriptions(current_df, pages_df)
    )
    label = f"refresh-{load_id}"
    if existing_snapshot := outputs.licenses.snapshots.labelled(label):
        stored_df = outputs.licenses.read(existing_snapshot)
    else:
        refreshed_df = listings.refresh_licenses(current_df, pages_df)
        stored_df = publish_licenses(run, label, refreshed_df, as_records=False)
    return ListingResult(
        stored_df.filter("NOT deleted").select(*LICENSE_COLUMNS, "refreshed"), stale_df
    )


def apply_updates(run: Run) -> DataFrame:
    """Merge pending updates into the stored licences and return the live records."""
    run.refuse_dry_run("apply licence updates")
    run.tables.check("user_licenses", "license_updates")
    merge_updates(run, run.load_id("license_updates"), run.tables["license_updates"])
    return get_license_records(run)


def get_license_records(run: Run) -> DataFrame:
    """Return one live record per subscription and holder."""
    stored_df = run.stored_licenses()
    return updates.get_live_records(
        stored_df if is_deduplicated(run) else updates.get_baseline_records(stored_df)
    )


def merge_updates(run: Run, load_id: str, batch_df: DataFrame) -> None:
    """Quarantine a batch's invalid updates, upsert the valid ones and record the deleted keys."""
    outputs = run.outputs
    store = run.outputs.licenses
    label = f"updates-{load_id}"
    outputs.quarantine("license_updates").record(
        load_id, updates.get_rejected_updates(batch_df)
    )
    if outputs.deleted_keys.has(load_id):
        return
    if not is_deduplicated(run):
        baseline_df = updates.get_baseline_records(run.stored_licenses())
        publish_licenses(
            run, f"records-{uuid.uuid4().hex[:8]}", baseline_df, as_records=True
        )
    changes_df = updates.to_change_records(batch_df)
    snapshot = store.upsert(label, updates.with_scan_order(changes_df, store.read()))
    delete_keys_df = changes_df.filter("deleted").select(*SEAT_KEY)
    previously_live_df = updates.get_live_records(
        store.read(store.snapshots.before(snapshot), delete_keys_df)
    )
    deleted_df = store.read(snapshot, previously_live_df.select(*SEAT_KEY)).filter(
        "deleted"
    )
    outputs.deleted_keys.record(
        load_id, deleted_df.select(*SEAT_KEY, "update_id", "update_time")
    )
