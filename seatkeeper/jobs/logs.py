"""Jobs that load the stored log and maintain aggregates so downstream jobs avoid a full scan."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.functions.digests import content_digest
from seatkeeper.operators import activity, estimates, log_export, logs
from seatkeeper.run import Run
from seatkeeper.sources.keyed import KeyedTable
from seatkeeper.sources.outputs import Outputs

DEFAULT_DATASET = "log_analytics"
DEFAULT_VIEW = "all_logs"

_EXPORT_LINES_TABLE = "log_export_lines"


@dataclass(frozen=True)
class ViewRegistration:
    """The log view's catalog name, and whether the view was newly created."""

    dataset: str
    view: str
    is_new: bool


def register(
    run: Run, dataset: str = DEFAULT_DATASET, view: str = DEFAULT_VIEW
) -> ViewRegistration:
    """Store the log partitioned by day and register it in the catalog, skipping completed steps."""
    is_new = run.outputs.log.register(run.tables["log_entries"], dataset, view)
    return ViewRegistration(dataset, view, is_new)


def ingest_export(run: Run) -> DataFrame:
    """Load the exported lines into the stored log and return the outcome for each line."""
    run.tables.check(_EXPORT_LINES_TABLE)
    validated_df = session.checkpoint(
        log_export.validate_lines(run.tables[_EXPORT_LINES_TABLE])
    )
    load_lines(run, run.load_id(_EXPORT_LINES_TABLE), validated_df)
    return log_export.classify_lines(validated_df)


def merge_export(run: Run) -> DataFrame:
    """Merge exported entries into the stored log (seeded from ``log_entries``) and return it."""
    run.tables.check("log_entries", _EXPORT_LINES_TABLE)
    run.outputs.log.load_initial(run.tables["log_entries"])
    with session.cached(
        log_export.validate_lines(run.tables[_EXPORT_LINES_TABLE])
    ) as validated_df:
        load_lines(run, run.load_id(_EXPORT_LINES_TABLE), validated_df)
    return run.outputs.log.read()


def load_lines(run: Run, load_id: str, validated_df: DataFrame) -> None:
    """Append new entries from the validated lines, then quarantine the rejected lines.

    The quarantine is written last, even if empty, and serves as the load's completion marker.
    """
    quarantine = run.outputs.quarantine(_EXPORT_LINES_TABLE)
    if not quarantine.has(load_id):
        entries_df = log_export.deduplicate_entries(validated_df)
        run.outputs.log.add_new(load_id, entries_df, run.settings.faithful_redeliveries)
        quarantine.record(load_id, log_export.get_rejected_lines(validated_df))


def expire_log(run: Run) -> bool:
    """Apply the retention policy to the stored log (seeded from ``log_entries``).

    Return whether any entries expired. Released files remain until their owner deletes them.
    """
    run.refuse_dry_run("expire log entries")
    run.outputs.log.load_initial(run.tables["log_entries"])
    return run.outputs.log_retention.expire(run.settings.first_kept_day, run.service)


def get_user_activity_table(outputs: Outputs) -> KeyedTable:
    """Return the table of per-user query totals."""
    return outputs.keyed("user_activity", ["user_email"], activity.combine_query_totals)


def upsert_activity(run: Run, batch: tuple[str, str]) -> bool:
    """Upsert user activity for the entries received in one month. Return False if skipped.

    A batch is identified by the month's first day and the digest of its entries, so a resubmitted
    batch is skipped. A month with new entries, regardless of their receive time, is recomputed and
    its previous count replaced. Redeliveries share a receive time, so they fall in the same month.
    """
    table = get_user_activity_table(run.outputs)
    month = batch[0]
    label = "-".join(batch)
    if table.snapshots.labelled(label):
        return False
    month_start = F.lit(month).cast("date")
    receive_time = F.col("receive_time")
    in_month = (receive_time >= month_start) & (
        receive_time < F.add_months(month_start, 1)
    )
    queries_df = logs.get_user_queries(
        run.tables["log_entries"].filter(in_month), run.service
    )
    table.upsert(label, activity.compute_batch_totals(queries_df, month))
    return True


def backfill_activity(run: Run) -> list[tuple[str, str]]:
    """Upsert user activity for every month in the log, oldest first, and return the batches."""
    digests = _digests(run, F.trunc("receive_time", "month"))
    # Use a placeholder batch so an empty log still produces an empty table.
    batches = sorted(digests.items()) or [(f"{run.settings.today:%Y-%m}-01", "empty")]
    for batch in batches:
        upsert_activity(run, batch)
    return batches


def store_user_sketches(run: Run) -> DataFrame:
    """Store a distinct-user sketch per day and engine, and return all stored sketches.

    Only days whose entries changed are rebuilt. Sketches for days no longer in the log are kept.
    """
    table = run.outputs.user_sketches
    log_date = F.to_date("log_time")
    snapshot = table.latest()
    digests = _digests(run, log_date)
    stored_digests = snapshot.notes if snapshot else {}
    changed_days = sorted(
        day for day, digest in digests.items() if stored_digests.get(day) != digest
    )
    if changed_days or snapshot is None:
        entries_df = run.tables["log_entries"].filter(
            log_date.cast("string").isin(changed_days)
        )
        sketches_df = estimates.build_daily_user_sketches(
            logs.get_user_queries(entries_df, run.service)
        )
        table.replace(
            uuid.uuid4().hex[:8], sketches_df, changed_days, stored_digests | digests
        )
    return table.read()


def _digests(run: Run, period: Column) -> dict[str, str]:
    """Compute a digest of the distinct insert ids per day or month, unaffected by redeliveries."""
    ids_df = (
        run.tables["log_entries"]
        .select(period, F.xxhash64("insert_id"))
        .toDF("period", "id")
    )
    digests_df = ids_df.distinct().groupBy("period").agg(content_digest("id"))
    return {
        str(start): digest
        for start, digest in digests_df.collect()
        if start is not None
    }
