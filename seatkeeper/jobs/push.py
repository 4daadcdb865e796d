"""Job that pushes a cycle's revocations to each subscription's remote licence store."""

from datetime import UTC, datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.jobs.revocation import (
    read_licenses_before_run,
    publish_restored_licenses,
    run_cycle,
)
from seatkeeper.operators import revocation, updates
from seatkeeper.operators.licenses import SEAT_KEY, with_holder
from seatkeeper.operators.ordering import assign_row_numbers
from seatkeeper.run import Run
from seatkeeper.sources import remote_store, schemas
from seatkeeper.sources.files import Location, write_once
from seatkeeper.sources.ledger import Ledger
from seatkeeper.sources.remote_store import (
    ACCEPTED,
    PENDING,
    REJECTED,
    RESPONSE_SCHEMA,
    LicenseStoreClient,
)

# Pickle the client module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(remote_store)

_REQUEST_SCHEMA = "request_id string, parent_resource string, users array<string>"
_CORRECTION_SCHEMA = (
    "parent_resource string, user_email string, revoked boolean, attempt int"
)


def push_revocations(
    run: Run,
    client: LicenseStoreClient | None = None,
    seats_per_request: int = 100,
    num_connections: int | None = None,
) -> DataFrame:
    """Push the cycle's attempted revocations to the remote stores and return each seat's status.

    Runs the cycle first if needed. Requests are persisted to an outbox, ``runs/<run id>/requests``,
    so their ids and payloads are stable across restarts. With a client, each invocation sends the
    pending requests, partitioned by id across ``num_connections`` tasks. Without one, delivery is
    left to the outbox consumer and responses are read from the ``store_replies`` table.

    A seat is pending until its store responds. If the response conflicts with the cycle's outcome,
    the stored licences are corrected and the actual outcome is appended to the audit log.
    """
    run.refuse_dry_run("send revocations")
    cycle = run_cycle(run)
    attempts = cycle.outcomes.filter(F.col("outcome") != revocation.SKIPPED)
    run_dir = run.outputs.run_folder(cycle.run_id)
    if not (run_dir / "requests").exists():
        write_once(
            _build_requests(attempts, cycle.run_id, seats_per_request),
            run_dir / "requests",
        )
    requests = run.spark.read.schema(_REQUEST_SCHEMA).parquet(
        (run_dir / "requests").path
    )

    seats = requests.select(
        "parent_resource", F.explode("users").alias("user_email"), "request_id"
    )
    if client is None:
        joined = seats.join(_get_final_responses(run), list(SEAT_KEY), "left")
    else:
        joined = seats.join(
            _send_pending_requests(requests, client, run_dir, num_connections),
            "request_id",
            "left",
        )
    status = F.coalesce("status", F.lit(PENDING))
    revoked = (status == ACCEPTED).alias("revoked")
    statuses = joined.select(
        *SEAT_KEY, "request_id", status.alias("status"), revoked, "error_text"
    )
    status_ledger = Ledger(run_dir / "statuses", "attempt")
    responses = status_ledger.record(str(len(status_ledger.labels()) + 1), statuses)
    _reconcile_responses(
        run, cycle.run_id, attempts, responses.filter(F.col("status") != PENDING)
    )
    return responses


def _build_requests(seats: DataFrame, run_id: str, seats_per_request: int) -> DataFrame:
    """Batch seats into single-subscription requests of at most ``seats_per_request`` seats."""
    numbered_seats, _ = assign_row_numbers(seats.select(*SEAT_KEY), SEAT_KEY, "place")
    return (
        numbered_seats.groupBy(
            "parent_resource", F.ceil(F.col("place") / seats_per_request)
        )
        .agg(
            F.concat_ws("-", F.lit(run_id), F.min("place")).alias("request_id"),
            F.sort_array(F.collect_list("user_email")).alias("users"),
        )
        .select("request_id", "parent_resource", "users")
    )


def _send_pending_requests(
    requests: DataFrame,
    client: LicenseStoreClient,
    run_dir: Location,
    num_connections: int | None,
) -> DataFrame:
    """Send the pending requests and return the latest response for every request."""
    ledger = Ledger(run_dir / "replies", "attempt")
    schema = f"{RESPONSE_SCHEMA}, attempt int"
    completed = ledger.read(schema).filter(F.col("status") != PENDING)
    pending = requests.join(completed, "request_id", "left_anti")
    if not pending.isEmpty():
        num_partitions = (
            num_connections or run_dir.spark.sparkContext.defaultParallelism
        )
        send = partial(remote_store.deliver, client)
        responses = pending.repartition(num_partitions, "request_id").mapInArrow(
            send, RESPONSE_SCHEMA
        )
        ledger.record(str(len(ledger.labels()) + 1), responses)
    latest = F.max(F.struct("attempt", "status", "error_text")).alias("reply")
    return (
        ledger.read(schema)
        .groupBy("request_id")
        .agg(latest)
        .select("request_id", "reply.*")
    )


def _get_final_responses(run: Run) -> DataFrame:
    """Return the final response per seat. A successful deletion overrides any later response."""
    if run.tables.exists("store_replies"):
        responses = run.tables["store_replies"]
    else:
        responses = run.spark.createDataFrame([], schemas.INPUTS["store_replies"])
    is_deleted = F.bool_or(F.col("reply_status") == "OK")
    last_error = F.max_by("error_text", F.struct("reply_time", "reply_id"))
    return (
        with_holder(responses.filter(F.col("reply_status").isin("OK", "FAILED")))
        .groupBy(*SEAT_KEY)
        .agg(
            F.when(is_deleted, ACCEPTED).otherwise(REJECTED).alias("status"),
            F.when(~is_deleted, last_error).alias("error_text"),
        )
    )


def _reconcile_responses(
    run: Run, run_id: str, attempts: DataFrame, responses: DataFrame
) -> None:
    """Record responses that differ from the last logged state and apply outstanding corrections."""
    ledger = Ledger(run.outputs.run_folder(run_id) / "corrections", "attempt")
    key_cols = list(SEAT_KEY)
    logged = (
        attempts.select(*key_cols, "revoked", F.lit(0).alias("attempt"))
        .unionByName(ledger.read(_CORRECTION_SCHEMA))
        .groupBy(*key_cols)
        .agg(F.max_by("revoked", "attempt").alias("revoked"))
    )
    changed = responses.join(logged, [*key_cols, "revoked"], "left_anti")
    changed_with_activity = changed.join(
        attempts.select(*key_cols, "last_activity"), key_cols
    )
    corrections = revocation.build_response_outcomes(changed_with_activity, run.service)
    if not corrections.isEmpty():
        ledger.record(str(len(ledger.labels()) + 1), corrections)

    for attempt in sorted(ledger.labels(), key=int):
        label = f"{run_id}.replies-{attempt}"
        if not run.outputs.attempts.has(label):
            outcomes = ledger.record(attempt, corrections)
            licenses = updates.apply_revocations(
                run.stored_licenses(), outcomes.filter("revoked")
            )
            rejected = outcomes.filter("NOT revoked").select(*key_cols)
            publish_restored_licenses(
                run, label, licenses, read_licenses_before_run(run, run_id), rejected
            )
            records = revocation.build_attempt_records(outcomes, datetime.now(UTC))
            run.outputs.attempts.record(label, records)
