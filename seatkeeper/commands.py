"""Handlers for the CLI subcommands."""

from argparse import Namespace
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from seatkeeper import session
from seatkeeper.jobs import audit, daily, licenses, logs, models, push, revocation
from seatkeeper.operators import activity
from seatkeeper.operators.audit import format_report
from seatkeeper.plans import QUERIES
from seatkeeper.run import Run
from seatkeeper.streaming import STREAMS
from seatkeeper.streaming.activity import LastActivity


@dataclass(frozen=True)
class CommandResult:
    """Rows to show or save, and a summary report to print as JSON."""

    rows: DataFrame | None = None
    report: dict = field(default_factory=dict)


def daily_run(run: Run, options: Namespace) -> CommandResult:
    """Revoke dormant seats, log every attempt, then export the usage audit."""
    result = daily.run_daily(run)
    return CommandResult(
        report=_build_cycle_report(result.revocations) | asdict(result.export)
    )


def govern(run: Run, options: Namespace) -> CommandResult:
    """Execute pending revocation orders, then the daily run, for the given subscriptions."""
    orders_result, daily_result = daily.run_governance(run)
    report = _build_cycle_report(daily_result.revocations) | asdict(daily_result.export)
    return CommandResult(
        report=report | {"orders": _count_by(orders_result.outcomes, "outcome")}
    )


def restore(run: Run, options: Namespace) -> CommandResult:
    """Restore the seats revoked by a run, skipping any that have changed since."""
    restored_df = revocation.restore_seats(run, options.undone_run)
    return CommandResult(
        restored_df, {"undone_run": options.undone_run, "restored": restored_df.count()}
    )


def revocation_cycle(run: Run, options: Namespace) -> CommandResult:
    """Revoke seats unused for longer than the inactivity threshold."""
    cycle = revocation.run_cycle(run)
    return CommandResult(cycle.outcomes, _build_cycle_report(cycle))


def revoke(run: Run, options: Namespace) -> CommandResult:
    """Revoke one licence for each given user, or execute pending revocation orders."""
    result = revocation.execute_orders(run, options.emails)
    return CommandResult(
        result.outcomes,
        {"run_id": result.run_id, **_count_by(result.outcomes, "outcome")},
    )


def push_revocations(run: Run, options: Namespace) -> CommandResult:
    """Write a cycle's revocations to its outbox and process the store responses received so far."""
    responses_df = push.push_revocations(run)
    return CommandResult(responses_df, _count_by(responses_df, "status"))


def usage_audit(run: Run, options: Namespace) -> CommandResult:
    """Show the users active in the audit window, with the window bounds and row count."""
    audit_df = session.checkpoint(audit.build_audit(run))
    return CommandResult(
        format_report(audit_df), asdict(audit.summarise_audit(run, audit_df))
    )


def export_audit(run: Run, options: Namespace) -> CommandResult:
    """Write the usage audit as a dated CSV report."""
    return CommandResult(report=asdict(audit.export(run)))


def roster(run: Run, options: Namespace) -> CommandResult:
    """List assigned licences for the given subscriptions and report any read errors."""
    licenses.require_subscriptions(run)
    return _result_with_errors(licenses.list_assigned_licenses(run, options.listings))


def status(run: Run, options: Namespace) -> CommandResult:
    """Look up licence status for the given users, or for pending requests."""
    requests_df = run.requests("status", options.emails).select(
        "request_id", "user_email"
    )
    return _result_with_errors(licenses.look_up_status(run, requests_df))


def last_activity(run: Run, options: Namespace) -> CommandResult:
    """Look up the latest call for the given users, or for pending requests."""
    requests_df = run.requests("last_activity", options.emails).select(
        "request_id", "user_email"
    )
    latest_df = LastActivity(run).result() if options.stored else run.latest_calls()
    return CommandResult(
        activity.last_activity(requests_df, latest_df, run.settings.today)
    )


def refresh_licenses(run: Run, options: Namespace) -> CommandResult:
    """Refresh the stored licences from the listing pages and report stale subscriptions."""
    result = licenses.refresh_snapshot(run)
    return CommandResult(result.source_errors, {"license_rows": result.rows.count()})


def register_log(run: Run, options: Namespace) -> CommandResult:
    """Store the log partitioned by day and register it as a catalog view."""
    return CommandResult(
        report=asdict(logs.register(run, options.dataset, options.view))
    )


def expire_log(run: Run, options: Namespace) -> CommandResult:
    """Aggregate log entries past the retention period and list the files that can be deleted."""
    report = {
        "changed": logs.expire_log(run),
        "first_kept_day": str(run.settings.first_kept_day),
    }
    return CommandResult(run.outputs.log_retention.released_files(), report)


def dormancy_risk(run: Run, options: Namespace) -> CommandResult:
    """Train and save the dormancy model, and report its metrics on the holdout period."""
    return _result_with_metrics(models.score_dormancy(run))


def forecast_seats(run: Run, options: Namespace) -> CommandResult:
    """Forecast claimed seats and report the error on the two-week holdout period."""
    return _result_with_metrics(models.forecast_demand(run))


def query(run: Run, options: Namespace) -> CommandResult:
    """Run a named query or job; `list` shows them all."""
    return CommandResult(QUERIES[options.name](run.spark, options.data, run.settings))


def stream(run: Run, options: Namespace) -> CommandResult:
    """Process a stream's available data and stop, or run it continuously."""
    stream_job = STREAMS[options.name](run)
    if options.every is None:
        return CommandResult(stream_job.catch_up(options.files_per_batch))
    stream_job.keep_running(options.every, options.files_per_batch)
    return CommandResult()


def _build_cycle_report(cycle: revocation.RevocationResult) -> dict:
    # Safe to collect: there is at most one distinct error message per subscription.
    error_counts = _count_by(cycle.outcomes.dropna(subset="error_text"), "error_text")
    summary = cycle.summary.first().asDict()
    totals = {
        name: count for name, count in summary.items() if name.startswith("total_")
    }
    report = {
        "run_id": cycle.run_id,
        "dry_run": summary["dry_run"],
        **totals,
        "errors": error_counts,
    }
    return report | cycle.listings


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(sorted(df.groupBy(column).count().collect()))


def _result_with_errors(listing: licenses.ListingResult) -> CommandResult:
    error_rows = sorted(listing.source_errors.collect())
    return CommandResult(
        listing.rows, {"source_errors": [row.asDict() for row in error_rows]}
    )


def _result_with_metrics(predictions: models.Predictions) -> CommandResult:
    return CommandResult(predictions.rows, predictions.quality.first().asDict())
