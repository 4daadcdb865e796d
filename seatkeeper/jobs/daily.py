"""The scheduled daily run: the revocation cycle, then the audit export."""

import json
from dataclasses import asdict, dataclass

from seatkeeper.jobs import audit, licenses, revocation
from seatkeeper.run import Run
from seatkeeper.sources.files import write_json_once


@dataclass(frozen=True)
class DailyRunResult:
    """Results of a daily run's revocation cycle and audit export."""

    revocations: revocation.RevocationResult
    export: audit.AuditSummary


def run_daily(run: Run) -> DailyRunResult:
    """Revoke dormant seats, then export the audit using the remaining licences.

    All inputs are validated before anything is written. A restart with the same run id reuses the
    original as-of time and runs only the unfinished steps.
    """
    run.tables.check(*revocation.get_cycle_inputs(run), *audit.AUDIT_INPUTS)
    cycle = revocation.run_cycle(run)
    summary_path = run.outputs.run_folder(cycle.run_id) / "export.json"
    if not summary_path.exists():
        write_json_once(asdict(audit.export(run, cycle.licenses)), summary_path)
    return DailyRunResult(
        cycle, audit.AuditSummary(**json.loads(summary_path.read_text()))
    )


def run_governance(run: Run) -> tuple[revocation.RevocationResult, DailyRunResult]:
    """Execute pending revocation orders, then the daily run. Requires explicit subscriptions."""
    licenses.require_subscriptions(run)
    run.tables.check("user_requests", "subscriptions", *audit.AUDIT_INPUTS)
    orders_result = revocation.execute_orders(
        run.named(f"{run.settings.run_name}-orders")
    )
    return orders_result, run_daily(run)
