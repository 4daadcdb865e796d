"""Test sending revocations to remote licence stores."""

from collections import Counter

import pytest

from seatkeeper.jobs.push import push_revocations
from seatkeeper.sources.remote_store import StoreResponse
from seatkeeper.sources.schemas import TRAIL_ATTEMPTS
from tests.comparing import assert_same_rows
from tests.rows import AS_OF, GUESTS, LABS, MAIN, license_row, subscription

SEATS = [(parent, f"u{n}") for parent in (MAIN, LABS, GUESTS) for n in range(7)]


@pytest.fixture
def dormant(site):
    rows = [license_row(user, parent=parent) for parent, user in SEATS]
    rows += [license_row("relisted"), license_row("relisted", AS_OF)]
    return site.add(
        user_licenses=rows, subscriptions=[subscription(GUESTS, None, "locked")]
    )


def make_flaky_store(state_dir, error_after_send=None):
    """Return a fake store that logs each request to a file, then optionally raises for LABS."""

    class FlakyStore:
        def reply_to(self, parent_resource, request_id):
            return StoreResponse() if (state_dir / request_id).exists() else None

        def unassign(self, parent_resource, request_id, users):
            with (state_dir / "sent").open("a") as request_log:
                request_log.write(f"{request_id}\n")
            (state_dir / request_id).touch()
            if error_after_send and parent_resource == LABS:
                raise error_after_send
            return StoreResponse()

    return FlakyStore()


def test_requests_respect_batch_size_and_stay_pending_without_response(dormant):
    responses_df = push_revocations(dormant.run(), seats_per_request=3)
    columns = ("parent_resource", "user_email", "status", "revoked")
    assert_same_rows(
        responses_df.select(*columns), [(*seat, "pending", False) for seat in SEATS]
    )
    assert max(Counter(row.request_id for row in responses_df.collect()).values()) == 3


def test_responses_reconcile_licences_and_audit_trail_idempotently(dormant):
    responses = [(MAIN, "U0", "FAILED"), (MAIN, "u1", "TIMEOUT"), (GUESTS, "u0", "OK")]
    responses += [(MAIN, "u2", "OK"), (MAIN, "u2", "FAILED"), (MAIN, "relisted", "OK")]
    columns = ("parent_resource", "user_principal", "reply_status")
    dormant.add(
        store_replies=[
            dict(zip(columns, response, strict=True)) for response in responses
        ]
    )
    for _ in range(2):
        status_counts_df = push_revocations(dormant.run()).groupBy("status").count()
    assert_same_rows(
        status_counts_df, [("accepted", 2), ("rejected", 1), ("pending", 18)]
    )
    licenses_df = dormant.run().licenses().filter("user_principal = 'u0'")
    assert_same_rows(licenses_df.select("parent_resource"), [(MAIN,)])
    trail_df = (
        dormant.run()
        .outputs.attempts.read(TRAIL_ATTEMPTS)
        .filter("run_id LIKE '%replies%'")
    )
    expected_corrections = [(MAIN, False, "WARNING"), (GUESTS, True, "INFO")]
    assert_same_rows(
        trail_df.select("parent_resource", "revoked", "severity"), expected_corrections
    )


def test_retry_after_timeout_fetches_response_without_resending(dormant, tmp_path):
    store = make_flaky_store(tmp_path, TimeoutError("no answer"))
    first_run_df = push_revocations(dormant.run(), store, seats_per_request=3)
    assert_same_rows(
        first_run_df.groupBy("status").count(), [("accepted", 14), ("pending", 7)]
    )
    for _ in range(2):
        responses_df = push_revocations(dormant.run(), make_flaky_store(tmp_path))
        assert_same_rows(
            responses_df.filter("revoked").select("parent_resource", "user_email"),
            SEATS,
        )
    assert set(Counter((tmp_path / "sent").read_text().split()).values()) == {1}


def test_retry_after_crash_sends_no_duplicate_requests(dormant, tmp_path):
    with pytest.raises(Exception, match="crashed"):
        push_revocations(
            dormant.run(), make_flaky_store(tmp_path, RuntimeError("crashed")), 3, 1
        )
    responses_df = push_revocations(dormant.run(), make_flaky_store(tmp_path))
    assert_same_rows(
        responses_df.filter("revoked").select("parent_resource", "user_email"), SEATS
    )
    assert set(Counter((tmp_path / "sent").read_text().split()).values()) == {1}


def test_dry_run_sends_nothing(dormant):
    with pytest.raises(ValueError, match="dry run"):
        push_revocations(dormant.run(dry_run=True))
    assert not dormant.output_dir.exists()
