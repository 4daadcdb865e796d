"""Executor-side client interface for the subscriptions' remote licence stores."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa

# Request statuses. A request with no response stays pending and is retried on the next attempt.
ACCEPTED = "accepted"
REJECTED = "rejected"
PENDING = "pending"

RESPONSE_SCHEMA = "request_id string, status string, error_text string"


@dataclass(frozen=True)
class StoreResponse:
    """A licence store's response. No error means that all requested licences were removed."""

    error_text: str | None = None


class LicenseStoreClient(Protocol):
    """A licence store client. It is pickled and sent to executors, so it should connect lazily.

    Both methods raise ``OSError`` when the store is unreachable.
    """

    def reply_to(self, parent_resource: str, request_id: str) -> StoreResponse | None:
        """Return the subscription's earlier response to a request, or ``None`` if not received."""

    def unassign(
        self, parent_resource: str, request_id: str, users: Sequence[str]
    ) -> StoreResponse:
        """Send a request to unassign and delete the given users' licences in a subscription."""


def deliver(
    store: LicenseStoreClient, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send the requests the store has not yet received, and yield responses for all requests.

    Checking for an existing response first keeps this idempotent across task retries and job
    restarts.
    """
    schema = pa.schema(
        dict.fromkeys(("request_id", "status", "error_text"), pa.string())
    )
    for batch in batches:
        responses = []
        for request in batch.to_pylist():
            request_key = request["parent_resource"], request["request_id"]
            try:
                response = store.reply_to(*request_key) or store.unassign(
                    *request_key, request["users"]
                )
                outcome = {
                    "status": _get_status(response),
                    "error_text": response.error_text or None,
                }
            except OSError as error:
                outcome = {"status": PENDING, "error_text": str(error)}
            responses.append({"request_id": request["request_id"], **outcome})
        yield pa.RecordBatch.from_pylist(responses, schema)


def _get_status(response: StoreResponse) -> str:
    return REJECTED if response.error_text else ACCEPTED
