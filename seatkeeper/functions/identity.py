"""Identity expressions for log entries and licences.

Identities deliberately use three levels of normalisation:

* the *principal* is the address exactly as it was logged or listed;
* the *caller* of a log entry and the *holder* of a licence are lower-cased but not trimmed;
* the *user* is the caller with leading and trailing whitespace removed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatkeeper.settings import Service

_SUBJECT_MARKER = "/subject/"


def subject_name(subject: Column) -> Column:
    """Extract the text after the first ``/subject/`` in a federated subject, or null if absent."""
    marker_pos = F.instr(subject, _SUBJECT_MARKER)
    return F.when(marker_pos > 0, F.substr(subject, marker_pos + len(_SUBJECT_MARKER)))


def caller_identity(email: Column, subject: Column) -> Column:
    """Lower-case the email, or the subject name if the email is null (not if it is empty)."""
    return F.lower(F.coalesce(email, subject_name(subject)))


def is_service_account(name: Column, service: Service) -> Column:
    """Check whether a name ends with the service account suffix."""
    return name.endswith(service.machine_suffix)


def is_human_user(name: Column, service: Service) -> Column:
    """Check whether a name is non-empty and not a service account. Null input returns null."""
    return (name != "") & ~is_service_account(name, service)
