"""The named queries: functions of a session, a data folder and optional settings.

A query that stands for a job runs it and returns what the job stored, read back. It writes to
``Settings.output_dir`` or, if that is unset, to a new folder in the shared checkpoint folder.
"""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from seatkeeper.plans import (
    activity,
    audit,
    licenses,
    logs,
    models,
    revocation,
    seats,
    streams,
    usage,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        revocation,
        audit,
        licenses,
        seats,
        activity,
        usage,
        logs,
        streams,
        models,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
