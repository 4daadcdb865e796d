"""Structured Streaming jobs that incrementally update stored tables and reports.

Entries can arrive weeks late and be redelivered after any delay, so no watermark is used to drop
them. Each micro-batch is instead merged into the stored data, and only the affected partitions are
read and rewritten.
"""

from seatkeeper.streaming.activity import InactivityAlerts, LastActivity, UnlicensedUse
from seatkeeper.streaming.audit import IncrementalAudit
from seatkeeper.streaming.base import Stream
from seatkeeper.streaming.hourly import EngineActivity, PromptPairs
from seatkeeper.streaming.loads import DailyUsage, LicenseUpdates, LogIngest

STREAMS: dict[str, type[Stream]] = {
    stream.name: stream
    for stream in (
        IncrementalAudit,
        LogIngest,
        LastActivity,
        InactivityAlerts,
        PromptPairs,
        EngineActivity,
        UnlicensedUse,
        DailyUsage,
        LicenseUpdates,
    )
}
