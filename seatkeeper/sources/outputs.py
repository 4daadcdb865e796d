"""The layout of the output directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seatkeeper import session
from seatkeeper.operators.licenses import SEAT_KEY
from seatkeeper.operators.updates import latest_records
from seatkeeper.sources.files import Location
from seatkeeper.sources.keyed import KeyedTable
from seatkeeper.sources.ledger import Ledger
from seatkeeper.sources.log_retention import LogRetention
from seatkeeper.sources.log_store import LogStore
from seatkeeper.sources.report_archive import ReportArchive
from seatkeeper.sources.snapshots import SnapshotTable


class Outputs:
    """All job and stream outputs under one root directory. Each is created on first write.

    Without ``output_dir``, the root is a new subdirectory of the session's shared checkpoint
    directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, buckets: int):
        self.root = root = Location(
            spark, output_dir or session.new_scratch_folder(spark)
        )
        self._buckets = buckets

        # Refreshes, updates, revocations and restorations all write to this one table.
        self.licenses = self.keyed("licenses", SEAT_KEY, latest_records)
        self.orders = Ledger(root / "orders", "run_id")
        self.revoked_keys = Ledger(root / "revoked_keys", "run_id")
        self.outcomes = Ledger(root / "outcomes", "run_id")
        # These partitions form a trail_entries table that the audit trail analyses can read.
        self.attempts = Ledger(root / "trail" / "kind=attempts", "run_id")
        self.summaries = Ledger(root / "trail" / "kind=summaries", "run_id")
        self.restorations = Ledger(root / "trail" / "kind=restorations", "run_id")
        self.reports = ReportArchive(root)

        self.log = LogStore(root / "log")
        self.log_retention = LogRetention(self.log)
        self.listing = SnapshotTable(root / "listing")
        self.listing_errors = Ledger(root / "listing_errors", "load_id")
        self.stale_subscriptions = Ledger(root / "stale_subscriptions", "load_id")
        self.deleted_keys = Ledger(root / "deleted_keys", "load_id")
        self.usage_metrics = SnapshotTable(root / "usage_metrics", "usage_day")
        self.user_sketches = SnapshotTable(root / "user_sketches", "activity_day")

        self.unlicensed_use = SnapshotTable(root / "unlicensed_use", "week")
        self.daily_usage = SnapshotTable(root / "daily_usage", "week")
        self.engine_activity = SnapshotTable(
            root / "engine_activity", "hour", within="day"
        )
        self.prompt_pairs = SnapshotTable(root / "prompt_pairs", "hour", within="day")

    def keyed(
        self, name: str, keys: Sequence[str], merge_fn: Callable[[DataFrame], DataFrame]
    ) -> KeyedTable:
        """Return a keyed table that jobs and streams upsert into using ``merge_fn``."""
        return KeyedTable(self.root / name, keys, merge_fn, self._buckets)

    def quarantine(self, table_name: str) -> Ledger:
        """Return the ledger of an input table's rejected rows and their rejection reasons."""
        return Ledger(self.root / "quarantine" / table_name, "load_id")

    def run_folder(self, run_id: str) -> Location:
        """Return the directory for a run's settings and progress metadata."""
        return self.root / "runs" / run_id

    def model_folder(self, model_name: str) -> Location:
        """Return the directory for a model's saved versions."""
        return self.root / "models" / model_name

    def stream_folder(self, stream_name: str) -> Location:
        """Return the directory for a stream's state: settings, progress and journal."""
        return self.root / "streams" / stream_name
