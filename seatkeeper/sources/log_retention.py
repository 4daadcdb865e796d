"""Retention for the stored log: tracks expired entries and keeps their aggregate totals.

The log is append-only, so each expiry step records a cutoff date per file. Entries before that
date are included in the totals. The totals and cutoffs are committed in one atomic rename, so an
interrupted run never loses or double-counts entries, and a late-arriving file for an old day is
picked up by the next step. The library never deletes stored files; it only lists those that are
safe to delete.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatkeeper.operators.joins import lookup_join, replace_groups
from seatkeeper.operators.retention import (
    combine_totals,
    compute_principal_totals,
    retention_day,
)
from seatkeeper.settings import Service
from seatkeeper.sources.files import Location, read_partitions, write_parquet
from seatkeeper.sources.log_store import LogStore

_SCHEMAS = {
    "totals": "user_email string, entries bigint, last_time timestamp, last_method string",
    "files": "file string, last_day date, expired_before date",
}


class LogRetention:
    """Manages the retention state of a stored log. Concurrent writers are not supported."""

    def __init__(self, log_store: LogStore):
        self._log = log_store
        self.root = log_store.root.parent / f"{log_store.root.name}_expired"

    def has_expired(self) -> bool:
        """Return whether any entries have expired."""
        return self._last_step() is not None

    def totals(self) -> DataFrame:
        """Return the expired entry count and latest expired call for each principal."""
        return self._read("totals")

    def kept(self) -> DataFrame:
        """Return the stored entries that have not expired."""
        return self._kept(self._log.read()).drop("file")

    def released_files(self) -> DataFrame:
        """Return the ``path`` of each file that is fully expired and safe to delete."""
        expired_files_df = self._read("files").filter(
            F.col("last_day") < F.col("expired_before")
        )
        return expired_files_df.select(
            F.concat(F.lit(f"{self._log.root.path}/"), "file").alias("path")
        )

    def expire(self, cutoff: date, service: Service) -> bool:
        """Roll entries dated before ``cutoff`` into the totals and return whether any expired."""
        log_date = F.col("log_date")
        candidates_df = self._kept(
            self._log.read().filter(log_date.isNull() | (log_date < cutoff))
        )
        expired_df = candidates_df.filter(retention_day() < cutoff)
        if expired_df.isEmpty():
            return False
        totals_df = combine_totals(
            self.totals().unionByName(compute_principal_totals(expired_df, service))
        )
        files_df = (
            candidates_df.groupBy("file")
            .agg(
                F.max(retention_day()).alias("last_day"),
                F.min(retention_day()).alias("first"),
            )
            .filter(F.col("first") < cutoff)
            .select("file", "last_day", F.lit(cutoff).alias("expired_before"))
        )
        last_step = self._last_step()
        step_number = int(last_step.name.removeprefix("step-")) + 1 if last_step else 1
        with (self.root / f"step-{step_number:08d}").published() as staging_dir:
            write_parquet(totals_df, staging_dir / "totals")
            write_parquet(
                replace_groups(self._read("files"), files_df, ["file"]),
                staging_dir / "files",
            )
        return True

    def _kept(self, entries_df: DataFrame) -> DataFrame:
        with_file_df = entries_df.withColumn(
            "file", F.substring_index(F.input_file_name(), "/", -2)
        )
        joined_df = lookup_join(with_file_df, self._read("files"), ["file"])
        cutoff = F.col("expired_before")
        return joined_df.filter(cutoff.isNull() | (retention_day() >= cutoff)).select(
            *with_file_df.columns
        )

    def _last_step(self) -> Location | None:
        return self.root.last_match("step-*")

    def _read(self, table_name: str) -> DataFrame:
        last_step = self._last_step()
        table_dir = (last_step or self.root) / table_name
        return read_partitions(
            table_dir,
            [table_dir] if last_step else [],
            StructType.fromDDL(_SCHEMAS[table_name]),
        )
