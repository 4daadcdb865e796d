"""Mutable tables stored as versioned Parquet snapshots.

Parquet has no in-place updates, so each change is written to a new ``version=<number>-<label>``
directory and committed with an atomic rename. Readers never see partial writes, and older
snapshots stay readable. The label identifies the run or batch. Writes with an existing label are
skipped, which makes restarts idempotent. In a partitioned table, a snapshot contains only the
changed partitions, and its manifest points to earlier directories for the rest.

Concurrent writers to the same table are not supported.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seatkeeper import session
from seatkeeper.sources.files import (
    Location,
    collect_partition_values,
    read_partitions,
    write_parquet,
)

_MANIFEST_FILE = "_contents.json"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table.

    Attributes:
        number: The version number, starting at 1.
        schema: The table schema in Spark's JSON format.
        folders: Maps each partition value to its directory, relative to the table root. An
            unpartitioned table has a single entry keyed by the empty string.
        notes: Custom metadata supplied by the writer.
    """

    number: int
    schema: dict
    folders: dict[str, str]
    notes: dict[str, str]


class SnapshotTable:
    """A versioned table, optionally partitioned by a non-null date or integer column.

    If the data has the coarser-grained column ``within``, it is used as a parent partition level.
    """

    def __init__(
        self,
        root: Location,
        partition_column: str | None = None,
        within: str | None = None,
    ):
        self.root = root
        self.partition = partition_column
        self.within = within

    def latest(self) -> Snapshot | None:
        """The current snapshot, if anything has been written."""
        return self._find("version=*")

    def labelled(self, label: str) -> Snapshot | None:
        """Return the snapshot committed with the given run or batch label, if any."""
        return self._find(f"version=????????-{label}")

    def before(self, snapshot: Snapshot) -> Snapshot | None:
        """Return the version preceding ``snapshot``, if any."""
        return self._find(f"version={snapshot.number - 1:08d}-*")

    def read(
        self, snapshot: Snapshot | None = None, partitions: Collection | None = None
    ) -> DataFrame:
        """Read a snapshot (the latest by default), optionally pruned to the given partitions."""
        snapshot = snapshot or self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"nothing has been written to {self.root.path}")
        partition_values = (
            snapshot.folders.keys() if partitions is None else set(map(str, partitions))
        )
        partition_dirs = [
            self.root / path
            for value, path in snapshot.folders.items()
            if value in partition_values
        ]
        return read_partitions(
            self.root, partition_dirs, StructType.fromJson(snapshot.schema)
        )

    def replace(
        self,
        label: str,
        df: DataFrame,
        partitions: Collection | None = None,
        notes: dict[str, str] | None = None,
    ) -> Snapshot:
        """Overwrite the given partitions (all by default) with ``df`` in a new snapshot."""
        if existing_snapshot := self.labelled(label):
            return existing_snapshot
        current = self.latest()
        version = current.number + 1 if current else 1
        version_dir = self.root / f"version={version:08d}-{label}"
        unchanged_paths = {}
        if current and partitions is not None:
            replaced_values = set(map(str, partitions))
            unchanged_paths = {
                value: path
                for value, path in current.folders.items()
                if value not in replaced_values
            }
        with version_dir.published() as staging_dir:
            partition_columns = [self.partition] if self.partition else []
            if self.within in df.columns:
                partition_columns.insert(0, self.within)
            write_parquet(df, staging_dir, *partition_columns)
            partition_paths = unchanged_paths | self._written_folders(
                staging_dir, version_dir.name, partition_columns
            )
            snapshot = Snapshot(
                version, df.schema.jsonValue(), partition_paths, notes or {}
            )
            (staging_dir / _MANIFEST_FILE).write_text(json.dumps(asdict(snapshot)))
            if self.root.last_match(f"version={version:08d}-*"):
                raise FileExistsError(
                    f"{self.root.path} was changed by another run meanwhile"
                )
        return snapshot

    def merge(
        self,
        label: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Snapshot:
        """Overwrite the partitions present in ``df`` with ``merge_fn(stored_df, df)``."""
        if existing_snapshot := self.labelled(label):
            return existing_snapshot
        current = self.latest()
        if current is None:
            return self.replace(label, df)
        with session.cached(df):
            affected_partitions = collect_partition_values(df, self.partition)
            return self.replace(
                label,
                merge_fn(self.read(current, affected_partitions), df),
                affected_partitions,
            )

    def _find(self, pattern: str) -> Snapshot | None:
        version_dir = self.root.last_match(pattern)
        return (
            Snapshot(**json.loads((version_dir / _MANIFEST_FILE).read_text()))
            if version_dir
            else None
        )

    def _written_folders(
        self, staging_dir: Location, version_name: str, partition_columns: list[str]
    ) -> dict[str, str]:
        if self.partition is None:
            return {"": version_name}
        partition_dirs = staging_dir.glob(
            "/".join(f"{column}=*" for column in partition_columns)
        )
        relative_paths = (
            "/".join(directory.path.split("/")[-len(partition_columns) :])
            for directory in partition_dirs
        )
        return {
            path.rpartition("=")[2]: f"{version_name}/{path}" for path in relative_paths
        }
