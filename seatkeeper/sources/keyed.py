"""Tables with one row per key, maintained by upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.operators.joins import semi_join
from seatkeeper.sources.files import Location, collect_partition_values
from seatkeeper.sources.snapshots import Snapshot, SnapshotTable

_BUCKET = "bucket"


class KeyedTable:
    """A snapshot table hash-bucketed by key. An upsert rewrites only the affected buckets.

    ``merge_fn`` reduces the input to one row per key and preserves the columns. The bucket count
    is fixed when the full table is written. Large buckets are written and read by multiple tasks.
    """

    def __init__(
        self,
        root: Location,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        buckets: int,
    ):
        self.snapshots = SnapshotTable(root, _BUCKET)
        self._keys = keys
        self._fold = merge_fn
        self._buckets = buckets

    def read(
        self, snapshot: Snapshot | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a snapshot (the latest by default), optionally filtered to the given keys."""
        snapshot = snapshot or self.snapshots.latest()
        if keys is None:
            return self.snapshots.read(snapshot).drop(_BUCKET)
        bucket_ids = collect_partition_values(
            self._bucketed(keys, snapshot.notes), _BUCKET
        )
        return semi_join(
            self.snapshots.read(snapshot, bucket_ids).drop(_BUCKET), keys, self._keys
        )

    def replace(
        self, label: str, df: DataFrame, notes: dict[str, str] | None = None
    ) -> Snapshot:
        """Overwrite the table with ``df``. Idempotent per label."""
        notes = (notes or {}) | {"buckets": str(self._buckets)}
        return self.snapshots.replace(label, self._bucketed(df, notes), notes=notes)

    def upsert(
        self, label: str, df: DataFrame, notes: dict[str, str] | None = None
    ) -> Snapshot:
        """Merge ``df`` into the table by key. Idempotent per label."""
        if committed := self.snapshots.labelled(label):
            return committed
        current = self.snapshots.latest()
        if current is None:
            return self.replace(label, self._fold(df), notes)
        notes = current.notes | (notes or {})
        with session.cached(self._fold(df)) as batch_df:
            affected_buckets = collect_partition_values(
                self._bucketed(batch_df, notes), _BUCKET
            )
            existing_df = self.snapshots.read(current, affected_buckets).drop(_BUCKET)
            merged_df = self._bucketed(
                self._fold(existing_df.unionByName(batch_df)), notes
            )
            return self.snapshots.replace(label, merged_df, affected_buckets, notes)

    def _bucketed(self, df: DataFrame, notes: dict[str, str]) -> DataFrame:
        bucket_id = F.pmod(F.xxhash64(*self._keys), F.lit(int(notes["buckets"])))
        return df.withColumn(_BUCKET, bucket_id)
