"""An append-only journal of facts, used to recompute a stream's results when late data arrives."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seatkeeper.operators.joins import semi_join, anti_join
from seatkeeper.sources.files import Location, read_partitions, write_parquet


class Journal:
    """A Parquet table of facts, partitioned by ``day`` and then by ``batch``.

    Replaying a batch appends its rows again. This is safe because readers already have to
    deduplicate redelivered entries.
    """

    def __init__(self, root: Location, schema: StructType):
        self.root = root
        self._schema = StructType([*schema, StructField("batch", StringType())])

    def append(self, facts: DataFrame, label: str) -> set[date]:
        """Append a batch's facts and return the dates of the affected partitions."""
        write_parquet(
            facts.withColumn("batch", F.lit(label)), self.root, "day", "batch"
        )
        return {
            _parse_partition_date(folder.parent)
            for folder in self.root.glob(f"day=*/batch={label}")
        }

    def days(self) -> set[date]:
        """Return the dates of all existing partitions."""
        return set(map(_parse_partition_date, self.root.glob("day=*")))

    def read(self, days: set[date]) -> DataFrame:
        """Read the given existing day partitions without listing any others."""
        folders = [self.root / f"day={day}" for day in sorted(days)]
        return read_partitions(self.root, folders, self._schema)


def get_new_keys(facts: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    """Return the keys in ``facts`` that appear only in the batch with the given label."""
    in_batch = F.col("batch") == label
    batch_keys = facts.filter(in_batch).select(*keys)
    return anti_join(
        batch_keys, semi_join(facts.filter(~in_batch), batch_keys, keys), keys
    )


def _parse_partition_date(folder: Location) -> date:
    return date.fromisoformat(folder.name.removeprefix("day="))
