"""Append-only tables, such as the audit trail, in plain partitioned Parquet for portability."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seatkeeper.sources.files import Location, read_partitions, write_once


class Ledger:
    """A table with one partition per run or load, each written atomically and at most once."""

    def __init__(self, root: Location, partition_col: str):
        self.root = root
        self.column = partition_col

    def has(self, label: str) -> bool:
        """Return whether a partition exists for the given run or load."""
        return self._folder(label).exists()

    def labels(self) -> list[str]:
        """Return the sorted labels of all recorded runs or loads."""
        return [
            folder.name.partition("=")[2]
            for folder in self.root.glob(f"{self.column}=*")
        ]

    def record(self, label: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the label's partition unless it exists, and return the stored rows."""
        return write_once(df, self._folder(label))

    def read(self, schema_ddl: str) -> DataFrame:
        """Read all partitions. The schema must include the partition column."""
        schema = StructType.fromDDL(schema_ddl)
        return read_partitions(
            self.root, [self.root] if self.root.exists() else [], schema
        )

    def _folder(self, label: str) -> Location:
        return self.root / f"{self.column}={label}"
