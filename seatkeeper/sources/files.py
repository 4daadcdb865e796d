"""Path utilities and atomic directory writes for any file system Spark is configured to use."""

import copy
import json
import logging
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatkeeper import session

# Renames are I/O-bound, so run several concurrently.
PARALLEL_RENAMES = 8

_log = logging.getLogger(__name__)


class Location:
    """A file or directory on a Hadoop file system, for path operations and small files only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> "Location":
        return self._at(f"{self.path}/{name}")

    def _at(self, path: str) -> "Location":
        clone = copy.copy(self)
        clone.path = path
        return clone

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return self._at(self.path.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._new_path(self.path))

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._new_path(self.path))

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this directory that match a glob pattern, sorted by name."""
        return [
            self._at(match.getPath().toString()) for match in self._matches(pattern)
        ]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last ``glob`` match, or None, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return (
            self._at(matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def _matches(self, pattern: str):
        return self._system.globStatus(self._new_path(f"{self.path}/{pattern}")) or []

    def stamp(self) -> str:
        """Return a fingerprint of path, size and modification time to detect replaced files."""
        status = self._system.getFileStatus(self._new_path(self.path))
        return f"{self.path} {status.getLen()} {status.getModificationTime()}"

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._new_path(self.path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. It must not exist yet."""
        stream = self._system.create(self._new_path(self.path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this location. The target must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another run")
        self._system.mkdirs(self._new_path(target.parent.path))
        if not self._system.rename(
            self._new_path(self.path), self._new_path(target.path)
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")
        _log.info("published %s", target.path)

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a staging path in this directory, hidden from readers and deleted on exit."""
        staging_path = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._system.delete(self._new_path(staging_path.path), True)

    @contextmanager
    def published(self) -> Iterator["Location"]:
        """Yield a staging path and, on success, publish it here with a single rename."""
        with self.parent.staging() as staging_path:
            yield staging_path
            staging_path.move_to(self)


def read_partitions(
    root: Location, partitions: list[Location], schema: StructType
) -> DataFrame:
    """Read zero or more partition directories of a Parquet table, with columns in schema order."""
    if not partitions:
        return root.spark.createDataFrame([], schema).limit(0)
    reader = root.spark.read.schema(schema).option("basePath", root.path)
    return reader.parquet(*(partition.path for partition in partitions)).select(
        *schema.names
    )


def collect_partition_values(df: DataFrame, partition_col: str) -> set:
    """Collect the distinct values of a low-cardinality partition column, such as day or week."""
    return {row[0] for row in df.select(partition_col).distinct().collect()}


def write_parquet(df: DataFrame, target: Location, *partition_by: str) -> None:
    """Append rows to a Parquet directory, partitioned by the given columns.

    Rebalancing writes a small partition as a single file and splits a large one across tasks.
    """
    if not partition_by:
        df.write.parquet(target.path, "append")
        return
    with all_cores(df.sparkSession):
        df.hint("rebalance", *partition_by).write.parquet(
            target.path, "append", list(partition_by)
        )


@contextmanager
def all_cores(spark: SparkSession) -> Iterator[None]:
    """Limit AQE coalescing so small writes use all cores, as opening files dominates their cost."""
    with session.setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1KB"
    ):
        yield


def append_files(df: DataFrame, table: Location, partition_col: str) -> None:
    """Append rows to a partitioned table by staging new files and moving them into place.

    Spark's append mode would also commit any task output that a killed job left in the table.
    """

    def move_to_partition(file: Location) -> None:
        file.move_to(table / file.parent.name / file.name)

    with table.staging() as staging_path, ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        write_parquet(df, staging_path, partition_col)
        list(
            pool.map(
                move_to_partition, staging_path.glob(f"{partition_col}=*/*.parquet")
            )
        )


def write_once(df: DataFrame, target: Location) -> DataFrame:
    """Write a DataFrame as Parquet unless the target exists, and return the stored data."""
    if not target.exists():
        with target.published() as staging_path:
            write_parquet(df, staging_path)
    return target.spark.read.schema(df.schema).parquet(target.path)


def write_json_once(payload: dict, target: Location) -> dict:
    """Write a small JSON file unless the target exists, and return the stored content."""
    if not target.exists():
        with target.published() as staging_path:
            staging_path.write_text(json.dumps(payload, indent=2))
    return json.loads(target.read_text())
