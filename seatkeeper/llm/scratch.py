"""Intermediate tables in the shared folder, and values cached on Python workers."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession

from seatkeeper import session
from seatkeeper.sources.files import Location

_STEP_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16MB",
}

# Columns are mostly hashes, so dictionary encoding does not help. Small row groups split evenly.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}

Materializer = Callable[[DataFrame], DataFrame]
Value = TypeVar("Value")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    The tables survive executor loss and are deleted when the context exits.
    """
    with ExitStack() as stack:
        for name, value in _STEP_SPARK_CONF.items():
            stack.enter_context(session.setting(spark, name, value))
        staging_dir = stack.enter_context(
            Location(spark, session.get_shared_folder(spark)).staging()
        )

        def materialize(df: DataFrame) -> DataFrame:
            path = (staging_dir / uuid.uuid4().hex).path
            df.write.options(**_PARQUET_OPTIONS).parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


class WorkerSingleton(Generic[Value]):
    """A value built once per Python worker from a small broadcast string, cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[str], Value], source: str
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Value:
        """Return this worker's cached value, building it on first access."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
