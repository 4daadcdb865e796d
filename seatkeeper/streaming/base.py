"""Base class for streams: startup, checkpoint recovery and batch labels for idempotent replay."""

import json
from abc import ABC, abstractmethod
from datetime import UTC, datetime
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatkeeper import session
from seatkeeper.jobs import restarts
from seatkeeper.run import Run


class Stream(ABC):
    """Reads one input table as a stream and maintains a result in the run's output folder.

    Attributes:
        name: The stream name, also used as its folder name.
        source: The input table to stream.
        lookups: The static lookup tables that the stream reads.
        pinned: Settings that the stored state depends on, which must not change across restarts.
        output_mode: The Spark output mode for the result of ``transform``.
    """

    name: str
    source = "log_entries"
    lookups: tuple[str, ...] = ()
    pinned: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, run: Run):
        self.run = run
        self.outputs = run.outputs
        self.folder = run.outputs.stream_folder(self.name)
        self._checkpoint = self.folder / "checkpoint"
        self._is_live = False

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``, allowing pushdown to the source scan."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Merge a micro-batch into the stored result. Must be idempotent for a given label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    def set_up(self) -> None:
        """Validate the inputs and settings before anything is written."""
        tables = self.run.tables
        tables.check(*self.lookups)
        if tables[self.source].inputFiles():
            tables.check(self.source)
        if self.pinned:
            settings = self.run.settings
            restarts.pin_settings(
                self.folder, {name: getattr(settings, name) for name in self.pinned}
            )

    def follow_clock(self) -> None:
        """Apply updates that depend only on the current time. A no-op by default."""

    def clock(self) -> datetime:
        """Return wall-clock time when running continuously, or the as-of time in catch-up mode."""
        return datetime.now(UTC) if self._is_live else self.run.settings.as_of

    def keep_running(
        self,
        interval: str,
        files_per_batch: int | None = None,
        stop: Event | None = None,
    ) -> None:
        """Process new files at an interval such as ``5 minutes`` until ``stop`` is set.

        Uses wall-clock time, so windows close and alerts become due even if no files arrive.
        """
        epoch_plus_interval = F.timestamp_micros(F.lit(0)) + F.lit(interval).try_cast(
            "interval"
        )
        interval_micros = (
            self.run.spark.range(1)
            .select(F.unix_micros(epoch_plus_interval))
            .first()[0]
        )
        if interval_micros is None:
            raise ValueError(f"{interval!r} is not an interval such as '5 minutes'")
        self._is_live, stop = True, stop or Event()
        while not stop.is_set():
            self.run.tables.refresh()
            self._advance(files_per_batch)
            stop.wait(interval_micros / 1e6)

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all new files, then stop and return the stored result."""
        self._advance(files_per_batch)
        return self.result()

    def _start(self, files_per_batch: int | None) -> StreamingQuery:
        self.set_up()
        return (
            self.transform(self.run.tables.stream(self.source, files_per_batch))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint.path)
            .foreachBatch(self._store_batch)
            .trigger(availableNow=True)
            .start()
        )

    def _advance(self, files_per_batch: int | None) -> None:
        self._start(files_per_batch).awaitTermination()
        if self._checkpoint.last_match("commits/*") is None:
            # A source with no files triggers no micro-batch, so write an empty result explicitly.
            self.store(self.transform(self.run.tables[self.source].limit(0)), "empty")
        self.follow_clock()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so the label includes the query ID.
        query_id = json.loads((self._checkpoint / "metadata").read_text())["id"]
        self.run.tables.refresh()
        # Spark may disable adaptive query execution (AQE) for streams, but the merges rely on it.
        with session.setting(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        ):
            self.store(batch_df, f"{query_id[:8]}-{batch_id}")
