"""The archive of timestamped CSV audit reports."""

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.sources.files import PARALLEL_RENAMES, Location, all_cores
from seatkeeper.sources.schemas import REPORT_COLUMNS

# A report is a directory of CSV part files at YYYY/MM/DD/HH-MM/usage_audit.csv.
REPORT_NAME = "usage_audit.csv"
_PATH_FORMAT = f"%Y/%m/%d/%H-%M/{REPORT_NAME}"
_REPORT_GLOB = f"[0-9][0-9][0-9][0-9]/??/??/??-??/{REPORT_NAME}"
_PATH_TIMESTAMP_PATTERN = r"(\d{4}/\d\d/\d\d/\d\d-\d\d)/[^/]+(/[^/]+)?$"

# Use standard CSV and preserve values. By default, Spark escapes with backslashes and trims
# whitespace.
_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
CSV_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {**_DIALECT, "multiLine": True, "mode": "FAILFAST"}
_SCHEMA = ", ".join(f"{column} string" for column in REPORT_COLUMNS)


def report_path(report_time: datetime) -> str:
    """Return the report path for a timestamp, relative to the archive root."""
    return report_time.astimezone(UTC).strftime(_PATH_FORMAT)


class ReportArchive:
    """Publishes reports atomically. Replaced reports are kept under ``_replaced`` for auditing."""

    def __init__(self, root: Location):
        self.root = root

    def report_times(self) -> set[datetime]:
        """Return the timestamps of all published reports."""
        prefix = f"{self.root.path}/"
        paths = (
            report_dir.path.removeprefix(prefix)
            for report_dir in self.root.glob(_REPORT_GLOB)
        )
        return {
            datetime.strptime(path, _PATH_FORMAT).replace(tzinfo=UTC) for path in paths
        }

    def publish(self, report_time: datetime, df: DataFrame) -> None:
        """Write one report, preserving row order and filling missing columns with empty strings."""
        columns = [c if c in df.columns else F.lit("").alias(c) for c in REPORT_COLUMNS]
        with self.root.staging() as staging_dir:
            df.select(*columns).write.csv(staging_dir.path, **CSV_WRITE_OPTIONS)
            self._move_in(staging_dir, report_time)

    def publish_many(
        self, df: DataFrame, expected_times: Iterable[datetime] = ()
    ) -> list[datetime]:
        """Write one report per ``window_end`` in a single job, and return their timestamps.

        Each report is sorted by ``last_query_time`` descending. Any of ``expected_times`` with no
        rows gets a header-only report.
        """
        sorted_df = (
            df.withColumn("report", F.unix_seconds("window_end"))
            .orderBy("report", F.desc("last_query_time"), "user_email")
            .select("report", *REPORT_COLUMNS)
        )
        with self.root.staging() as staging_dir, all_cores(df.sparkSession):
            sorted_df.write.partitionBy("report").csv(
                staging_dir.path, **CSV_WRITE_OPTIONS
            )
            report_dirs = {
                datetime.fromtimestamp(
                    int(partition_dir.name.partition("=")[2]), UTC
                ): partition_dir
                for partition_dir in staging_dir.glob("report=*")
            }
            for report_time in set(expected_times) - report_dirs.keys():
                report_dirs[report_time] = (
                    staging_dir / f"report={report_time.timestamp():.0f}"
                )
                header = ",".join(REPORT_COLUMNS) + "\n"
                (report_dirs[report_time] / "part-00000.csv").write_text(header)
            with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
                list(pool.map(self._move_in, report_dirs.values(), report_dirs.keys()))
        return sorted(report_dirs)

    def read(self, report_times: Iterable[datetime] | None = None) -> DataFrame:
        """Read the given reports (all by default), parsing ``report_time`` from each file path."""
        selected_times = self.report_times() if report_times is None else report_times
        paths = [
            (self.root / report_path(report_time)).path
            for report_time in sorted(selected_times)
        ]
        spark = self.root.spark
        if not paths:
            return spark.createDataFrame([], f"report_time timestamp, {_SCHEMA}")
        path_timestamp = F.regexp_extract(
            "_metadata.file_path", _PATH_TIMESTAMP_PATTERN, 1
        )
        return spark.read.csv(paths, _SCHEMA, **_CSV_READ_OPTIONS).select(
            F.to_timestamp(path_timestamp, "yyyy/MM/dd/HH-mm").alias("report_time"),
            *(F.coalesce(column, F.lit("")).alias(column) for column in REPORT_COLUMNS),
        )

    def _move_in(self, source_dir: Location, report_time: datetime) -> None:
        target_dir = self.root / report_path(report_time)
        if target_dir.exists():
            backup_name = f"{report_time:%Y-%m-%d-%H-%M}-{uuid.uuid4().hex}.csv"
            target_dir.move_to(self.root / "_replaced" / backup_name)
        source_dir.move_to(target_dir)
