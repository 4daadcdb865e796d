"""Storage for nested log entries, as Parquet partitioned by UTC date."""

import json
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatkeeper import session
from seatkeeper.sources import schemas
from seatkeeper.sources.files import (
    Location,
    append_files,
    write_json_once,
    collect_partition_values,
    read_partitions,
    write_parquet,
)

# The load_id of the entries that came from the existing log rather than from an export.
INITIAL_LOAD = "initial"

_INITIAL_LOAD_MARKER = "_initial_load_done"
_SCHEMA = f"{schemas.LOG_ENTRIES}, load_id string, log_date date"
_INDEX_SCHEMA = "id_hash bigint, log_date date, bucket int"
_INDEX_BUCKETS = 8

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LogStore:
    """Stores log entries partitioned by ``log_date`` and tagged with their ``load_id``.

    Entries without a timestamp have a null ``log_date``.

    Attributes:
        root: Location of the deduplicated log, one row per entry. Loads append to it.
        deliveries: Location of the raw existing log, including duplicates. Written on registration.
    """

    def __init__(self, root: Location):
        self.root = root
        self.deliveries = root.parent / f"{root.name}_deliveries"
        self._index = root.parent / f"{root.name}_ids"
        self._names = root.parent / f"{root.name}_names"

    def read(self) -> DataFrame:
        """Read all stored entries."""
        return _read(self.root, [self.root], _SCHEMA)

    def load_initial(self, df: DataFrame) -> None:
        """Deduplicate and store the existing log, unless the initial load has already completed."""
        if not self.root.exists():
            with self.root.published() as staging_dir:
                write_parquet(
                    _to_stored_schema(df.distinct(), INITIAL_LOAD),
                    staging_dir,
                    "log_date",
                )
                (staging_dir / _INITIAL_LOAD_MARKER).write_text("")
        elif not (self.root / _INITIAL_LOAD_MARKER).exists():
            self.add_new(INITIAL_LOAD, df.distinct())
            (self.root / _INITIAL_LOAD_MARKER).write_text("")

    def add_new(
        self, load_id: str, entries_df: DataFrame, skip_index_lookup: bool = False
    ) -> None:
        """Append the entries whose ``insert_id`` is not stored yet.

        A compact ID index prunes the duplicate check to the date partitions that may contain the
        incoming IDs. With ``skip_index_lookup``, only the incoming entries' own partitions are
        checked. The index is written before the data, so it can have false positives but no false
        negatives, and an interrupted load is safe to retry.
        """
        if not self._index.exists():
            with self._index.published() as staging_dir:
                write_parquet(_build_index_rows(self.read()), staging_dir, "bucket")
        incoming_df = session.checkpoint(_to_stored_schema(entries_df, load_id))
        candidates_df = incoming_df
        if not skip_index_lookup:
            index_df = _read(self._index, [self._index], _INDEX_SCHEMA)
            candidates_df = index_df.join(
                _build_index_rows(incoming_df), ["bucket", "id_hash"], "left_semi"
            )
        log_dates = collect_partition_values(candidates_df, "log_date")
        stored_df = _read(
            self.root,
            [self.root / f"log_date={d or _NULL_PARTITION}" for d in log_dates],
            _SCHEMA,
        )
        # Semi-join first so Spark can broadcast a small load and avoid shuffling the stored IDs.
        existing_df = stored_df.join(incoming_df, "insert_id", "left_semi")
        new_df = incoming_df.join(existing_df, "insert_id", "left_anti")
        append_files(_build_index_rows(new_df), self._index, "bucket")
        append_files(new_df, self.root, "log_date")
        self._announce(incoming_df)

    def register(self, df: DataFrame, dataset: str, view: str) -> bool:
        """Register the log as the catalog view ``dataset.view`` and return whether it was created.

        The view unions the raw rows of ``df`` with the entries appended by past and future loads.
        """
        spark = self.root.spark
        qualified_view, delivered_table, loaded_table = (
            f"{_quote_identifier(dataset)}.{_quote_identifier(view + suffix)}"
            for suffix in ("", "_delivered", "_loaded")
        )
        is_new = not spark.catalog.tableExists(qualified_view)
        if not is_new and not spark.catalog.tableExists(delivered_table):
            raise ValueError(
                f"{qualified_view} already names something other than this log"
            )
        if not self.deliveries.exists():
            with self.deliveries.published() as staging_dir:
                write_parquet(
                    _to_stored_schema(df, INITIAL_LOAD), staging_dir, "log_date"
                )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(dataset)} LOCATION :path",
            {"path": (self.root.parent / "datasets" / dataset).path},
        )
        for table, table_dir in (
            (delivered_table, self.deliveries),
            (loaded_table, self.root),
        ):
            _register_table(table, table_dir)
            if is_new and table_dir.exists():
                spark.catalog.recoverPartitions(table)
        write_json_once(
            {"table": loaded_table},
            self._names / f"{sha256(loaded_table.encode()).hexdigest()}.json",
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {qualified_view} AS SELECT * FROM {delivered_table}"
            f" UNION ALL SELECT * FROM {loaded_table} WHERE load_id <> '{INITIAL_LOAD}'"
        )
        return is_new

    def _announce(self, entries_df: DataFrame) -> None:
        """Add the entries' date partitions to every catalog table registered for this log."""
        spark = self.root.spark
        tables = (
            json.loads(metadata_file.read_text())["table"]
            for metadata_file in self._names.glob("*.json")
        )
        for table in filter(spark.catalog.tableExists, tables):
            date_literals = (
                f"'{day}'" if day else "null"
                for day in collect_partition_values(entries_df, "log_date")
            )
            if partition_specs := " ".join(
                f"PARTITION (log_date = {day})" for day in date_literals
            ):
                spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
                spark.catalog.refreshTable(table)


def _register_table(table: str, table_dir: Location) -> None:
    table_dir.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_SCHEMA})"
        " USING parquet PARTITIONED BY (log_date) LOCATION :path",
        {"path": table_dir.path},
    )
    table_metadata = table_dir.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    if ("Location", table_dir.path) not in (row[:2] for row in table_metadata):
        raise ValueError(f"{table} already names something other than this log")


def _read(root: Location, directories: list[Location], schema: str) -> DataFrame:
    return read_partitions(
        root, list(filter(Location.exists, directories)), StructType.fromDDL(schema)
    )


def _build_index_rows(entries_df: DataFrame) -> DataFrame:
    id_hash = F.xxhash64("insert_id")
    bucket = F.pmod(id_hash, F.lit(_INDEX_BUCKETS)).cast("int")
    return entries_df.select(
        id_hash.alias("id_hash"), "log_date", bucket.alias("bucket")
    )


def _to_stored_schema(entries_df: DataFrame, load_id: str) -> DataFrame:
    added_columns = {"load_id": F.lit(load_id), "log_date": F.to_date("log_time")}
    return entries_df.withColumns(added_columns).select(
        *StructType.fromDDL(_SCHEMA).names
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
