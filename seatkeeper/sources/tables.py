"""Loading and schema validation for a run's input tables."""

import hashlib
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from seatkeeper import session
from seatkeeper.functions.digests import content_digest
from seatkeeper.sources import schemas
from seatkeeper.sources.files import Location

_CATALOG_PREFIX = "catalog:"
_FORMAT_BY_SUFFIX = {"json": "json", "jsonl": "json", "orc": "orc"}


class InputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


class Tables:
    """Loads each input table from ``<data_dir>/<name>.parquet``, a file or a directory.

    ``locations`` overrides the source of individual tables with either a path or a catalog table
    (``catalog:dataset.table``). JSON Lines and ORC are inferred from the path's extension; any
    other path is read as Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = session.configure_session(spark)
        self._checked: set[str] = set()
        self._opened: dict[str, DataFrame] = {}
        self._fingerprints: dict[str, str] = {}
        self._digests: dict[str, str] = {}
        self._locations = {
            name: f"{data_dir}/{name}.parquet" for name in schemas.INPUTS
        }
        for name, location in (locations or {}).items():
            if name not in schemas.INPUTS:
                raise InputError(
                    f"unknown table {name}; choose from {', '.join(schemas.INPUTS)}"
                )
            self._locations[name] = location

    def __getitem__(self, name: str) -> DataFrame:
        """Return a validated table in its declared schema. Files are listed on first access."""
        if name not in self._opened:
            df = self._load(name, schemas.INPUTS[name])
            try:
                self.check(name)
            except InputError:
                # A streaming source directory with no files yet has no schema to validate.
                if self._locations[name].startswith(_CATALOG_PREFIX) or df.inputFiles():
                    raise
            self._opened[name] = df
        return self._opened[name]

    def exists(self, name: str) -> bool:
        """Return whether an optional table exists."""
        location = self._locations[name]
        if location.startswith(_CATALOG_PREFIX):
            return self.spark.catalog.tableExists(
                location.removeprefix(_CATALOG_PREFIX)
            )
        return Location(self.spark, location).exists()

    def refresh(self) -> None:
        """Invalidate cached DataFrames and hashes so that the next access lists files again."""
        self._opened.clear()
        self._fingerprints.clear()
        self._digests.clear()

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream a table's existing and future files using its declared schema."""
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        location = self._locations[name]
        if location.startswith(_CATALOG_PREFIX):
            return reader.table(location.removeprefix(_CATALOG_PREFIX))
        source = Location(self.spark, location)
        # File streams require a directory or a glob, so pass a single file as a glob pattern.
        path = (
            f"{source.parent.path}/{{{source.name}}}"
            if source.is_file()
            else source.path
        )
        return reader.load(path, _infer_format(location), schemas.INPUTS[name])

    def check(self, *names: str) -> None:
        """Raise ``InputError`` unless the tables exist and match their declared schemas.

        Reading with an explicit schema fills missing columns with nulls, so a licence table without
        login times would make every user look inactive. Each table is validated on first read, and
        jobs validate all their inputs before writing.
        """
        unchecked_names = sorted(set(names) - self._checked)
        errors = [
            f"{name}: {error}"
            for name in unchecked_names
            for error in self._problems(name)
        ]
        if errors:
            raise InputError("; ".join(errors))
        self._checked.update(unchecked_names)

    def fingerprint(self, name: str) -> str:
        """Return a short hash identifying a table's current files, used to detect repeat loads."""
        if name not in self._fingerprints:
            digest = hashlib.sha256()
            for uri in sorted(self[name].inputFiles()):
                digest.update(Location(self.spark, unquote(uri)).stamp().encode())
            self._fingerprints[name] = digest.hexdigest()[:16]
        return self._fingerprints[name]

    def digest(self, name: str) -> str:
        """Return a short content hash of a table's rows. Copying the files does not change it."""
        if name not in self._digests:
            self._digests[name] = (
                self[name].agg(content_digest(*self[name].columns)).first()[0]
            )
        return self._digests[name]

    def _load(self, name: str, schema: str | None) -> DataFrame:
        location = self._locations[name]
        try:
            if location.startswith(_CATALOG_PREFIX):
                return self.spark.read.table(location.removeprefix(_CATALOG_PREFIX))
            # Merge schemas because each audit trail file has only the columns for its record type.
            reader = self.spark.read.option("mergeSchema", name == "trail_entries")
            return reader.load(location, _infer_format(location), schema)
        except AnalysisException as error:
            raise InputError(f"{name}: {error.getMessage()}") from error

    def _problems(self, name: str) -> Iterator[str]:
        location = self._locations[name]
        if _infer_format(location) != "json":
            expected_schema = StructType.fromDDL(schemas.INPUTS[name])
            yield from schema_problems(expected_schema, self._load(name, None).schema)
        elif not self._load(name, schemas.INPUTS[name]).isEmpty():
            lines_df = self.spark.read.text(location)
            for key in schemas.REQUIRED_JSON_KEYS.get(name, ()):
                matches_df = lines_df.filter(F.col("value").rlike(rf'"{key}"\s*:'))
                if key not in lines_df.columns and matches_df.isEmpty():
                    yield f"{key} is missing"


def schema_problems(
    expected: DataType, actual: DataType, path: str = ""
) -> Iterator[str]:
    """Recursively yield errors for missing fields and type mismatches. Extra fields are allowed."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from schema_problems(
                    field.dataType, actual[field.name].dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from schema_problems(expected.elementType, actual.elementType, path)
    elif actual != expected and (expected, actual) != (
        TimestampType(),
        TimestampNTZType(),
    ):
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"


def _infer_format(location: str) -> str:
    return _FORMAT_BY_SUFFIX.get(location.rstrip("/").rpartition(".")[2], "parquet")
