"""Validate and deduplicate the raw JSON lines of a log export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.json_values import with_json
from seatkeeper.functions.times import parse_instant
from seatkeeper.operators import logs
from seatkeeper.operators.joins import lookup_join
from seatkeeper.sources.schemas import EXPORTED_ENTRY

_REPORT_FIELDS = (
    "insert_id",
    "log_time",
    "receive_time",
    "log_name",
    "engine_id",
    logs.SERVICE_NAME,
    logs.METHOD_NAME,
    logs.PRINCIPAL_EMAIL,
    logs.PRINCIPAL_SUBJECT,
    "json_payload",
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed ``entry``, or keep its raw text with a rejection ``reason``.

    The reason is ``malformed`` (not a single JSON object), ``missing_field`` (no id, log name or
    receive time) or ``bad_time``. Unknown fields are ignored. Invalid lines never raise an error.
    """
    raw, entry = F.col("_raw"), F.col("entry")
    typed_entry = raw.withField("log_time", parse_instant(raw.log_time)).withField(
        "receive_time", parse_instant(raw.receive_time)
    )
    has_missing_field = (
        raw.insert_id.isNull() | raw.log_name.isNull() | raw.receive_time.isNull()
    )
    has_invalid_time = entry.receive_time.isNull() | (
        raw.log_time.isNotNull() & entry.log_time.isNull()
    )
    reason = (
        F.when(raw.isNull(), "malformed")
        .when(has_missing_field, "missing_field")
        .when(has_invalid_time, "bad_time")
    )
    is_valid = F.col("reason").isNull()
    return (
        with_json(lines, "_raw", F.col("line_text"), "$", EXPORTED_ENTRY)
        .withColumn("entry", typed_entry)
        .withColumn("reason", reason)
        .select(
            "line_id",
            "file_name",
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            "reason",
            F.when(is_valid, entry).alias("entry"),
        )
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with file name, raw text and reason."""
    return validated_lines.filter(F.col("reason").isNotNull()).drop("entry")


def deduplicate_entries(validated_lines: DataFrame) -> DataFrame:
    """Deduplicate log entries by ``insert_id``, keeping the first valid line."""
    return (
        validated_lines.filter(F.col("reason").isNull())
        .groupBy("entry.insert_id")
        .agg(F.min_by("entry", "line_id").alias("entry"))
        .select("entry.*")
    )


def classify_lines(validated_lines: DataFrame) -> DataFrame:
    """Label each line with its rejection reason, ``repeat`` (a duplicate) or ``loaded``.

    Entry fields are populated only for loaded lines.
    """
    lines = validated_lines.withColumn("_id", F.col("entry.insert_id"))
    first_lines = lines.groupBy("_id").agg(F.min("line_id").alias("_first_line"))
    is_first = F.col("line_id") == F.col("_first_line")
    return lookup_join(lines, first_lines, ["_id"]).select(
        "line_id",
        F.coalesce("reason", F.when(is_first, "loaded").otherwise("repeat")).alias(
            "verdict"
        ),
        *(
            F.when(is_first, F.col(f"entry.{path}")).alias(path.rpartition(".")[2])
            for path in _REPORT_FIELDS
        ),
    )
