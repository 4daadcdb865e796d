"""Job that loads the vendor's usage export."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.operators import usage
from seatkeeper.run import Run
from seatkeeper.sources.files import collect_partition_values


@dataclass(frozen=True)
class UsageLoadResult:
    """The daily partitions as stored after the load, and the quarantined rows with reasons."""

    loaded: DataFrame
    refused: DataFrame


def load_metrics(run: Run) -> UsageLoadResult:
    """Overwrite the daily partitions the export covers with its valid rows; quarantine the rest."""
    run.tables.check("usage_metrics")
    export = run.tables["usage_metrics"]
    load_id = run.load_id("usage_metrics")
    validated = usage.validate_rows(export)
    is_valid = F.col("reason").isNull()
    quarantined = run.outputs.quarantine("usage_metrics").record(
        load_id, validated.filter(~is_valid)
    )
    days = collect_partition_values(usage.filter_valid_dates(export), "usage_day")
    valid_rows = validated.filter(is_valid).drop("usage_date", "reason")
    table = run.outputs.usage_metrics
    # The partition overwrite is idempotent, and must rerun if another export was loaded in between.
    version = table.replace(f"{load_id}-{uuid.uuid4().hex[:8]}", valid_rows, days)
    return UsageLoadResult(table.read(version, days), quarantined)
