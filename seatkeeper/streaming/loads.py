"""Streaming versions of the batch load jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.jobs import licenses, logs
from seatkeeper.operators import log_export, usage
from seatkeeper.operators.joins import replace_groups
from seatkeeper.streaming.base import Stream


class LogIngest(Stream):
    """Appends each exported entry to the log table exactly once and quarantines invalid lines."""

    name = "log_ingest"
    source = "log_export_lines"

    def transform(self, df: DataFrame) -> DataFrame:
        return log_export.validate_lines(df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        with session.cached(batch_df):
            logs.load_lines(self.run, label, batch_df)

    def result(self) -> DataFrame:
        """Return one row per loaded entry and one per quarantined line."""
        loaded_df = self.outputs.log.read().select(
            "insert_id", F.lit("loaded").alias("verdict"), "log_time", "log_name"
        )
        quarantined_df = self.outputs.quarantine(self.source).read(
            "line_id bigint, reason string"
        )
        return loaded_df.unionByName(
            quarantined_df.withColumnRenamed("reason", "verdict"),
            allowMissingColumns=True,
        ).select("insert_id", "line_id", "verdict", "log_time", "log_name")


class LicenseUpdates(Stream):
    """Merges updates into the licence table in update order, regardless of arrival order."""

    name = "license_updates"
    source = "license_updates"
    lookups = ("user_licenses",)

    def set_up(self) -> None:
        self.run.refuse_dry_run("apply licence updates")
        super().set_up()

    def transform(self, df: DataFrame) -> DataFrame:
        return df

    def store(self, batch_df: DataFrame, label: str) -> None:
        licenses.merge_updates(self.run, label, batch_df)

    def result(self) -> DataFrame:
        return licenses.get_license_records(self.run).drop(
            "create_time", "last_login_time"
        )


class DailyUsage(Stream):
    """Maintains daily usage totals, accepting arbitrarily late data.

    Adding to a sum is not idempotent, so totals are held in Spark's state store, one row per day,
    engine and data source. Each micro-batch emits the updated totals of the groups that changed.
    """

    name = "daily_usage"
    source = "usage_metrics"
    output_mode = "update"

    def transform(self, df: DataFrame) -> DataFrame:
        return usage.compute_daily_totals(df).withColumn(
            "week", F.trunc("usage_day", "week")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        table = self.outputs.daily_usage
        if table.labelled(label):
            # A replayed batch must still be computed, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(label, batch_df, partial(replace_groups, keys=usage.DAILY_KEY))

    def result(self) -> DataFrame:
        return self.outputs.daily_usage.read().drop("week")
