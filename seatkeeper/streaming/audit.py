"""Daily audit reports, published incrementally from the log stream."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatkeeper.operators import audit, logs
from seatkeeper.sources.files import collect_partition_values
from seatkeeper.streaming.base import Stream
from seatkeeper.streaming.journal import Journal, get_new_keys

# Each fact is a query or a prompt, partitioned by the end date of its window.
_FACT_SCHEMA = """
    caller string, user_email string, log_time timestamp,
    prompt_id string, prompt_time timestamp, prompt string, window_end timestamp, day date"""
_FACT_KEY = ("day", "caller", "log_time", "prompt_id")


class IncrementalAudit(Stream):
    """Publishes a report when its window closes and republishes it when late data arrives."""

    name = "incremental_audit"
    lookups = ("user_licenses", "license_configs", "product_names")
    pinned = ("report_hour",)

    @property
    def journal(self) -> Journal:
        """The journal of queries and prompts for all windows, open or closed."""
        return Journal(self.folder / "journal", StructType.fromDDL(_FACT_SCHEMA))

    def transform(self, df: DataFrame) -> DataFrame:
        service = self.run.service
        hour = self.run.settings.report_hour
        queries = audit.assign_daily_windows(
            logs.get_user_queries(df, service), "log_time", hour
        )
        prompts = audit.assign_daily_windows(
            logs.get_prompts(df, service), "prompt_time", hour
        )
        return (
            queries.unionByName(prompts, allowMissingColumns=True)
            .withColumn("day", F.to_date("window_end"))
            .select(*StructType.fromDDL(_FACT_SCHEMA).names)
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        batch_days = self.journal.append(batch_df, label)
        pending_days = self._unpublished()
        if published_days := batch_days - pending_days:
            pending_days |= collect_partition_values(
                get_new_keys(self.journal.read(published_days), label, _FACT_KEY), "day"
            )
        self._publish(pending_days)

    def follow_clock(self) -> None:
        """Publish reports for windows that have closed since their last entry arrived."""
        self._publish(self._unpublished())

    def result(self) -> DataFrame:
        closed_window_ends = map(self._window_end, self._closed(self.journal.days()))
        return audit.with_window_bounds(self.outputs.reports.read(closed_window_ends))

    def _unpublished(self) -> set[date]:
        published_times = self.outputs.reports.report_times()
        return {
            day
            for day in self.journal.days()
            if self._window_end(day) not in published_times
        }

    def _publish(self, days: set[date]) -> None:
        """Publish reports for the given days, skipping windows that are still open."""
        days = self._closed(days)
        if not days:
            return
        facts = self.journal.read(days)
        is_prompt = F.col("prompt_id").isNotNull()
        queries = facts.filter(~is_prompt)
        prompts = facts.filter(is_prompt)
        license_details = self.run.license_details()
        audit_df = audit.build_audit_rows(
            queries, prompts, license_details, self.run.service, ["window_end"]
        )
        self.outputs.reports.publish_many(audit_df, map(self._window_end, days))

    def _closed(self, days: set[date]) -> set[date]:
        now = self.clock()
        return {day for day in days if self._window_end(day) <= now}

    def _window_end(self, day: date) -> datetime:
        return datetime.combine(day, time(self.run.settings.report_hour), UTC)
