"""Run context: settings, input tables and output directory."""

import copy
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatkeeper.operators import logs
from seatkeeper.operators.activity import latest_calls, get_principal_calls
from seatkeeper.operators.licenses import license_details, filter_by_subscriptions
from seatkeeper.operators.products import ProductCatalog
from seatkeeper.operators.retention import with_last_calls
from seatkeeper.operators.updates import to_stored_schema
from seatkeeper.settings import DEFAULTS, Settings
from seatkeeper.sources.outputs import Outputs
from seatkeeper.sources.schemas import INPUTS, LICENSE_COLUMNS
from seatkeeper.sources.snapshots import Snapshot
from seatkeeper.sources.tables import Tables


class Run:
    """Execution context for queries, jobs and streams. Construction performs no I/O."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.settings = settings
        self.service = settings.service
        self.tables = Tables(spark, data_dir, settings.locations)

    @cached_property
    def outputs(self) -> Outputs:
        """The stores under the output directory."""
        return Outputs(
            self.spark, self.settings.output_dir, self.settings.table_buckets
        )

    def named(self, run_id: str) -> "Run":
        """Return a copy with the given run ID and the same inputs, outputs and as-of time."""
        clone = copy.copy(self)
        clone.outputs, clone.settings = self.outputs, replace(
            self.settings, run_id=run_id
        )
        return clone

    def refuse_dry_run(self, action: str) -> None:
        """Raise ``ValueError`` in dry-run mode, for jobs whose writes cannot be simulated."""
        if self.settings.dry_run:
            raise ValueError(f"a dry run cannot {action}")

    def load_id(self, table_name: str) -> str:
        """Return a table's load ID: the run ID if set, otherwise the table's fingerprint."""
        return self.settings.run_id or self.tables.fingerprint(table_name)

    def _may_have_stored(self) -> bool:
        return bool(self.settings.output_dir) or "outputs" in vars(self)

    def license_snapshot(self) -> Snapshot | None:
        """Return the latest licence snapshot, or None if it is missing or stale.

        A snapshot is stale if the content of the input listing has since changed.
        """
        if not self._may_have_stored():
            return None
        latest = self.outputs.licenses.snapshots.latest()
        if latest is None or latest.notes["files"] == self.tables.fingerprint(
            "user_licenses"
        ):
            return latest
        return (
            latest
            if latest.notes["listing"] == self.tables.digest("user_licenses")
            else None
        )

    def stored_licenses(self) -> DataFrame:
        """Return the current licence table for all subscriptions, including soft-deleted rows."""
        if snapshot := self.license_snapshot():
            return to_stored_schema(self.outputs.licenses.read(snapshot))
        return to_stored_schema(self.tables["user_licenses"])

    def licenses(self, stored_df: DataFrame | None = None) -> DataFrame:
        """Return the governed subscriptions' licences, from ``stored_df`` or the current table."""
        if stored_df is None and self.license_snapshot() is None:
            return self._governed(self.tables["user_licenses"])
        df = self.stored_licenses() if stored_df is None else stored_df
        return self._governed(df.filter(~F.col("deleted")).select(*LICENSE_COLUMNS))

    def subscriptions(self) -> DataFrame:
        """Return the governed subscriptions with their errors."""
        return self._governed(self.tables["subscriptions"])

    def _governed(self, df: DataFrame) -> DataFrame:
        subscriptions = self.settings.subscriptions
        return filter_by_subscriptions(df, subscriptions) if subscriptions else df

    def products(self) -> ProductCatalog:
        """Return the catalog that maps licence configurations to product names."""
        configs = self.tables["license_configs"]
        names = self.tables["product_names"]
        return ProductCatalog(configs, names, self.service.default_product)

    def license_details(self) -> DataFrame:
        """Return the licence description for each holder."""
        return license_details(self.licenses(), self.products())

    def requests(self, kind: str, emails: Sequence[str] = ()) -> DataFrame:
        """Build requests of one kind for ``emails`` if given, or read from ``user_requests``."""
        if emails:
            rows = [
                (request_id, kind, email, False)
                for request_id, email in enumerate(emails, 1)
            ]
            return self.spark.createDataFrame(rows, INPUTS["user_requests"])
        return self.tables["user_requests"].filter(F.col("request_kind") == kind)

    def call_history(self) -> DataFrame:
        """Return the log plus the last call of each principal whose stored entries have expired."""
        entries = self.tables["log_entries"]
        if self._may_have_stored() and self.outputs.log_retention.has_expired():
            return with_last_calls(
                entries, self.outputs.log_retention.totals(), self.service
            )
        return entries

    def latest_calls(self) -> DataFrame:
        """Return each principal's latest call across the full history."""
        return latest_calls(get_principal_calls(self.call_history(), self.service))

    def all_queries(self) -> DataFrame:
        """Return all user queries in the log."""
        return logs.get_user_queries(self.tables["log_entries"], self.service)

    def past_queries(self, since: datetime | None = None) -> DataFrame:
        """Return user queries up to and including ``as_of``, starting at ``since`` if given."""
        entries = logs.filter_by_time_range(
            self.tables["log_entries"], since, self.settings.as_of
        )
        return logs.get_user_queries(entries, self.service)

    def recent_queries(self) -> DataFrame:
        """Return user queries between the inactivity cutoff and ``as_of``, inclusive."""
        return self.past_queries(self.settings.cutoff)

    def all_prompts(self) -> DataFrame:
        """Return all prompts in the log."""
        return logs.get_prompts(self.tables["log_entries"], self.service)
