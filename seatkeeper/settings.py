"""Run configuration: the governed service, as-of time and policy settings."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

# Each run uses a single as-of time. The library default is pinned to the end of the sample data
# for reproducibility; the CLI defaults to the current time instead.
SAMPLE_AS_OF = datetime(2024, 1, 30, 21, tzinfo=UTC)

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


@dataclass(frozen=True)
class Service:
    """Settings that identify the governed service in logs and licences."""

    name: str = "assist.api.example"
    default_product: str = "Assist Enterprise"
    machine_suffix: str = ".serviceaccount.example"
    # A call is a query if its method name contains one of these.
    query_methods: tuple[str, ...] = (
        "StreamAssist",
        "SearchService.Search",
        "ConversationalSearchService.AnswerQuery",
        "ConversationalSearchService.ConverseConversation",
    )
    search_method: str = "SearchService.Search"
    prompt_log: str = "projects/hq/logs/assist.api.example%2Fuser_activity"
    prompt_path: str = "$.request.query.parts[0].text"
    # A prompt can match a query if their timestamps differ by less than this.
    prompt_tolerance_ms: int = 30_000

    def __post_init__(self) -> None:
        if not self.query_methods:
            raise ValueError("query_methods must name at least one method")
        if not self.machine_suffix:
            raise ValueError("machine_suffix must not be empty")
        if self.prompt_tolerance_ms < 1:
            raise ValueError("prompt_tolerance_ms must be at least 1")


@dataclass(frozen=True)
class Settings:
    """Settings for a single run, validated on construction.

    Attributes:
        as_of: Reference time for the run. Must be timezone-aware and is normalised to UTC.
        inactivity_days: A user or seat idle for more than this many days is inactive.
        hours_back: Length of the usage audit window, in hours.
        days_back: Lookback period of the daily usage report, in days before ``as_of``.
        retention_days: Stored log entries expire once their date is more than this many days ago.
        report_hour: The UTC hour at which each daily audit window ends.
        dry_run: Evaluate and log revocations without modifying licences.
        faithful_redeliveries: Assume that redelivered log entries are identical to the original.
            Loads then deduplicate against the entry's own day instead of the entire stored log.
        subscriptions: Subscriptions to govern, in scan order, as projects or full parent
            resources. Others are excluded and left unchanged. Defaults to all, in listing order.
        table_buckets: Number of hash buckets for a new keyed table. Increase for large tables.
        run_id: Identifies the run, so that a restart resumes it instead of repeating it.
        output_dir: Job output directory. Defaults to a new one under the checkpoint directory.
        locations: Locations of input tables outside the data directory, keyed by table name. Each
            value is a path, or ``catalog:`` followed by the name of a catalog table.
        service: The governed service.
    """

    as_of: datetime = SAMPLE_AS_OF
    inactivity_days: int = 45
    hours_back: int = 24
    days_back: int = 30
    retention_days: int = 90
    report_hour: int = 21
    dry_run: bool = False
    faithful_redeliveries: bool = False
    subscriptions: tuple[str, ...] | None = None
    table_buckets: int = 8
    run_id: str | None = None
    output_dir: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    service: Service = Service()

    def __post_init__(self) -> None:
        if self.as_of.utcoffset() is None:
            raise ValueError("as_of must carry a time zone")
        object.__setattr__(self, "as_of", self.as_of.astimezone(UTC))
        if self.inactivity_days < 1:
            raise ValueError("inactivity_days must be at least 1")
        if self.hours_back < 1:
            raise ValueError("hours_back must be at least 1")
        if self.days_back < 0:
            raise ValueError("days_back must not be negative")
        if self.retention_days < 0:
            raise ValueError("retention_days must not be negative")
        if not 0 <= self.report_hour <= 23:
            raise ValueError("report_hour must be from 0 to 23")
        if self.subscriptions is not None and not self.subscriptions:
            raise ValueError("name at least one subscription")
        if self.table_buckets < 1:
            raise ValueError("table_buckets must be at least 1")
        if self.run_id is not None and not _RUN_ID_PATTERN.fullmatch(self.run_id):
            raise ValueError("run_id may hold only letters, digits, '.', '_' and '-'")

    @property
    def today(self) -> date:
        """The UTC date of ``as_of``."""
        return self.as_of.date()

    @property
    def threshold(self) -> timedelta:
        """The inactivity threshold as a duration."""
        return timedelta(days=self.inactivity_days)

    @property
    def cutoff(self) -> datetime:
        """The inactivity cutoff. Seats last used before this time are dormant."""
        return self.as_of - self.threshold

    @property
    def first_kept_day(self) -> date:
        """The earliest date within the log retention period."""
        return self.today - timedelta(days=self.retention_days)

    @property
    def window_start(self) -> datetime:
        """The inclusive start of the usage audit window, which ends at ``as_of``."""
        return self.as_of - timedelta(hours=self.hours_back)

    @property
    def run_name(self) -> str:
        """The run ID if set, otherwise a date-based name with a separate prefix for dry runs."""
        return self.run_id or f"{'dry' if self.dry_run else 'run'}-{self.today}"


DEFAULTS = Settings()
