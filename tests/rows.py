"""Builders for small test input tables. All users, prompts and errors are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatkeeper.plans import QUERIES
from seatkeeper.plans.sql import get_sql
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings
from seatkeeper.sources.schemas import INPUTS
from tests.comparing import assert_matches_sql

SERVICE = DEFAULTS.service

# Test timestamps are naive UTC datetimes, matching what Spark returns.
AS_OF = DEFAULTS.as_of.replace(tzinfo=None)
CUTOFF = DEFAULTS.cutoff.replace(tzinfo=None)
TICK = timedelta(microseconds=1)

SEARCH = "assist.v1.SearchService.Search"
ASSIST = "assist.v1.AssistantService.StreamAssist"
SUGGEST = "assist.v1.HintService.Suggest"

MAIN, LABS, GUESTS = (
    f"projects/{name}/userStores/staff" for name in ("main", "labs", "guests")
)
_SOURCE_ORDER = {MAIN: 0, LABS: 1, GUESTS: 2}

_numbers = count(1)


def ago(**duration: float) -> datetime:
    """Return AS_OF minus the given duration."""
    return AS_OF - timedelta(**duration)


def audit_log_entry(
    email, timestamp, method=SEARCH, subject=None, service=SERVICE.name, **other
) -> dict:
    """Build an audit log entry."""
    auth_info = {"principal_email": email, "principal_subject": subject}
    audit_log = {
        "service_name": service,
        "method_name": method,
        "authentication_info": auth_info,
    }
    return (
        _base_log_entry(timestamp, "audit")
        | {"proto_payload": {"audit_log": audit_log}}
        | other
    )


def prompt_payload(text_json: str) -> str:
    """Wrap an already JSON-encoded value in a prompt payload."""
    return '{"request":{"query":{"parts":[{"text":' + text_json + "}]}}}"


def prompt(text, timestamp, **other) -> dict:
    """Build a prompt log entry."""
    return (
        _base_log_entry(timestamp, SERVICE.prompt_log)
        | {"json_payload": prompt_payload(json.dumps(text))}
        | other
    )


def export_line(text: str | None = None, **overrides) -> dict:
    """Build a log export line from raw text, defaulting to a valid entry with field overrides."""
    entry = {
        "insert_id": f"e{next(_numbers):06d}",
        "log_name": "audit",
        "log_time": "2024-01-31T10:00:00Z",
        "receive_time": "2024-01-31T10:00:01Z",
    }
    line_text = json.dumps(entry | overrides) if text is None else text
    return {
        "line_id": next(_numbers),
        "file_name": "hour-10.json",
        "line_text": line_text,
    }


def record(principal, login=None, state="ASSIGNED", created=None, config=None) -> dict:
    """Build a licence record as it appears in a listing page."""
    return {
        "user_principal": principal,
        "license_assignment_state": state,
        "create_time": created,
        "last_login_time": login,
        "license_config": config,
    }


def license_row(principal, login=None, parent=MAIN, **other) -> dict:
    """Build a licence row. Rows within a subscription are scanned in creation order."""
    sort_keys = {"row_order": next(_numbers), "source_order": _SOURCE_ORDER[parent]}
    return sort_keys | {"parent_resource": parent} | record(principal, login, **other)


def page(parent, records, error=None) -> dict:
    """Build a page for the next licence listing."""
    page_id = next(_numbers)
    return {
        "page_id": page_id,
        "parent_resource": parent,
        "licenses": records,
        "page_error": error,
    }


def update(
    principal, timestamp, state="ASSIGNED", config=None, delete=None, parent=MAIN
) -> dict:
    """Build a licence update row."""
    return {
        "update_id": next(_numbers),
        "update_time": timestamp,
        "parent_resource": parent,
        "user_principal": principal,
        "license_assignment_state": state,
        "license_config": config,
        "delete_unassigned": delete,
    }


def subscription(parent, list_error=None, update_error=None) -> dict:
    """Build a subscription configuration row."""
    errors = {"list_error": list_error, "update_error": update_error}
    return {"parent_resource": parent, "source_order": _SOURCE_ORDER[parent]} | errors


def request(kind, email, dry_run=None) -> dict:
    """Build an admin request row."""
    request_id = next(_numbers)
    return {
        "request_id": request_id,
        "request_kind": kind,
        "user_email": email,
        "dry_run": dry_run,
    }


def metric(day, searches=None, engine="desk", source="mail", **other) -> dict:
    """Build a usage export row."""
    usage_date = None if day is None else str(day)
    keys = {"usage_date": usage_date, "engine_id": engine, "data_source": source}
    return keys | {"search_count": searches} | other


def trail_record(
    timestamp, event="license_revocation", run_id="run-1", **other
) -> dict:
    """Build an audit trail record for a previous run."""
    insert_id = f"t{next(_numbers):06d}"
    return {
        "insert_id": insert_id,
        "log_time": timestamp,
        "event": event,
        "run_id": run_id,
    } | other


def _base_log_entry(timestamp, log_name) -> dict:
    return {
        "insert_id": f"e{next(_numbers):06d}",
        "log_time": timestamp,
        "receive_time": timestamp or AS_OF,
        "log_name": log_name,
        "engine_id": "desk",
    }


class Site:
    """Test workspace with data and output directories. All input tables start empty."""

    def __init__(self, spark: SparkSession, root_dir: Path):
        self.spark = spark
        self.data_dir = root_dir / "data"
        self.output_dir = root_dir / "output"
        self.add(**{table: [] for table in INPUTS})

    def add(self, **tables: list[dict]) -> "Site":
        """Append rows to each given table as a new Parquet file."""
        for table, rows in tables.items():
            table_dir = self.data_dir / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(INPUTS[table]))
            part_file = table_dir / f"part-{next(_numbers):06d}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
        return self

    def run(self, **settings) -> Run:
        """Create a run that writes to this site's output directory."""
        run_settings = Settings(output_dir=str(self.output_dir), **settings)
        return Run(self.spark, str(self.data_dir), run_settings)

    def query(self, name: str, **settings) -> DataFrame:
        """Run the named query with its own output directory."""
        settings_args = [Settings(**settings)] if settings else []
        return QUERIES[name](self.spark, str(self.data_dir), *settings_args)

    def rows(self, name: str, *columns: str, **settings) -> list[tuple]:
        """Collect the given columns (all by default) of the named query, preserving row order."""
        result_df = self.query(name, **settings)
        selected_columns = columns or result_df.columns
        return [
            tuple(row[column] for column in selected_columns)
            for row in result_df.collect()
        ]

    def assert_matches_sql(self, name: str, result_df: DataFrame | None = None) -> None:
        """Assert that a result (by default the named query's) matches the query's reference SQL."""
        result_df = self.query(name) if result_df is None else result_df
        assert_matches_sql(result_df, self.data_dir, get_sql(name))
