"""The queries restated in plain DuckDB SQL, which the tests compare them with.

Each file says what a query returns under the default settings, as directly as SQL can: inequality
joins, whole-table windows and recursion are all welcome here. ``{{name}}`` stands for another file,
from this folder or from ``parts``, as a subquery. For queries that estimate or learn, ``parts``
also states the exact figures that they are measured against.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """The names of the queries that have SQL."""
    names = (file.name for file in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def get_sql(name: str) -> str:
    """A query's SQL over views named after the input tables."""
    source = files(__name__) / f"{name}.sql"
    if not source.is_file():
        source = files(__name__) / "parts" / f"{name}.sql"
    text = source.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda part: f"(\n{get_sql(part[1])})", text)
