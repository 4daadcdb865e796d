"""Check that every query with a reference SQL implementation returns the same results."""

import pytest

from seatkeeper.plans import QUERIES
from seatkeeper.plans.sql import get_sql, list_sql_queries
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql
from tests.rows import Site


@pytest.fixture(scope="module")
def awkward_site(spark, tmp_path_factory):
    return Site(spark, tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(QUERIES[name](spark, str(data_dir)), data_dir, get_sql(name))


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_on_ties_boundaries_and_nulls(awkward_site, name):
    awkward_site.assert_matches_sql(name)


@pytest.mark.parametrize(
    ("name", "stated_by"),
    [
        ("revocation_trail", "trail_attempts"),
        ("revocation_run_summary", "run_summaries"),
    ],
)
def test_audit_trail_matches_sql_excluding_metadata_columns(
    awkward_site, name, stated_by
):
    awkward_site.assert_matches_sql(
        stated_by, awkward_site.query(name).drop("logged_at", "agent")
    )
