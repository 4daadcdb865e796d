"""Check that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from seatkeeper.plans import QUERIES
from seatkeeper.plans.sql import get_sql
from tests.awkward import generate_edge_case_tables
from tests.comparing import run_sql
from tests.rows import Site


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.1"
    return (
        Site(spark, tmp_path_factory.mktemp("awkward"))
        .add(**generate_edge_case_tables(seed=3))
        .data_dir
    )


def assert_percentile(estimate, percentile, sorted_values, points):
    min_rank = bisect_left(sorted_values, estimate)
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank < max_rank
    assert 100 * min_rank / len(sorted_values) <= percentile + points
    assert 100 * max_rank / len(sorted_values) >= percentile - points


def test_approx_active_users_within_error_bounds(spark, data_dir):
    _, exact_rows = run_sql(data_dir, get_sql("exact_active_users"))
    exact = {(engine, month): counts for engine, month, *counts in exact_rows}
    estimates = QUERIES["approx_active_users"](spark, str(data_dir)).collect()
    assert len(estimates) == len(exact)
    for grain, engine, month, query_count, approx_users in estimates:
        exact_queries, exact_users = exact[engine, month]
        assert (
            grain
            == ["both", "engine", "month", "total"][
                2 * (engine is None) + (month is None)
            ]
        )
        assert query_count == exact_queries
        assert abs(approx_users - exact_users) <= max(0.05 * exact_users, 1)


def test_approx_idle_percentiles_within_error_bounds(spark, data_dir):
    _, exact_rows = run_sql(data_dir, get_sql("idle_times"))
    exact = dict(exact_rows)
    estimates = QUERIES["approx_idle_percentiles"](spark, str(data_dir)).collect()
    assert len(estimates) == 4 * len(exact)
    for parent, percentile, seat_count, idle_seconds in estimates:
        assert seat_count == len(exact[parent])
        assert_percentile(idle_seconds, percentile, exact[parent], points=1)


def test_approx_arrival_lag_within_error_bounds(spark, data_dir):
    _, exact_rows = run_sql(data_dir, get_sql("arrival_lags"))
    exact = dict(exact_rows)
    estimates = QUERIES["approx_arrival_lag"](spark, str(data_dir)).collect()
    assert len(estimates) == 3 * len(exact)
    for day, percentile, entry_count, max_lag_ms, lag_ms in estimates:
        assert (entry_count, max_lag_ms) == (len(exact[day]), exact[day][-1])
        assert_percentile(lag_ms, percentile, exact[day], points=0.2)


def test_approx_frequent_prompts_within_error_bounds(spark, data_dir):
    _, exact_rows = run_sql(data_dir, get_sql("exact_prompt_counts"))
    exact = dict(exact_rows)
    total = sum(exact.values())
    estimates = QUERIES["approx_frequent_prompts"](spark, str(data_dir)).collect()
    frequent_prompts = {text for text, count in exact.items() if count >= 0.002 * total}
    assert frequent_prompts and frequent_prompts <= {row.prompt for row in estimates}
    for text, approx_count, total_prompts in estimates:
        assert total_prompts == total
        assert exact[text] >= 0.001 * total
        assert abs(approx_count - exact[text]) <= 0.001 * total


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("approx_")]
)
def test_empty_input_returns_no_estimates(site, name):
    assert site.rows(name) == []
