"""Test reports on small tables against hand-computed results for boundaries, ties and nulls."""

from datetime import date, datetime, timedelta

from tests.comparing import assert_same_rows
from tests.rows import (
    AS_OF,
    CUTOFF,
    GUESTS,
    LABS,
    MAIN,
    SERVICE,
    SUGGEST,
    TICK,
    ago,
    audit_log_entry,
    license_row,
    metric,
    page,
    prompt,
    record,
    trail_record,
    update,
)

SERVICE_ACCOUNT = "bot.serviceaccount.example"


def jan(day: int) -> date:
    return date(2024, 1, 1) + timedelta(day - 1)


def assert_query_rows(site, query_name, *expected_rows):
    assert_same_rows(site.query(query_name), expected_rows)


def test_dormant_seats_cutoff_is_exclusive(site):
    stale = license_row("Old", CUTOFF - TICK)
    never_used = license_row("old", created=AS_OF)
    excluded = [
        license_row("edge", CUTOFF),
        license_row(SERVICE_ACCOUNT),
        license_row("x", state="HELD"),
    ]
    assert_query_rows(
        site.add(user_licenses=[stale, never_used, license_row(""), *excluded]),
        "dormant_seats",
        (stale["row_order"], "Old", MAIN, "2023-12-16T20:59:59.999999+00:00", CUTOFF),
        (never_used["row_order"], "old", MAIN, "never", CUTOFF),
    )


def test_recheck_requires_complete_listing_to_verify_seat(site):
    listing = [
        record("B", AS_OF, "UNASSIGNED"),
        record("c", CUTOFF),
        record("d", CUTOFF - TICK),
    ]
    site.add(
        user_licenses=[*map(license_row, "abcd"), license_row("e", parent=LABS)],
        license_pages=[
            page(MAIN, listing),
            page(LABS, [record("e", AS_OF)], "cut off"),
        ],
    )
    assert_query_rows(
        site,
        "recheck_dormant_seats",
        (MAIN, "a", None, "gone"),
        (MAIN, "b", None, "unassigned"),
        (MAIN, "c", CUTOFF, "active_again"),
        (MAIN, "d", CUTOFF - TICK, "revoke"),
        (LABS, "e", AS_OF, "unverified"),
    )


def test_consecutive_failures_reset_on_success_but_not_on_dry_run(site):
    def make_attempt(days_ago, user, error=None, **overrides):
        return trail_record(
            ago(days=days_ago), user_email=user, error_text=error, **overrides
        )

    last_failure = make_attempt(2, "ANN", "c")
    ann_attempts = [
        make_attempt(5, "ann", "a"),
        make_attempt(4, "ann", revoked=True),
        make_attempt(3, "ann", "b"),
        last_failure,
    ]
    other_attempts = [
        make_attempt(1, "ann", dry_run=True),
        make_attempt(2, "bo", "a"),
        make_attempt(1, "bo", ""),
    ]
    site.add(
        trail_entries=[*ann_attempts, last_failure, *other_attempts],
        user_licenses=[license_row("Ann")],
    )
    assert_query_rows(
        site, "stuck_revocations", ("ann", 2, ago(days=3), ago(days=2), "c", 1)
    )


def test_audit_summary_window_bounds_are_inclusive(site):
    times = [ago(days=1) - TICK, ago(days=1), AS_OF, AS_OF + TICK, None]
    site.add(
        log_entries=[audit_log_entry(f"u{n}", time) for n, time in enumerate(times)]
    )
    assert_query_rows(
        site,
        "audit_summary",
        ("01-29-2024 21:00:00 UTC", "01-30-2024 21:00:00 UTC", 24, 2),
    )


def test_query_on_window_boundary_is_archived_twice_with_prompt_intact(site):
    boundary = ago(days=1)
    site.add(
        log_entries=[
            audit_log_entry("ann", boundary),
            prompt('é,"\nx', boundary),
            audit_log_entry("bo", ago(hours=1)),
        ]
    )
    expected = ("ann", 2, boundary, AS_OF, 2, 5), ("bo", 1, AS_OF, AS_OF, 0, 0)
    assert_query_rows(site, "audit_archive_summary", *expected)


def test_product_name_uses_first_matching_rule(site):
    configs = ["c/gold", "c/gold", "d/ GOLD ", "c/", "crew_PACK-3x", "", None]
    site.add(
        user_licenses=[license_row("ann", config=config) for config in configs],
        license_configs=[{"license_config": "c/gold", "subscription_tier": "T1"}],
        product_names=[
            {"lookup_key": "T1", "key_kind": "tier", "display_name": "First"},
            {"lookup_key": "gold", "key_kind": "sku", "display_name": "Golden"},
        ],
    )
    assert_query_rows(
        site,
        "license_product_names",
        ("c/gold", "First", "tier", 2),
        ("d/ GOLD ", "Golden", "sku", 1),
        ("c/", "Assist Enterprise", "default", 1),
        ("crew_PACK-3x", "Crew Pack 3X", "segment", 1),
    )


def test_listing_changes_ignore_case_and_distinguish_null_from_empty(site):
    listing = [
        record("A"),
        record("b", config=""),
        record("c", AS_OF),
        record("e", state="HELD"),
    ]
    stored = [*map(license_row, "abcd"), license_row("unlisted", parent=LABS)]
    assert_query_rows(
        site.add(user_licenses=stored, license_pages=[page(MAIN, listing)]),
        "license_listing_changes",
        (MAIN, "b", "config", "ASSIGNED", "ASSIGNED", None, ""),
        (MAIN, "c", "login", "ASSIGNED", "ASSIGNED", None, None),
        (MAIN, "d", "removed", "ASSIGNED", None, None, None),
        (MAIN, "e", "added", None, "HELD", None, None),
    )


def test_history_collapses_no_op_updates_and_keeps_zero_duration_versions(site):
    deletion = update("ANN", AS_OF, "UNASSIGNED", "c/x", delete=True)
    updates = [
        update("ann", ago(days=1)),
        deletion,
        deletion,
        update("ann", AS_OF, config="c/y"),
    ]
    assert_query_rows(
        site.add(user_licenses=[license_row("Ann")], license_updates=updates),
        "license_history",
        (MAIN, "ann", 1, "ASSIGNED", None, None, AS_OF),
        (MAIN, "ann", 2, "DELETED", None, AS_OF, AS_OF),
        (MAIN, "ann", 3, "ASSIGNED", "c/y", AS_OF, None),
    )


def test_utilization_counts_rows_and_distinct_holders(site):
    rows = [
        license_row("a"),
        license_row("A", CUTOFF),
        license_row("a", CUTOFF - TICK, LABS),
    ]
    product = SERVICE.default_product
    assert_query_rows(
        site.add(user_licenses=[*rows, license_row("b", state="HELD")]),
        "seat_utilization",
        ("both", MAIN, product, 2, 1, 1, 0, 1, 0.5),
        ("both", LABS, product, 1, 1, 0, 1, 0, 0.0),
        ("subscription", MAIN, None, 2, 1, 1, 0, 1, 0.5),
        ("subscription", LABS, None, 1, 1, 0, 1, 0, 0.0),
        ("product", None, product, 3, 1, 1, 1, 1, 1 / 3),
        ("total", None, None, 3, 1, 1, 1, 1, 1 / 3),
    )


def test_duplicate_seats_break_recency_ties_by_subscription_ascending(site):
    ann_seats = [
        license_row("ann"),
        license_row("Ann", AS_OF, LABS),
        license_row("ann", AS_OF, GUESTS),
    ]
    site.add(user_licenses=[*ann_seats, license_row("bo"), license_row("BO")])
    assert_query_rows(
        site, "duplicate_seats", ("ann", 3, GUESTS, [LABS, MAIN], MAIN, False)
    )


def test_threshold_sweep_treats_login_at_threshold_as_active(site):
    rows = [license_row("a", ago(days=2)), license_row("a", parent=LABS)]
    site.add(
        user_licenses=[
            *rows,
            license_row("b", ago(days=2) - TICK),
            license_row("c", AS_OF),
        ]
    )
    expected_tail = [(days, 1, 1, 0, 0.25) for days in range(3, 181)]
    assert_query_rows(
        site,
        "dormancy_threshold_sweep",
        (1, 3, 2, 2, 0.75),
        (2, 2, 2, 1, 0.5),
        *expected_tail,
    )


def test_logins_are_reconciled_with_queries_up_to_as_of(site):
    seats = [
        license_row("a", CUTOFF),
        license_row("b", CUTOFF),
        *map(license_row, ("C", " c")),
    ]
    queries = [
        audit_log_entry("a", CUTOFF),
        audit_log_entry("b", AS_OF + TICK),
        audit_log_entry(" c", AS_OF),
    ]
    assert_query_rows(
        site.add(user_licenses=seats, log_entries=queries),
        "dormancy_reconciliation",
        (MAIN, "a", CUTOFF, CUTOFF, "active"),
        (MAIN, "b", CUTOFF, None, "login_only"),
        (MAIN, "c", None, AS_OF, "queries_only"),
        (MAIN, " c", None, None, "dormant"),
    )


def test_reports_usage_without_assigned_licence(site):
    duplicate = audit_log_entry("A", CUTOFF)
    entries = [
        duplicate,
        duplicate,
        audit_log_entry("a", CUTOFF - TICK),
        *(audit_log_entry(user, AS_OF) for user in "abc"),
    ]
    seats = [license_row("a", state="HELD"), license_row(" b"), license_row("C")]
    site.add(user_licenses=seats, log_entries=entries)
    expected = ("a", "HELD", 2, 2, AS_OF), ("b", "NOT_FOUND", 1, 1, AS_OF)
    assert_query_rows(site, "unlicensed_active_users", *expected)
    assert_query_rows(
        site,
        "stream_unlicensed_use",
        ("a", CUTOFF.date(), CUTOFF - TICK, "HELD"),
        ("a", jan(30), AS_OF, "HELD"),
        ("b", jan(30), AS_OF, "NOT_FOUND"),
    )


def test_cohort_retention_includes_months_with_only_non_cohort_activity(site):
    seats = [license_row(user, created=CUTOFF) for user in "ab"] + [license_row("c")]
    queries = [
        audit_log_entry("a", ago(days=70)),
        audit_log_entry("A", CUTOFF),
        audit_log_entry("a", CUTOFF),
        audit_log_entry("c", AS_OF),
    ]
    site.add(
        user_licenses=[*seats, license_row("a", created=AS_OF)], log_entries=queries
    )
    cohort = date(2023, 12, 1)
    expected = (cohort, cohort, 2, 1, 0.5), (cohort, jan(1), 2, 0, 0.0)
    assert_query_rows(site, "license_cohort_retention", *expected)


def test_first_week_starts_at_assignment_and_has_exclusive_end(site):
    used = license_row("A", created=CUTOFF)
    unused = license_row("b", created=ago(days=90))
    week_end = CUTOFF + timedelta(days=7)
    queries = [
        audit_log_entry("a", time)
        for time in (CUTOFF - TICK, CUTOFF, week_end - TICK, week_end)
    ]
    assert_query_rows(
        site.add(
            user_licenses=[used, unused, license_row("c")], log_entries=queries * 2
        ),
        "time_to_first_use",
        (used["row_order"], "a", CUTOFF, 0, 2, False),
        (unused["row_order"], "b", None, None, 0, True),
    )


def test_rolling_windows_use_calendar_days(site):
    activity = [("a", 1), ("b", 7), (" B", 8), ("b", 31)]
    assert_query_rows(
        site.add(
            log_entries=[
                audit_log_entry(user, datetime(2024, 1, day)) for user, day in activity
            ]
        ),
        "rolling_active_users",
        (jan(1), 1, 1, 1, 1, 1),
        (jan(7), 1, 2, 2, 2, 1),
        (jan(8), 1, 1, 2, 2, 0),
        (jan(31), 1, 1, 1, 2, 0),
    )


def test_top_users_break_ties_by_name_and_report_share_of_engine_total(site):
    queries = [audit_log_entry(user, AS_OF) for user in "abcdefghijk"] + [
        audit_log_entry("K", CUTOFF)
    ]
    site.add(
        log_entries=[*queries, queries[0], audit_log_entry("a", AS_OF, engine_id=None)]
    )
    tied_rows = [
        ("desk", rank, user, 1, 1, 1 / 12)
        for rank, user in enumerate("abcdefghi", start=2)
    ]
    assert_query_rows(
        site, "top_users_per_engine", ("desk", 1, "k", 2, 2, 2 / 12), *tied_rows
    )


def test_usage_trend_compares_calendar_weeks(site):
    rows = [metric(jan(1), 2.0), metric(jan(7), answer_count=3.0), metric(jan(8), -1.0)]
    assert_query_rows(
        site.add(usage_metrics=[*rows, rows[0], metric(jan(8), 9.0, engine=None)]),
        "usage_trend",
        ("desk", jan(1), 4.0, 4.0, 0.0, None),
        ("desk", jan(7), 3.0, 7.0, 0.0, None),
        ("desk", jan(8), -1.0, 2.0, 4.0, 0.5),
    )


def test_totals_keep_null_keys_and_null_measures(site):
    duplicate = metric(jan(1), 2.0, source=None, seats_claimed=5.0)
    site.add(
        usage_metrics=[
            duplicate,
            duplicate,
            metric(jan(2), 1.0),
            metric("2024-1-3", 9.0),
        ]
    )
    assert_query_rows(
        site,
        "monthly_usage_rollup",
        ("source", jan(1), "desk", None, None, 4.0, None, 1),
        ("source", jan(1), "desk", "mail", None, 1.0, None, 1),
        ("engine", jan(1), "desk", None, None, 5.0, None, 2),
        ("month", jan(1), None, None, None, 5.0, None, 2),
        ("total", None, None, None, None, 5.0, None, 2),
    )
    assert_query_rows(
        site,
        "stream_daily_usage",
        (jan(1), "desk", None, None, 4.0, None, None, 5.0),
        (jan(2), "desk", "mail", None, 1.0, None, None, None),
    )


def test_missing_day_splits_shortage_period(site):
    days = [(1, 5.0, 5.0), (2, 5.0, 7.0), (4, 5.0, None), (4, None, 6.0), (5, 0.0, 3.0)]
    site.add(
        usage_metrics=[
            metric(jan(d), seats_purchased=p, seats_claimed=c) for d, p, c in days
        ]
    )
    expected = ("desk", jan(1), jan(2), 2, 2.0), ("desk", jan(4), jan(4), 1, 1.0)
    assert_query_rows(site, "seat_shortage_spells", *expected)


def test_anomaly_requires_five_week_baseline_and_deviation_above_threshold(site):
    weekly_usage = {
        "spike": [10] * 5 + [17],
        "drop": [10] * 5 + [3],
        "edge": [10] * 5 + [16],
    }
    weekly_usage["young"] = [10] * 4 + [99]
    rows = [
        metric(jan(1 + 7 * week), float(value), engine)
        for engine, values in weekly_usage.items()
        for week, value in enumerate(values)
    ]
    assert_query_rows(
        site.add(usage_metrics=rows),
        "usage_anomalies",
        ("spike", jan(36), 17.0, 10.0, 0.0, "spike"),
        ("drop", jan(36), 3.0, 10.0, 0.0, "drop"),
    )


def test_usage_log_reconciliation_includes_service_account_queries(site):
    entries = [
        audit_log_entry(SERVICE_ACCOUNT, AS_OF, engine_id=engine) for engine in "abc"
    ]
    metered_counts = {"b": 2.0, "c": None, "d": 1.0, "e": 0.0}
    site.add(
        log_entries=[
            *entries,
            *entries,
            audit_log_entry("ann", AS_OF, SUGGEST, engine_id="d"),
        ],
        usage_metrics=[
            metric(jan(30), count, engine) for engine, count in metered_counts.items()
        ],
    )
    assert_query_rows(
        site,
        "usage_log_reconciliation",
        (jan(30), "a", None, 1, "log_only"),
        (jan(30), "b", 2.0, 1, "meter_high"),
        (jan(30), "c", 0.0, 1, "meter_low"),
        (jan(30), "d", 1.0, 0, "meter_only"),
        (jan(30), "e", 0.0, 0, "match"),
    )


def test_log_quality_report_counts_defects_after_deduplication(site):
    late_entry = audit_log_entry(" ", AS_OF, receive_time=AS_OF + TICK)
    entries = [
        late_entry,
        late_entry,
        audit_log_entry(SERVICE_ACCOUNT, None),
        audit_log_entry("ann", ago(hours=5), receive_time=AS_OF),
    ]
    prompts = [prompt("", AS_OF), prompt(None, AS_OF), prompt("untimed", None)]
    assert_query_rows(
        site.add(log_entries=entries + prompts),
        "log_quality_report",
        (jan(30), "audit", 4, 3, 1, 1, 1, 1, 0),
        (jan(30), SERVICE.prompt_log, 3, 3, 1, 0, 0, 0, 2),
    )


def test_large_prompt_is_extracted_without_truncation(site):
    site.add(log_entries=[prompt("x" * 21_000_000, AS_OF)])
    assert_same_rows(
        site.query("prompt_extract").selectExpr("length(prompt)"), [(21_000_000,)]
    )
