"""Validate and aggregate the vendor's usage export. Rows have no ID, so duplicates are counted.

Window functions run only on each engine's daily aggregates, not on the raw rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper.functions.evaluation import prevent_pushdown
from seatkeeper.functions.times import parse_day

DAILY_KEY = ("usage_day", "engine_id", "data_source")
MEASURES = (
    "daily_active_user_count",
    "search_count",
    "answer_count",
    "seats_purchased",
    "seats_claimed",
)


def validate_rows(metrics: DataFrame) -> DataFrame:
    """Add the parsed ``usage_day`` and a rejection ``reason``, which is null for valid rows."""
    # NaN compares above infinity in Spark, so this catches both.
    has_invalid_measure = (F.least(*MEASURES) < 0) | (
        F.greatest(*MEASURES) >= float("inf")
    )
    reason = (
        F.when(F.col("usage_date").isNull(), "no_date")
        .when(F.col("usage_day").isNull(), "bad_date")
        .when(has_invalid_measure, "bad_measure")
    )
    return _with_day(metrics).withColumn("reason", reason)


def filter_valid_dates(metrics: DataFrame) -> DataFrame:
    """Return the rows with a valid date, parsed into ``usage_day``."""
    return _with_day(metrics).filter(F.col("usage_day").isNotNull())


def compute_daily_totals(metrics: DataFrame) -> DataFrame:
    """Sum counters and take peak seat gauges per day, engine and data source.

    Supports streaming DataFrames.
    """
    return (
        filter_valid_dates(metrics)
        .groupBy(*DAILY_KEY)
        .agg(
            F.sum("daily_active_user_count").alias("daily_active_users"),
            F.sum("search_count").alias("search_count"),
            F.sum("answer_count").alias("answer_count"),
            F.max("seats_purchased").alias("seats_purchased"),
            F.max("seats_claimed").alias("seats_claimed"),
        )
    )


def daily_usage(metrics: DataFrame, since: date) -> DataFrame:
    """Return the daily totals on or after ``since``, latest day first."""
    # Valid dates sort lexicographically, and a string comparison is pushed down to the Parquet scan.
    recent_metrics = metrics.filter(F.col("usage_date") >= since.isoformat())
    return compute_daily_totals(recent_metrics).orderBy(
        F.desc("usage_day"), "engine_id", "data_source"
    )


def aggregate_by_engine_day(metrics: DataFrame) -> DataFrame:
    """Compute ``queries`` (searches plus answers) and peak seat gauges per non-null engine and day."""
    return (
        filter_valid_dates(metrics)
        .filter(F.col("engine_id").isNotNull())
        .groupBy("engine_id", "usage_day")
        .agg(
            F.sum(F.zeroifnull("search_count") + F.zeroifnull("answer_count")).alias(
                "queries"
            ),
            F.max("seats_purchased").alias("purchased"),
            F.max("seats_claimed").alias("claimed"),
        )
    )


def compute_trend(metrics: DataFrame) -> DataFrame:
    """Compute each engine's daily queries, rolling seven-day total and week-over-week ratio."""
    engine_window = Window.partitionBy("engine_id").orderBy("day_number")

    def sum_queries(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("queries").over(engine_window.rangeBetween(start, end)), F.lit(0.0)
        )

    return (
        aggregate_by_engine_day(metrics)
        .withColumn("day_number", F.unix_date("usage_day"))
        .select(
            "engine_id",
            "usage_day",
            "queries",
            sum_queries(-6, 0).alias("queries_7d"),
            sum_queries(-13, -7).alias("previous_7d"),
        )
        .withColumn("growth", F.try_divide("queries_7d", "previous_7d"))
    )


def compute_monthly_rollup(metrics: DataFrame) -> DataFrame:
    """Roll up usage by month, engine and data source.

    ``grain`` distinguishes subtotal rows from rows with a null key.
    """
    rollup_level = F.bit_count(F.grouping_id())
    keys = ["usage_month", "engine_id", "data_source"]
    return (
        compute_daily_totals(metrics)
        .withColumn("usage_month", F.trunc("usage_day", "month"))
        .rollup(*keys)
        .agg(
            F.lit(["source", "engine", "month", "total"])[rollup_level].alias("grain"),
            F.sum("daily_active_users").alias("user_days"),
            F.sum("search_count").alias("search_count"),
            F.sum("answer_count").alias("answer_count"),
            F.count_distinct("usage_day").alias("days_reported"),
        )
        .select(
            "grain", *keys, "user_days", "search_count", "answer_count", "days_reported"
        )
    )


def find_shortage_periods(metrics: DataFrame) -> DataFrame:
    """Find periods of consecutive days when an engine had purchased seats but none available."""
    purchased = F.col("purchased")
    claimed = F.col("claimed")
    row_number = F.row_number().over(
        Window.partitionBy("engine_id").orderBy("usage_day")
    )
    return (
        aggregate_by_engine_day(metrics)
        .filter((purchased > 0) & (claimed >= purchased))
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("spell", F.unix_date("usage_day") - row_number)
        .groupBy("engine_id", "spell")
        .agg(
            F.min("usage_day").alias("first_day"),
            F.max("usage_day").alias("last_day"),
            F.count("*").alias("day_count"),
            F.max(claimed - purchased).alias("peak_excess"),
        )
        .drop("spell")
    )


def detect_anomalies(
    metrics: DataFrame,
    lookback_weeks: int = 8,
    min_weeks: int = 5,
    mad_factor: float = 6.0,
) -> DataFrame:
    """Find days whose query count is an outlier compared with the same weekday in previous weeks.

    An outlier differs from the median by more than ``mad_factor`` times the median absolute
    deviation (MAD), which has a lower bound of 1.
    """
    day_number = F.unix_date("usage_day")
    weekday_window = Window.partitionBy("engine_id", F.weekday("usage_day")).orderBy(
        day_number
    )
    history = F.collect_list("queries").over(
        weekday_window.rangeBetween(-7 * lookback_weeks, -7)
    )
    baseline = F.col("baseline")
    deviation = F.col("queries") - baseline
    return (
        aggregate_by_engine_day(metrics)
        .withColumn("history", F.sort_array(history))
        .filter(F.size("history") >= min_weeks)
        .withColumn("baseline", _median(F.col("history")))
        .withColumn(
            "gaps", F.sort_array(F.transform("history", lambda v: F.abs(v - baseline)))
        )
        .withColumn("spread", _median(F.col("gaps")))
        .filter(F.abs(deviation) > mad_factor * F.greatest("spread", F.lit(1.0)))
        .select(
            "engine_id",
            "usage_day",
            "queries",
            "baseline",
            "spread",
            F.when(deviation > 0, "spike").otherwise("drop").alias("direction"),
        )
    )


def reconcile_with_logs(metrics: DataFrame, calls: DataFrame) -> DataFrame:
    """Reconcile the vendor's metered queries with ``logs.get_query_calls`` per day and engine."""
    logged_counts = (
        calls.filter(F.col("engine_id").isNotNull())
        .groupBy("engine_id", F.to_date("log_time").alias("usage_day"))
        .agg(F.count_distinct("insert_id").alias("logged"))
    )
    metered = F.col("queries")
    logged = F.zeroifnull("logged")
    verdict = (
        F.when(metered.isNull(), "log_only")
        .when(metered == logged, "match")
        .when(logged == 0, "meter_only")
        .when(metered > logged, "meter_high")
        .otherwise("meter_low")
    )
    return (
        aggregate_by_engine_day(metrics)
        .join(logged_counts, ["engine_id", "usage_day"], "full")
        .select(
            "usage_day",
            "engine_id",
            metered.alias("metered"),
            logged.alias("logged"),
            verdict.alias("verdict"),
        )
    )


def _with_day(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(
        "usage_day", prevent_pushdown(parse_day(F.col("usage_date")))
    )


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
