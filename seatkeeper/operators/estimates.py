"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.evaluation import prevent_pushdown
from seatkeeper.functions.text import squeeze
from seatkeeper.functions.times import MILLISECOND, SECOND, elapsed

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB; its standard error is 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000

# At this capacity, the frequent-items sketch has a count error below 0.05% of all prompts.
_MAX_ITEMS_TRACKED = 6_000
_MERGE_GROUPS = 256


def build_daily_user_sketches(queries: DataFrame) -> DataFrame:
    """Compute the exact query count and an HLL sketch of users per day and non-null engine."""
    activity_day = F.to_date("log_time").alias("activity_day")
    return (
        queries.filter(F.col("engine_id").isNotNull())
        .select(
            "insert_id",
            "engine_id",
            activity_day,
            F.xxhash64("user_email").alias("user"),
        )
        .distinct()
        .groupBy("engine_id", "activity_day")
        .agg(
            F.count("*").alias("query_count"),
            F.hll_sketch_agg("user", _HLL_LG_CONFIG_K).alias("users"),
        )
        .withColumn("activity_month", F.trunc("activity_day", "month"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into query counts and estimated users, cubed by engine and month."""
    keys = ["engine_id", "activity_month"]
    aggs = [
        F.sum("query_count").alias("query_count"),
        F.hll_union_agg("users").alias("users"),
    ]
    grain = F.lit(["both", "engine", "month", "total"])[F.grouping_id().cast("int")]
    return (
        sketches.groupBy(*keys)
        .agg(*aggs)
        .cube(*keys)
        .agg(grain.alias("grain"), *aggs)
        .select(
            "grain",
            *keys,
            "query_count",
            F.hll_sketch_estimate("users").alias("approx_users"),
        )
    )


def estimate_idle_percentiles(
    seats: DataFrame, as_of: datetime, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of seconds since last login per subscription, ignoring null logins."""
    idle_seconds = F.greatest(
        elapsed(F.col("last_login_time"), F.lit(as_of), SECOND), F.lit(0)
    )
    return (
        seats.filter(F.col("last_login_time").isNotNull())
        .groupBy("parent_resource")
        .agg(
            F.count("*").alias("seat_count"),
            _approx_percentiles(idle_seconds, percentiles),
        )
        .select("*", F.explode("percentiles").alias("percentile_rank", "idle_seconds"))
        .select("parent_resource", "percentile_rank", "seat_count", "idle_seconds")
    )


def estimate_arrival_lag(
    logs: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate daily percentiles of arrival lag in milliseconds over deduplicated log entries."""
    lag_ms = F.greatest(
        elapsed(F.col("log_time"), F.col("receive_time"), MILLISECOND), F.lit(0)
    )
    return (
        logs.filter(F.col("log_time").isNotNull())
        .select(
            "insert_id", F.to_date("log_time").alias("log_date"), lag_ms.alias("lag")
        )
        .distinct()
        .groupBy("log_date")
        .agg(
            F.count("*").alias("entry_count"),
            F.max("lag").alias("max_lag_ms"),
            _approx_percentiles(F.col("lag"), percentiles),
        )
        .select("*", F.explode("percentiles").alias("percentile_rank", "lag_ms"))
        .select("log_date", "percentile_rank", "entry_count", "max_lag_ms", "lag_ms")
    )


def estimate_frequent_prompts(
    prompts: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the texts estimated to make up at least ``min_share`` of all prompts.

    Case and whitespace are normalised. Texts are shuffled once, to deduplicate redeliveries; a
    frequent-items sketch then avoids a second shuffle by text. Sketches are merged in two stages,
    so no task receives one from every partition.
    """
    texts = prompts.select(
        "prompt_id", prevent_pushdown(squeeze(F.lower("prompt"))).alias("prompt")
    )
    max_items = F.lit(_MAX_ITEMS_TRACKED)
    sketch = F.call_function("approx_top_k_accumulate", F.col("prompt"), max_items)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        texts.filter(F.col("prompt") != "")
        .distinct()
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("prompts"))
        # Group by a constant: a global aggregate would run the merge on empty input, which fails.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("prompts").alias("total_prompts"))
        .select(F.inline(top_items).alias("prompt", "approx_count"), "total_prompts")
        .filter(F.col("approx_count") >= min_share * F.col("total_prompts"))
    )


def _approx_percentiles(value: Column, percentiles: Sequence[int]) -> Column:
    """Build an aggregate expression that maps each percentile (0-100) to its estimated value."""
    estimates = F.percentile_approx(
        value, [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("percentiles")
