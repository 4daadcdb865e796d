"""Attribute prompts to queries.

Prompts have no user identifier, so they are matched by timestamp. This is a heuristic: every result
includes the time difference, and ``find_conflicts`` reports prompts matched to multiple users.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.functions.times import MILLISECOND, distance_ms, period_index
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.nearest import nearest_join, with_target_columns

# A time bucket with more queries than this is salted across several join keys.
_QUERIES_PER_SHARD = 2_000

_PROMPT_COLUMNS = ("prompt_id", "prompt_time", "prompt")


def with_nearest_prompt(
    df: DataFrame,
    prompts: DataFrame,
    time_col: str,
    tolerance_ms: int,
    keys: Sequence[str] = (),
    count_candidates: bool = False,
    columns: Sequence[str] = _PROMPT_COLUMNS,
) -> DataFrame:
    """Add the nearest prompt's id, time, text and ``distance_ms``, or nulls if there is no match.

    Ties at millisecond precision are broken by earliest time, then smallest text, then smallest id.
    With ``count_candidates``, ``candidate_count`` is the number of prompts within the tolerance.
    ``columns`` may omit the id and the text; omitting both avoids a join.
    """
    deduped_prompts = _deduplicate_by_timestamp(prompts, keys, count_candidates)
    matched = nearest_join(
        df,
        deduped_prompts.drop(
            *(name for name in ("prompt_id", "prompt") if name not in columns)
        ),
        probe_time=time_col,
        target_time="prompt_time",
        tolerance_ms=tolerance_ms,
        keys=keys,
        weight="_prompts" if count_candidates else None,
    )
    count_cols = (
        [F.col("weight_in_reach").alias("candidate_count")] if count_candidates else []
    )
    return matched.select(*df.columns, *count_cols, *columns, "distance_ms")


def with_prompt_text(matches: DataFrame, prompts: DataFrame) -> DataFrame:
    """Add the prompt id and text to timestamp matches that were computed without them."""
    enriched = with_target_columns(
        matches, _deduplicate_by_timestamp(prompts), "log_time", "prompt_time"
    )
    # Recompute the distance from the timestamps to avoid carrying it through the shuffles.
    return enriched.withColumn(
        "distance_ms", distance_ms(F.col("log_time"), F.col("prompt_time"))
    )


def with_prompt_id(df: DataFrame, prompts: DataFrame) -> DataFrame:
    """Add the id of the prompt matched at each ``prompt_time``, dropping rows without one.

    ``df`` must have one row per timestamp. This rules out key skew, and the join reuses the
    partitioning from the aggregations on both sides.
    """
    prompts_with_id = _deduplicate_by_timestamp(prompts).filter(
        F.col("prompt_id").isNotNull()
    )
    return df.join(prompts_with_id, "prompt_time").select("prompt_id", *df.columns)


def match_by_time(
    queries: DataFrame,
    prompts: DataFrame,
    tolerance_ms: int,
    columns: Sequence[str] = _PROMPT_COLUMNS,
) -> DataFrame:
    """Deduplicate queries and add the ``columns`` of the nearest prompt from any engine."""
    deduped_queries = queries.select("insert_id", "user_email", "log_time").distinct()
    return with_nearest_prompt(
        deduped_queries, prompts, "log_time", tolerance_ms, columns=columns
    )


def match_by_engine(
    queries: DataFrame, prompts: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Deduplicate queries and add the nearest same-engine prompt and the candidate count."""
    deduped_queries = queries.select(
        "insert_id", "user_email", "engine_id", "log_time"
    ).distinct()
    prompts_with_engine = prompts.filter(F.col("engine_id").isNotNull())
    return with_nearest_prompt(
        deduped_queries,
        prompts_with_engine,
        "log_time",
        tolerance_ms,
        ["engine_id"],
        count_candidates=True,
    ).drop("log_time", "prompt_time")


def find_conflicts(matches: DataFrame) -> DataFrame:
    """Return prompts matched to queries from more than one user, along with the closest user.

    Matching by time selects one prompt per timestamp, so those matches may omit ``prompt_id``. It
    is cheaper to add it to the result using ``with_prompt_id``.
    """
    prompt_keys = [
        name for name in ("prompt_id", "prompt_time") if name in matches.columns
    ]
    return (
        matches.filter(F.col(prompt_keys[0]).isNotNull())
        .groupBy(*prompt_keys, "user_email")
        # Counting ids stops Spark pruning them from the joins. Without them, rows for a hot
        # timestamp are identical and compress so well that size-based skew detection misses them.
        .agg(
            F.count("insert_id").alias("queries"),
            F.min("distance_ms").alias("distance_ms"),
        )
        .groupBy(*prompt_keys)
        .agg(
            F.sum("queries").alias("query_count"),
            F.count("*").alias("user_count"),
            F.min(F.struct("distance_ms", "user_email")).user_email.alias(
                "closest_user"
            ),
        )
        .filter(F.col("user_count") > 1)
    )


def join_within_tolerance(
    queries: DataFrame,
    prompts: DataFrame,
    tolerance_ms: int,
    keys: Sequence[str],
    queries_per_shard: int = _QUERIES_PER_SHARD,
) -> DataFrame:
    """Left join each query to every prompt that has the same keys and is within the tolerance.

    Both inputs must be deduplicated. The output necessarily has one row per matching pair, but
    salting keeps a burst from overloading one task: queries in a hot time bucket are hashed into
    shards, and only that bucket's prompts are replicated to each shard.
    """
    tolerance = tolerance_ms * MILLISECOND
    bucket_keys = [*keys, "_cell"]
    bucketed_queries = queries.withColumn(
        "_cell", period_index(F.col("log_time"), 2 * tolerance)
    )
    hot_buckets = (
        bucketed_queries.groupBy(*bucket_keys)
        .agg(F.ceil(F.count("*") / queries_per_shard).alias("_shards"))
        .filter(F.col("_shards") > 1)
    )
    shard_count = F.coalesce("_shards", F.lit(1))
    bucket_bounds = (
        period_index(F.col("prompt_time") + sign * tolerance, 2 * tolerance)
        for sign in (-1, 1)
    )
    bucketed_prompts = prompts.select(
        *keys,
        "prompt_id",
        "prompt_time",
        F.explode(F.sequence(*bucket_bounds)).alias("_cell"),
    )
    salted_queries = lookup_join(bucketed_queries, hot_buckets, bucket_keys).withColumn(
        "_shard", F.pmod(F.xxhash64("insert_id"), shard_count)
    )
    replicated_prompts = lookup_join(
        bucketed_prompts, hot_buckets, bucket_keys
    ).withColumn("_shard", F.explode(F.sequence(F.lit(0), shard_count - 1)))
    distance = distance_ms(F.col("log_time"), F.col("prompt_time"))
    join_conditions = [
        F.col(f"q.{key}") == F.col(f"p.{key}") for key in (*bucket_keys, "_shard")
    ]
    return (
        salted_queries.alias("q")
        .join(
            replicated_prompts.alias("p"),
            [*join_conditions, distance < tolerance_ms],
            "left",
        )
        .select(
            *(f"q.{c}" for c in queries.columns),
            "prompt_id",
            distance.alias("distance_ms"),
        )
    )


def _deduplicate_by_timestamp(
    prompts: DataFrame, keys: Sequence[str] = (), include_count: bool = False
) -> DataFrame:
    """Keep one prompt per key and timestamp, choosing the smallest text, then the smallest id.

    With ``include_count``, ``_prompts`` holds the number of distinct prompt ids in each group.
    """
    aggregations = [F.min(F.struct("prompt", "prompt_id")).alias("_first")]
    # The result is read twice: for timestamps and for ids or text. This no-op filter makes both
    # reads depend on every aggregate, so they share one scan and parse the JSON only once.
    has_aggregates = F.col("_first").isNotNull()
    if include_count:
        aggregations.append(F.count_distinct("prompt_id").alias("_prompts"))
        has_aggregates &= F.col("_prompts") > 0
    deduped_prompts = (
        prompts.groupBy(*keys, "prompt_time").agg(*aggregations).filter(has_aggregates)
    )
    return deduped_prompts.select("*", "_first.*").drop("_first")
