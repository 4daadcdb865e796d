"""User engagement metrics. All operators take the output of ``logs.get_user_queries``.

Queries are pre-aggregated to days or shorter periods before any per-user window function runs, so
even a shared account that makes up a third of the log does not cause skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.functions.times import period_index
from seatkeeper.operators.joins import lookup_join


def rolling_active_users(
    queries: DataFrame, lookback_days: Sequence[int] = (1, 7, 30, 45)
) -> DataFrame:
    """Return exact rolling N-day active user counts and new user counts for each day with queries.

    On any day, a user is counted through their most recent active day. Active days are first
    aggregated by how long they remain the most recent, so only those counts are exploded over
    later days.
    """
    day = F.col("day")
    user_window = Window.partitionBy("user_email").orderBy(day)
    days_as_latest = F.least(
        F.datediff(F.lead(day).over(user_window), day), F.lit(max(lookback_days))
    )
    age = F.col("age")
    return (
        queries.select("user_email", F.to_date("log_time").alias("day"))
        .distinct()
        .withColumns(
            {
                "latest_for": days_as_latest,
                "is_new": F.lag(day).over(user_window).isNull(),
            }
        )
        .groupBy(day, "latest_for")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("newcomers"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1)))
        .groupBy(F.date_add(day, age).alias("activity_day"))
        .agg(
            *(
                F.sum(F.when(age < days, F.col("users"))).alias(f"active_{days}d")
                for days in lookback_days
            ),
            F.sum(F.when(age == 0, F.col("newcomers"))).alias("new_users"),
        )
        .filter(F.col("new_users").isNotNull())
    )


def user_sessions(
    queries: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each user's deduplicated queries into sessions, splitting at gaps over ``max_gap``.

    Queries in the same time bucket of length ``max_gap`` always share a session, so sessions are
    built from buckets rather than individual queries. The log is scanned once.
    """
    period = period_index(F.col("log_time"), max_gap).alias("period")
    user_window = Window.partitionBy("user_email").orderBy("period")
    continues_session = (
        F.col("first_time") <= F.lag("last_time").over(user_window) + max_gap
    )
    bucket_stats = session.checkpoint(
        queries.groupBy("user_email", period, "engine_id").agg(
            F.count_distinct("insert_id").alias("queries"),
            F.min("log_time").alias("first_time"),
            F.max("log_time").alias("last_time"),
        )
    )
    session_starts = (
        bucket_stats.groupBy("user_email", "period")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
        .withColumn(
            "opens", F.when(continues_session, None).otherwise(F.col("first_time"))
        )
        .select(
            "user_email",
            "period",
            F.max("opens").over(user_window).alias("session_start"),
        )
    )
    return (
        lookup_join(bucket_stats, session_starts, ["user_email", "period"])
        .groupBy("user_email", "session_start")
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("queries").alias("query_count"),
            F.count_distinct("engine_id").alias("engine_count"),
        )
    )


def top_users_per_engine(queries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each engine's top users by query count, with their share of the engine's queries.

    Spark also applies the rank filter before the shuffle, so an engine's task receives at most
    ``top_n`` users from each partition.
    """
    day = F.to_date("log_time").alias("day")
    usage = (
        queries.filter(F.col("engine_id").isNotNull())
        .groupBy("engine_id", "user_email", day)
        .agg(F.count_distinct("insert_id").alias("query_count"))
        .groupBy("engine_id", "user_email")
        .agg(
            F.sum("query_count").alias("query_count"), F.count("*").alias("active_days")
        )
    )
    engine_totals = usage.groupBy("engine_id").agg(
        F.sum("query_count").alias("engine_queries")
    )
    rank_window = Window.partitionBy("engine_id").orderBy(
        F.desc("query_count"), "user_email"
    )
    return (
        usage.withColumn("user_rank", F.row_number().over(rank_window))
        .filter(F.col("user_rank") <= top_n)
        .join(engine_totals, "engine_id")
        .select(
            "engine_id",
            "user_rank",
            "user_email",
            "query_count",
            "active_days",
            (F.col("query_count") / F.col("engine_queries")).alias("engine_share"),
        )
    )
