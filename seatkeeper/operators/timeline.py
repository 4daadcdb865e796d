"""As-of lookups between two tables whose join key may be skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper.functions.times import MICROSECOND
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.ordering import (
    POSITION,
    SLICE,
    SLICE_ROWS,
    next_non_null,
    sort_into_slices,
)


def with_adjacent_queries(
    probes: DataFrame,
    queries: DataFrame,
    probe_key: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Look up the previous and next query for each probe (``user_email``, ``probe_time``).

    ``probe_key`` uniquely identifies a probe. Adds the following columns:

    * ``previous_query``: the latest query time at or before the probe, or null;
    * ``next_query``: the earliest query time after the probe, or null;
    * ``queries_so_far``: a deduplicated running count. The difference between two probes of a
      user is the number of queries after the first probe, up to and including the second.

    Probes and queries are unioned into one sorted timeline to avoid a many-to-many join.
    """
    query_events = _build_query_events(probes, queries).withColumn(
        "_is_probe", F.lit(False)
    )
    timeline = sort_into_slices(
        probes.withColumn("_is_probe", F.lit(True)).unionByName(
            query_events, allowMissingColumns=True
        ),
        ["user_email", "probe_time", "_is_probe", *probe_key],
        slice_rows,
    )
    slice_window = Window.partitionBy("user_email", SLICE).orderBy(POSITION)
    slice_matches = timeline.select(
        *probes.columns,
        SLICE,
        "_is_probe",
        F.max("_last").over(slice_window).alias("_previous"),
        next_non_null("_first").over(slice_window).alias("_next"),
        F.sum("_count").over(slice_window).alias("_so_far"),
    ).filter("_is_probe")
    return slice_matches.join(
        _aggregate_other_slices(timeline), ["user_email", SLICE], "left"
    ).select(
        *probes.columns,
        F.coalesce("_previous", "_last_before").alias("previous_query"),
        F.coalesce("_next", "_first_after").alias("next_query"),
        (F.zeroifnull("_so_far") + F.zeroifnull("_count_before")).alias(
            "queries_so_far"
        ),
    )


def _build_query_events(probes: DataFrame, queries: DataFrame) -> DataFrame:
    """Aggregate the queries of probed users by timestamp.

    Queries outside a user's probe time range are collapsed into two boundary rows.
    """
    probe_bounds = probes.groupBy("user_email").agg(
        F.min("probe_time").alias("_from"), F.max("probe_time").alias("_to")
    )
    log_time = F.col("log_time")
    between_probes = (log_time > F.col("_from")) & (log_time <= F.col("_to"))
    clamped_time = F.least(F.greatest(log_time, "_from"), F.col("_to") + MICROSECOND)
    return (
        lookup_join(queries, probe_bounds, ["user_email"], "inner")
        .groupBy("user_email", clamped_time.alias("probe_time"))
        .agg(
            F.min(log_time).alias("_first"),
            F.max(log_time).alias("_last"),
            F.count_distinct(F.when(between_probes, F.col("insert_id"))).alias(
                "_count"
            ),
        )
    )


def _aggregate_other_slices(timeline: DataFrame) -> DataFrame:
    """Aggregate the queries before and after each slice, for users who span multiple slices."""
    cross_slice_window = Window.partitionBy("user_email").orderBy(SLICE)
    preceding_window = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        timeline.groupBy("user_email", SLICE)
        .agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.sum("_count").alias("_count"),
        )
        .select(
            "user_email",
            SLICE,
            F.max("_last").over(preceding_window).alias("_last_before"),
            F.sum("_count").over(preceding_window).alias("_count_before"),
            next_non_null("_first").over(cross_slice_window).alias("_first_after"),
        )
        .filter(F.col("_last_before").isNotNull() | F.col("_first_after").isNotNull())
    )
