"""Greedy one-to-one matching of queries and prompts, closest pairs first.

Pairs of the same engine within the tolerance are ranked by distance in whole milliseconds, then by
query id and prompt id. A pair is accepted unless a better accepted pair uses one of its entries.
The rule is defined sequentially, but nearly every decision depends only on nearby entries. The
timeline is therefore partitioned into slices of bounded size, each slice resolves what it can
locally, and unresolved entries near the boundaries go into the next pass. Candidate pairs are never
materialised, and the result is exact regardless of the slice boundaries. Window functions resolve
the unambiguous cases first, so only contested entries reach the Python UDF.

A *tie group* is the set of queries, or of prompts, that share an engine and a timestamp.
"""

from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.functions.times import distance_ms
from seatkeeper.operators import greedy_pairs
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.nearest import with_neighbours
from seatkeeper.operators.ordering import (
    POSITION,
    SLICE,
    SLICE_ROWS,
    next_non_null,
    assign_row_numbers,
    sort_into_slices,
)

# Pickle the UDF module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(greedy_pairs)

_ENTRY_COLUMNS = ("engine_id", "at", "is_prompt", "entry_id")
_ENTRY_KEY = ["is_prompt", "entry_id"]
_TIE_GROUP_KEY = ("engine_id", "at", "is_prompt")
_PAIRS_SCHEMA = "query_id string, prompt_id string, distance_ms bigint"


def match_one_to_one(
    queries: DataFrame,
    prompts: DataFrame,
    tolerance_ms: int,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return one row per query with its exclusively matched prompt and distance, or nulls."""
    entries = (
        queries.select("engine_id", "log_time", F.lit(False), "insert_id")
        .union(prompts.select("engine_id", "prompt_time", F.lit(True), "prompt_id"))
        .toDF(*_ENTRY_COLUMNS)
        .filter(F.col("engine_id").isNotNull())
        .distinct()
    )
    return (
        queries.select(F.col("insert_id").alias("query_id"), "user_email")
        .dropDuplicates(["query_id"])
        .join(_match_iteratively(entries, tolerance_ms, slice_rows), "query_id", "left")
    )


def _match_iteratively(
    entries: DataFrame, tolerance_ms: int, slice_rows: int
) -> DataFrame:
    """Match until convergence, usually in one or two passes, and return all accepted pairs."""
    uncontested_pairs, entries = match_uncontested(entries, tolerance_ms, slice_rows)
    accepted = [uncontested_pairs]
    pending = float("inf")
    row_count = None
    while True:
        timeline = sort_into_slices(entries, _ENTRY_COLUMNS, slice_rows, row_count)
        results = session.checkpoint(_pair_within_slices(timeline, tolerance_ms))
        accepted.append(results.filter(F.col("distance_ms").isNotNull()))
        unresolved = results.filter(F.col("distance_ms").isNull())
        # The smaller side's entry count is an upper bound on the number of pending pairs.
        side_counts = unresolved.agg(F.count("query_id"), F.count("prompt_id")).first()
        prev_pending = pending
        pending = min(side_counts)
        row_count = sum(side_counts)
        if pending == 0:
            return reduce(DataFrame.unionByName, accepted)
        entries = timeline.select(*_ENTRY_COLUMNS).join(
            _explode_pairs(unresolved), _ENTRY_KEY, "left_semi"
        )
        if pending > prev_pending / 2:
            entries = session.checkpoint(entries)
            pairs = session.checkpoint(_pair_tie_groups(entries, tolerance_ms))
            accepted.append(pairs)
            entries = entries.join(_explode_pairs(pairs), _ENTRY_KEY, "left_anti")
            if prev_pending - pending + pairs.count() < slice_rows / 8:
                # Both steps have stalled on entries that tie across a slice boundary.
                entries = session.checkpoint(entries)
                pairs = session.checkpoint(
                    _pair_closest_ties(entries, tolerance_ms, slice_rows)
                )
                accepted.append(pairs)
                entries = entries.join(_explode_pairs(pairs), _ENTRY_KEY, "left_anti")


def match_uncontested(
    entries: DataFrame, tolerance_ms: int, slice_rows: int = SLICE_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return the uncontested pairs and the entries that are still contested.

    An adjacent query and prompt are paired if they are closer together than either is to its other
    neighbour. An entry with both neighbours outside the tolerance has no match. The gap at a slice
    boundary is unknown and treated as zero, which leaves the entries there contested.
    """
    window = Window.partitionBy(SLICE, "engine_id").orderBy(POSITION)
    is_prompt = F.col("is_prompt")
    entry_id = F.col("entry_id")
    next_id = F.col("next_id")
    neighbour_columns = {
        "before": F.zeroifnull(distance_ms(F.col("at"), F.lag("at").over(window))),
        "after": F.zeroifnull(distance_ms(F.col("at"), F.lead("at").over(window))),
        "next_id": F.lead(entry_id).over(window),
        "faces_next": F.lead(is_prompt).over(window) != is_prompt,
    }
    threshold_ms = F.least(
        "before", F.lead("after", 1, 0).over(window), F.lit(tolerance_ms)
    )
    flagged = session.checkpoint(
        sort_into_slices(entries, _ENTRY_COLUMNS, slice_rows)
        .withColumns(neighbour_columns)
        .withColumn("opens_pair", F.col("faces_next") & (F.col("after") < threshold_ms))
        .withColumn("closes_pair", F.lag("opens_pair", 1, False).over(window))
        .filter(~F.col("closes_pair") & (F.least("before", "after") < tolerance_ms))
        .select(*_ENTRY_COLUMNS, "opens_pair", "next_id", "after")
    )
    pairs = flagged.filter("opens_pair").select(
        F.when(is_prompt, next_id).otherwise(entry_id).alias("query_id"),
        F.when(is_prompt, entry_id).otherwise(next_id).alias("prompt_id"),
        F.col("after").alias("distance_ms"),
    )
    return pairs, flagged.filter(~F.col("opens_pair")).select(*_ENTRY_COLUMNS)


def _explode_pairs(pairs: DataFrame) -> DataFrame:
    ids_by_side = F.create_map(F.lit(False), "query_id", F.lit(True), "prompt_id")
    return pairs.select(F.explode(ids_by_side).alias("is_prompt", "entry_id"))


def _pair_within_slices(timeline: DataFrame, tolerance_ms: int) -> DataFrame:
    """Run greedy matching on each slice, with the nearest entries outside it as sentinels."""

    def match_slice(entries: pa.Table) -> pa.Table:
        return greedy_pairs.pair_slice(entries, tolerance_ms)

    return (
        timeline.select(SLICE, *_ENTRY_COLUMNS)
        .unionByName(_get_boundary_neighbours(timeline), allowMissingColumns=True)
        .withColumn("at", F.unix_micros("at"))
        .groupBy(SLICE)
        .applyInArrow(match_slice, _PAIRS_SCHEMA)
    )


def _get_boundary_neighbours(timeline: DataFrame) -> DataFrame:
    """Return the nearest query and prompt timestamps before and after each slice, per engine."""
    window = Window.partitionBy("engine_id").orderBy(SLICE)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    bounds, neighbours = [], []
    for side, is_prompt in (("query", False), ("prompt", True)):
        timestamp = F.when(F.col("is_prompt") == is_prompt, F.col("at"))
        bounds += [
            F.min(timestamp).alias(f"first_{side}"),
            F.max(timestamp).alias(f"last_{side}"),
        ]
        times = F.max(f"last_{side}").over(preceding), next_non_null(
            f"first_{side}"
        ).over(window)
        neighbours += [
            F.struct(F.lit(is_prompt).alias("is_prompt"), t.alias("at")) for t in times
        ]
    return (
        timeline.groupBy("engine_id", SLICE)
        .agg(*bounds)
        .withColumn("neighbours", F.array(*neighbours))
        .select("engine_id", SLICE, F.inline("neighbours"))
        .dropna(subset="at")
    )


def _pair_tie_groups(entries: DataFrame, tolerance_ms: int) -> DataFrame:
    """Match the entries of tie groups, which may be too large for a single slice.

    Two groups that are each other's best match are paired in id order, up to the first id of a
    competing group at the same distance. This is a join on rank, distributed across all tasks.
    """
    members = (
        lookup_join(
            entries,
            _find_mutual_tie_groups(entries, tolerance_ms),
            _TIE_GROUP_KEY,
            "inner",
        )
        .filter(F.col("rival_id").isNull() | (F.col("entry_id") < F.col("rival_id")))
        .drop("rival_id")
    )
    numbered, _ = assign_row_numbers(members, _ENTRY_COLUMNS, "place")
    group_offsets = numbered.groupBy(*_TIE_GROUP_KEY).agg(F.min("place").alias("top"))
    is_prompt = F.col("is_prompt")
    entry_id = F.col("entry_id")
    query_time = F.when(is_prompt, F.col("partner_at")).otherwise(F.col("at"))
    return (
        lookup_join(numbered, group_offsets, _TIE_GROUP_KEY)
        .groupBy("engine_id", query_time, F.col("place") - F.col("top"))
        .agg(
            F.max(F.when(~is_prompt, entry_id)).alias("query_id"),
            F.max(F.when(is_prompt, entry_id)).alias("prompt_id"),
            F.max(distance_ms(F.col("at"), F.col("partner_at"))).alias("distance_ms"),
        )
        .select("query_id", "prompt_id", "distance_ms")
        .dropna()
    )


def _pair_closest_ties(
    entries: DataFrame, tolerance_ms: int, slice_rows: int
) -> DataFrame:
    """Match the entries at each engine's minimum distance in bounded chunks, in id order.

    At equal distance only ids break ties, so pairs among the lowest ids of both sides are final. If
    all those entries tie with each other, the pairs within every later chunk are final too.
    """

    def match_chunk(chunk: pa.Table) -> pa.Table:
        return greedy_pairs.pair_slice(chunk, chunk["ms"][0].as_py() + 1)

    nearest_ms = F.get("ranked", 0).ms.alias("ms")
    groups = session.checkpoint(
        _rank_tie_group_partners(entries, tolerance_ms).select(
            *_TIE_GROUP_KEY, nearest_ms
        )
    )
    min_gaps = groups.groupBy("engine_id").agg(F.min("ms").alias("ms"))
    members = lookup_join(
        entries,
        lookup_join(groups, min_gaps, min_gaps.columns, "left_semi"),
        _TIE_GROUP_KEY,
        "inner",
    )
    numbered, _ = assign_row_numbers(members, ["engine_id", *_ENTRY_KEY], "place")

    is_prompt = F.col("is_prompt")
    timestamp = F.col("at")
    row_number = F.col("place")
    spans_ms = (
        distance_ms(F.max(F.when(side, timestamp)), F.min(F.when(~side, timestamp)))
        for side in (is_prompt, ~is_prompt)
    )
    engine_stats = numbered.groupBy("engine_id").agg(
        F.min(row_number).alias("first_query"),
        F.min(F.when(is_prompt, row_number)).alias("first_prompt"),
        (F.greatest(*spans_ms) == F.max("ms")).alias("all_tie"),
    )
    rank = row_number - F.when(is_prompt, F.col("first_prompt")).otherwise(
        F.col("first_query")
    )
    return (
        lookup_join(numbered, engine_stats, ["engine_id"])
        .withColumn("chunk", F.floor(rank / max(slice_rows // 2, 1)))
        .filter(F.col("all_tie") | (F.col("chunk") == 0))
        .withColumn("at", F.unix_micros(timestamp))
        .groupBy("engine_id", "chunk")
        .applyInArrow(match_chunk, _PAIRS_SCHEMA)
    )


def _rank_tie_group_partners(entries: DataFrame, tolerance_ms: int) -> DataFrame:
    """Return the tie groups that have a candidate within the tolerance.

    The ``ranked`` column lists each group's nearest candidates, best first.
    """
    groups = entries.groupBy(*_TIE_GROUP_KEY).agg(F.min("entry_id").alias("top_id"))
    candidates = groups.withColumn("is_prompt", ~F.col("is_prompt"))
    sort_keys = F.transform(
        "neighbours",
        lambda neighbour: F.struct(
            distance_ms(F.col("at"), neighbour.at).alias("ms"),
            neighbour.top_id.alias("id"),
            neighbour.at.alias("at"),
        ),
    )
    join_keys = ["engine_id", "is_prompt"]
    return (
        with_neighbours(
            groups, candidates, "at", tolerance_ms, join_keys, all_ties=True
        )
        .withColumn("ranked", F.sort_array(sort_keys))
        .filter(F.get("ranked", 0).ms < tolerance_ms)
    )


def _find_mutual_tie_groups(entries: DataFrame, tolerance_ms: int) -> DataFrame:
    """Find tie groups that are mutual best matches, with the partner's equidistant runner-up."""
    best = F.get("ranked", 0)
    runner_up = F.get("ranked", 1)
    matches = (
        _rank_tie_group_partners(entries, tolerance_ms)
        .select(
            *_TIE_GROUP_KEY,
            best.at.alias("partner_at"),
            F.when(runner_up.ms == best.ms, runner_up.id),
        )
        .toDF(*_TIE_GROUP_KEY, "partner_at", "rival_id")
    )
    swapped = matches.select(
        "engine_id", "partner_at", ~F.col("is_prompt"), "at", "rival_id"
    )
    return swapped.toDF(*matches.columns).join(
        matches, [*_TIE_GROUP_KEY, "partner_at"], "left_semi"
    )
