"""A nearest-timestamp join that requires no equi-join key and avoids generating row pairs.

An inequality join would run as a nested loop, and a join on time buckets is quadratic in a hot
bucket. Instead, both sides are aggregated to one row per millisecond (a *tick*), which holds at
most 1,000 distinct timestamps. Ticks are sorted within short overlapping time blocks, where window
functions collect the targets of adjacent ticks. Timestamp resolution therefore bounds both the rows
per block and the candidates per probe, however many entries arrive at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seatkeeper.functions.evaluation import prevent_pushdown
from seatkeeper.functions.times import MILLISECOND, distance_ms, floor_div, period_index
from seatkeeper.operators.joins import lookup_join

# Blocks are padded by one tolerance on each side, so a quarter of the ticks are sorted twice.
_TOLERANCES_PER_BLOCK = 8

# Targets that tie in whole milliseconds can span two ticks, so take two ticks from each side.
_ADJACENT_TICK_EXPRS = {
    "_second_before": "lag(_marks, 2) IGNORE NULLS",
    "_before": "lag(_marks) IGNORE NULLS",
    "_after": "lead(_marks) IGNORE NULLS",
    "_second_after": "lead(_marks, 2) IGNORE NULLS",
}


def nearest_join(
    probes: DataFrame,
    targets: DataFrame,
    *,
    probe_time: str,
    target_time: str,
    tolerance_ms: int,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Left join each probe to its nearest target with the same keys, and add ``distance_ms``.

    Distance is absolute, in whole milliseconds, and must be less than the tolerance; ties go to the
    earlier target. Unmatched probes get nulls. Targets must be unique by key and timestamp. If
    ``weight`` names a target column, ``weight_in_reach`` is its sum over all targets within the
    tolerance.

    Target columns other than the keys and timestamp require an extra shuffle of both sides.
    """
    probe_ts = F.col(probe_time)

    def sort_key(target: Column) -> Column:
        return F.struct(
            distance_ms(probe_ts, target.at).alias("ms"), target.at.alias("at")
        )

    nearest = F.col("_best")
    within_tolerance = nearest.ms < tolerance_ms
    target_times = targets.select(
        *keys, F.col(target_time).alias("at"), *([weight] if weight else [])
    )
    matches = (
        with_neighbours(probes, target_times, probe_time, tolerance_ms, keys, weight)
        .withColumn("_best", F.array_min(F.transform("neighbours", sort_key)))
        .withColumn("distance_ms", F.when(within_tolerance, nearest.ms))
        .withColumn(target_time, prevent_pushdown(F.when(within_tolerance, nearest.at)))
        .drop("neighbours", "_best")
    )
    if not targets.drop(*keys, target_time).columns:
        return matches
    return with_target_columns(matches, targets, probe_time, target_time, keys)


def with_target_columns(
    matches: DataFrame,
    targets: DataFrame,
    probe_time: str,
    target_time: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the remaining target columns to probes that have only the matched timestamp (or null)."""
    # Unmatched probes use their own timestamp as the join key, which no target can have. A null key
    # would cause skew by sending them all to one task.
    keyed = matches.withColumn("_at", F.coalesce(target_time, probe_time)).drop(
        target_time
    )
    return lookup_join(
        keyed, targets.withColumn("_at", F.col(target_time)), [*keys, "_at"]
    ).drop("_at")


def with_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    probe_time: str,
    tolerance_ms: int,
    keys: Sequence[str] = (),
    weight: str | None = None,
    all_ties: bool = False,
) -> DataFrame:
    """Add ``neighbours``, a small array of candidates for each probe's nearest target.

    Targets must be unique by key and timestamp ``at``; their other columns are passed through. Among
    equidistant targets, only the earliest is guaranteed to be included unless ``all_ties`` is set.
    The array may be null if no target is within the tolerance.
    """
    ticks_per_block = tolerance_ms * _TOLERANCES_PER_BLOCK
    probes = probes.withColumn("_tick", period_index(F.col(probe_time), MILLISECOND))
    tick = F.col("_tick")
    margin = F.when(F.col("_marks").isNotNull(), tolerance_ms).otherwise(0)
    blocks = F.sequence(
        *(floor_div(bound, ticks_per_block) for bound in (tick - margin, tick + margin))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_tick")

    adjacent_columns = {
        name: F.expr(expr).over(block_window)
        for name, expr in _ADJACENT_TICK_EXPRS.items()
    }
    weight_columns = (
        {"_reach": _tick_range_weights(block_window, weight, tolerance_ms)}
        if weight
        else {}
    )
    min_distance = F.least(
        *(_tick_distance(F.col(name)) for name in ("_before", "_marks", "_after"))
    )
    neighbours_by_tick = (
        _group_by_tick(probes, targets, keys)
        .withColumn("_block", F.explode(blocks))
        .withColumns(adjacent_columns | weight_columns)
        .filter(
            F.col("_probed") & (F.col("_block") == floor_div(tick, ticks_per_block))
        )
        .withColumn("_least_gap", min_distance)
        .filter(F.col("_least_gap") <= tolerance_ms)
        .select(
            *keys,
            "_tick",
            _neighbours_of_tick(all_ties).alias("neighbours"),
            *weight_columns,
        )
    )
    joined = lookup_join(probes, neighbours_by_tick, [*keys, "_tick"])
    if weight:
        total_weight = _weight_within_tolerance(
            F.col(probe_time), F.col("_reach"), weight, tolerance_ms
        )
        joined = joined.withColumn("weight_in_reach", total_weight)
    return joined.drop("_tick", "_reach")


def _group_by_tick(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect time-sorted targets (null if none) per key and tick, and flag ticks with a probe."""
    target_struct = F.struct("at", *targets.drop("at", *keys).columns).alias("_mark")
    return (
        targets.select(
            *keys, period_index(F.col("at"), MILLISECOND).alias("_tick"), target_struct
        )
        .unionByName(probes.select(*keys, "_tick"), allowMissingColumns=True)
        .groupBy(*keys, "_tick")
        .agg(
            F.collect_list("_mark").alias("_marks"),
            F.max(F.isnull("_mark")).alias("_probed"),
        )
        .withColumn("_marks", F.when(F.size("_marks") > 0, F.sort_array("_marks")))
    )


def _neighbours_of_tick(all_ties: bool) -> Column:
    """Return the targets that could be nearest to some timestamp in the current tick.

    A target n ticks away is n or n - 1 whole milliseconds away, so targets more than one tick
    beyond the nearest cannot be closer or tie.
    """
    current = F.col("_marks")
    second_before, before, after, second_after = (
        F.when(_tick_distance(targets) <= F.col("_least_gap") + 1, targets)
        for targets in map(F.col, _ADJACENT_TICK_EXPRS)
    )
    if all_ties:
        return _concat_arrays(second_before, before, current, after, second_after)
    # From this tick onward, only the first target can be the earliest nearest match. Targets in
    # the current tick are at distance 0, so among earlier ticks only the previous one can tie.
    first_forward = F.slice(F.coalesce(current, after), 1, 1)
    return _concat_arrays(
        F.when(current.isNull(), second_before), before, first_forward
    )


def _tick_range_weights(
    block_window: WindowSpec, weight: str, tolerance_ms: int
) -> Column:
    """Return the weight in range of the whole tick, and boundary targets in range of part of it."""

    def cumulative_weight(end_offset: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, end_offset)
        return F.coalesce(
            F.sum(_sum_weights(F.col("_marks"), weight)).over(frame), F.lit(0)
        )

    def targets_at(offset: int) -> Column:
        return F.first("_marks").over(block_window.rangeBetween(offset, offset))

    # Subtract two cumulative sums, because a sliding frame would be recomputed for every row.
    inner_weight = cumulative_weight(tolerance_ms - 1) - cumulative_weight(
        -tolerance_ms
    )
    boundary_targets = _concat_arrays(
        targets_at(-tolerance_ms), targets_at(tolerance_ms)
    )
    return F.struct(inner_weight.alias("inner"), boundary_targets.alias("edges"))


def _weight_within_tolerance(
    probe_ts: Column, range_weights: Column, weight: str, tolerance_ms: int
) -> Column:
    boundary_targets = F.filter(
        range_weights.edges,
        lambda target: distance_ms(probe_ts, target.at) < tolerance_ms,
    )
    return F.coalesce(
        range_weights.inner + _sum_weights(boundary_targets, weight), F.lit(0)
    )


def _tick_distance(targets: Column) -> Column:
    """Return the distance in ticks between the current row and one tick's targets."""
    return F.abs(period_index(targets[0].at, MILLISECOND) - F.col("_tick"))


def _concat_arrays(*arrays: Column) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _sum_weights(targets: Column, weight: str) -> Column:
    return F.aggregate(
        targets, F.lit(0).cast("bigint"), lambda acc, target: acc + target[weight]
    )
