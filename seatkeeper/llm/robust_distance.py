"""Compute Mahalanobis distances from per-group minimum covariance determinant (MCD) estimates.

The MCD estimate is the mean and covariance of the most tightly clustered fraction of a group's
points. It is fitted with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999), starting
from the group's medians: select the points nearest to the current estimate, refit, and stop when
the determinant no longer decreases.

Each feature is expressed in units of its minimum plausible standard deviation, and variances are
floored at 1. This keeps the covariance invertible when a feature is nearly constant within a group,
while the other variances are still fitted. Estimates are stored and inverted as DataFrame rows, so
the number of groups need not be bounded.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement, product
from math import exp, gamma

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.operators.joins import lookup_join

# A C-step aggregates points into distance bins and takes the nearest bins, to avoid sorting points.
_BINS_PER_LOG_UNIT = 64

_INITIAL_SUPPORT_FRACTION = 0.5
_MEDIAN_DECIMALS = 1
_SERIES_TERMS = 150


@dataclass(frozen=True)
class RobustDistance:
    """Fits per-group MCD estimates and computes Mahalanobis distances from them.

    Attributes:
        dimensions: Number of features per point.
        support: Fraction of a group's distinct points used for its estimate.
        min_points: Groups with fewer distinct points fall back to their parent's estimate.
        tolerance: Iteration stops when no group's log determinant decreases by more than this.
        max_steps: Maximum number of C-steps after initialization.
        broadcast_groups: Maximum number of estimates to broadcast; more use a shuffle join.
        ridge: Fraction by which each variance is inflated, so that collinear features do not
            make the covariance singular.
    """

    dimensions: int
    support: float = 0.75
    min_points: int = 50
    tolerance: float = 0.02
    max_steps: int = 20
    broadcast_groups: int = 20_000
    ridge: float = 1e-3

    def measure(self, df: DataFrame, fitted: Column) -> DataFrame:
        """Add each row's ``squared_distance`` from its group's estimate.

        Rows need a ``point`` array of doubles and a ``path`` array of strings, such as language
        and source. Every path prefix defines a group, including the empty prefix, and null is
        treated as an ordinary key. Estimates are fitted on the rows where ``fitted`` is true, with
        points deduplicated so that copies cannot bias the fit. If no rows match, distances are null.
        """
        points = session.checkpoint(
            _explode_groups(df.filter(fitted)).select("group", "point").distinct()
        )
        paths = session.checkpoint(_explode_groups(df.select("path").distinct()))
        use_broadcast = paths.count() <= self.broadcast_groups
        deepest_estimate = F.max_by(F.struct("centre", "precision"), "depth").alias(
            "estimate"
        )
        estimates = (
            paths.join(self.estimates(points, use_broadcast), "group")
            .groupBy(_hash_group_path(F.col("path")).alias("leaf"))
            .agg(deepest_estimate)
            .select("leaf", "estimate.*")
        )
        keyed = df.withColumn("leaf", _hash_group_path(F.col("path")))
        joined = lookup_join(
            keyed, F.broadcast(estimates) if use_broadcast else estimates, ["leaf"]
        )
        return joined.select(
            *df.columns, self._squared_distance.alias("squared_distance")
        )

    def estimates(self, points: DataFrame, broadcast: bool = False) -> DataFrame:
        """Fit the ``centre`` and flattened ``precision`` matrix of each large enough ``group``."""
        axes = range(self.dimensions)
        is_root = F.col("group") == _hash_group_path(F.array().cast("array<string>"))
        initial_estimates = (
            _compute_group_medians(points)
            .filter(is_root | (F.col("size") >= self.min_points))
            .withColumn(
                "precision", F.lit([float(i == j) for i, j in product(axes, axes)])
            )
        )

        def run_c_step(estimates: DataFrame, support: float) -> DataFrame:
            current = F.broadcast(estimates) if broadcast else estimates
            points_with_estimates = lookup_join(points, current, ["group"], "inner")
            return session.checkpoint(self._concentrate(points_with_estimates, support))

        # A spherical estimate at full support may include outliers, so the first step uses less.
        initial_log_det = "log_determinant", F.lit(float("inf"))
        estimates = run_c_step(
            initial_estimates.withColumn(*initial_log_det), _INITIAL_SUPPORT_FRACTION
        ).withColumn(*initial_log_det)
        for _ in range(self.max_steps):
            estimates = run_c_step(estimates, self.support)
            if not estimates.filter(F.col("gain") > self.tolerance).count():
                break
        return estimates.select("group", "centre", "precision")

    @cached_property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self.dimensions), 2))

    @cached_property
    def _squared_distance(self) -> Column:
        terms = (
            f"{1 if i == j else 2} * `precision`[{i * self.dimensions + j}]"
            f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
            for i, j in self._pairs
        )
        return F.expr(" + ".join(terms))

    def _concentrate(
        self, points_with_estimates: DataFrame, support: float
    ) -> DataFrame:
        """Refit each estimate on its nearest points; ``gain`` is the drop in log determinant."""
        axes = range(self.dimensions)
        moments = {f"m{i}": f"point[{i}]" for i in axes}
        moments |= {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in self._pairs}

        distance_bin = F.floor(
            F.log1p(self._squared_distance) * _BINS_PER_LOG_UNIT
        ).alias("ring")
        bin_totals = points_with_estimates.groupBy(
            "group", "size", "log_determinant", distance_bin
        ).agg(
            F.count("*").alias("points"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
        # The bin that straddles the support boundary gets a fractional weight.
        preceding_count = F.sum("points").over(
            Window.partitionBy("group").orderBy("ring")
        ) - F.col("points")
        bin_weight = F.least(
            (support * F.col("size") - preceding_count) / F.col("points"), F.lit(1.0)
        )
        means = (
            bin_totals.withColumn("share", bin_weight)
            .filter(F.col("share") > 0)
            .groupBy("group", "size", "log_determinant")
            .agg(
                *(
                    F.expr(f"sum(share * {m}) / sum(share * points) AS {m}")
                    for m in moments
                )
            )
        )
        return means.withColumn("inverted", self._inverted_covariance).select(
            "group",
            "size",
            F.array(*(f"m{i}" for i in axes)).alias("centre"),
            F.col("inverted.matrix").alias("precision"),
            "inverted.log_determinant",
            (F.col("log_determinant") - F.col("inverted.log_determinant")).alias(
                "gain"
            ),
        )

    @cached_property
    def _inverted_covariance(self) -> Column:
        # Consistency correction: a truncated normal has lower variance than the full distribution.
        support_quantile = chi_square_quantile(self.support, self.dimensions)
        consistency_factor = self.support / chi_square_cdf(
            support_quantile, self.dimensions + 2
        )

        def build_entry(i: int, j: int) -> Column:
            covariance_sql = (
                f"{consistency_factor:e} * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
            )
            return F.expr(
                f"greatest({1 + self.ridge:e} * {covariance_sql}, 1e0)"
                if i == j
                else covariance_sql
            )

        entries = (
            build_entry(i, j) for i, j in product(range(self.dimensions), repeat=2)
        )
        return _invert_matrix(F.array(*entries), self.dimensions)


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using its power series."""
    shape = degrees_of_freedom / 2
    half_value = value / 2
    term = half_value**shape * exp(-half_value) / gamma(shape + 1)
    total = 0.0
    for index in range(1, _SERIES_TERMS + int(value)):
        total += term
        term *= half_value / (shape + index)
    return total


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        if chi_square_cdf(mid, degrees_of_freedom) < probability:
            low = mid
        else:
            high = mid
    return high


def _hash_group_path(path: Column) -> Column:
    return F.md5(F.to_json(path))


def _explode_groups(df: DataFrame) -> DataFrame:
    """Explode each row into one row per path prefix, adding its ``group`` key and ``depth``."""
    exploded = df.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("path"))))
    return exploded.withColumn(
        "group", _hash_group_path(F.slice("path", 1, F.col("depth")))
    )


def _compute_group_medians(points: DataFrame) -> DataFrame:
    """Compute each group's ``size`` and coordinate-wise median, ``centre``, from histograms."""
    median = F.percentile("value", 0.5, F.col("count"))
    ordered_medians = F.sort_array(F.collect_list(F.struct("axis", "median")))
    return (
        points.select("group", F.posexplode("point").alias("axis", "value"))
        .groupBy("group", "axis", F.round("value", _MEDIAN_DECIMALS).alias("value"))
        .count()
        .groupBy("group", "axis")
        .agg(median.alias("median"), F.sum("count").alias("size"))
        .groupBy("group", "size")
        .agg(ordered_medians["median"].alias("centre"))
    )


def _invert_matrix(matrix: Column, n: int) -> Column:
    """Return the inverse ``matrix`` and ``log_determinant`` of a flattened ``n`` by ``n`` matrix.

    Uses in-place Gauss-Jordan elimination. The matrix must be positive definite, which makes
    pivoting unnecessary.
    """

    def build_state(entries: Column, log_determinant: Column) -> Column:
        return F.struct(
            entries.alias("matrix"), log_determinant.alias("log_determinant")
        )

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc["matrix"]
        pivot = entries[k * n + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / n).cast("int"), index % n
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(value - entries[i * n + k] * entries[k * n + j] / pivot)
            )

        return build_state(
            F.transform(entries, update_entry), acc["log_determinant"] + F.log(pivot)
        )

    return F.aggregate(
        F.lit(list(range(n))), build_state(matrix, F.lit(0.0)), eliminate
    )
