"""Forecast claimed seats for each engine.

Claimed seats trend upwards with a little daily noise, so the forecast is a smoothed current level
plus the engine's long-term daily growth. Both are fitted for all engines at once by aggregation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatkeeper.operators.usage import aggregate_by_engine_day

HORIZON_DAYS = 14
MIN_HISTORY_DAYS = 28

# Growth is fitted on the full history, with weights that decay exponentially at this half-life.
GROWTH_HALF_LIFE_DAYS = 60

# The level is the median of this many recent values, making it robust to a single outlier.
_LEVEL_VALUES = 3


def forecast(
    metrics: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily forecasts and actuals after the cutoff for each engine with enough history."""
    daily_usage = aggregate_by_engine_day(metrics).filter(F.col("claimed").isNotNull())
    actuals = daily_usage.select(
        "engine_id",
        F.col("usage_day").alias("forecast_day"),
        F.col("claimed").alias("actual"),
    )
    linear_trend = F.col("level") + F.col("growth") * F.col("step")
    return (
        _fit(daily_usage.filter(F.col("usage_day") <= cutoff), cutoff)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("forecast_day", F.date_add(F.lit(cutoff), "step"))
        .join(actuals, ["engine_id", "forecast_day"], "left")
        .select(
            "engine_id",
            "forecast_day",
            "last_known",
            "actual",
            F.round(F.greatest(linear_trend, F.lit(0.0)), 6).alias("forecast"),
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the holdout MAE of the forecast and of a last-known-value baseline."""
    actual = F.col("actual")
    return forecasts.agg(
        F.count(actual).alias("days_compared"),
        F.avg(F.abs(F.col("forecast") - actual)).alias("forecast_error"),
        F.avg(F.abs(F.col("last_known") - actual)).alias("last_known_error"),
    )


def _fit(history: DataFrame, cutoff: date) -> DataFrame:
    """Compute each engine's ``level`` at the cutoff, daily ``growth`` and ``last_known`` value."""
    engine_window = Window.partitionBy("engine_id")
    recency = F.col("recency")
    day_offset = F.datediff("usage_day", F.lit(cutoff))
    seats = F.when(F.abs("claimed") < float("inf"), F.col("claimed"))
    weight = F.when(
        seats.isNotNull(), F.pow(F.lit(2.0), day_offset / GROWTH_HALF_LIFE_DAYS)
    )

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(engine_window), F.sum(weight).over(engine_window)
        )

    covariance = weighted_mean(seats * day_offset) - weighted_mean(
        seats
    ) * weighted_mean(day_offset)
    variance = weighted_mean(F.pow(day_offset, 2)) - F.pow(weighted_mean(day_offset), 2)
    slope = F.when(
        F.count(seats).over(engine_window) > 1, F.try_divide(covariance, variance)
    )
    level_at_cutoff = F.when(
        recency <= _LEVEL_VALUES, seats - F.col("growth") * day_offset
    )
    return (
        history.withColumn(
            "recency", F.row_number().over(engine_window.orderBy(F.desc("usage_day")))
        )
        .withColumn("growth", F.zeroifnull(slope))
        .groupBy("engine_id", "growth")
        .agg(
            F.count("*").alias("values"),
            F.median(level_at_cutoff).alias("level"),
            F.min_by("claimed", recency).alias("last_known"),
        )
        .filter(F.col("values") >= MIN_HISTORY_DAYS)
    )
