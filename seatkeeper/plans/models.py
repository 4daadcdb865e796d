"""Queries that train and apply machine learning models on usage data."""

from pyspark.sql import DataFrame, SparkSession

from seatkeeper.jobs.models import forecast_demand, score_dormancy
from seatkeeper.models import segments, topics
from seatkeeper.run import Run
from seatkeeper.settings import DEFAULTS, Settings


def dormancy_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the risk that each user active at the cutoff becomes dormant afterwards."""
    return score_dormancy(Run(spark, data_dir, settings)).rows


def seat_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a two-week-ahead forecast of each engine's claimed seats alongside the actuals."""
    return forecast_demand(Run(spark, data_dir, settings)).rows


def user_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster users into five segments to help match licence tiers to usage patterns."""
    run = Run(spark, data_dir, settings)
    profiles = segments.usage_profiles(run.past_queries(), run.service, settings.as_of)
    return segments.with_segments(profiles)


def prompt_topics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract topics from all prompts and return topic volumes per engine and month."""
    return topics.compute_topic_volumes(Run(spark, data_dir, settings).all_prompts())
