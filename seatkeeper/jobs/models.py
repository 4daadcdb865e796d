"""Jobs that train a model on historical data and evaluate it on a holdout period."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from seatkeeper import session
from seatkeeper.models import demand, dormancy
from seatkeeper.run import Run
from seatkeeper.sources.files import write_once


@dataclass(frozen=True)
class Predictions:
    """A model's stored predictions and its single row of evaluation metrics."""

    rows: DataFrame
    quality: DataFrame


def score_dormancy(run: Run) -> Predictions:
    """Train on the log up to the cutoff, save the model, then reload it for scoring."""
    run.tables.check("log_entries")
    cutoff = run.settings.cutoff
    horizon_days = run.settings.inactivity_days
    version = f"{cutoff:%Y%m%dT%H%M%S}-{horizon_days}d-{run.settings.run_name}"
    folder = run.outputs.model_folder("dormancy_risk") / version
    queries_df = run.past_queries(
        since=cutoff - dormancy.MIN_HISTORY_HORIZONS * run.settings.threshold
    )
    history_df = session.checkpoint(dormancy.build_daily_history(queries_df, cutoff))
    model_dir = folder / "model"
    if not model_dir.exists():
        with model_dir.published() as staging_dir:
            dormancy.train(history_df, horizon_days).save(staging_dir.path)
    predictions_df = dormancy.score(
        LogisticRegressionModel.load(model_dir.path), history_df, horizon_days
    )
    scores_df = write_once(predictions_df, folder / "scores")
    return Predictions(
        scores_df, write_once(dormancy.quality(scores_df), folder / "quality")
    )


def forecast_demand(run: Run) -> Predictions:
    """Forecast seat demand for the two weeks ending at ``as_of``, using only earlier data."""
    run.tables.check("usage_metrics")
    cutoff = run.settings.today - timedelta(days=demand.HORIZON_DAYS)
    folder = (
        run.outputs.model_folder("seat_demand") / f"{cutoff}-{run.settings.run_name}"
    )
    forecasts_df = write_once(
        demand.forecast(run.tables["usage_metrics"], cutoff), folder / "forecasts"
    )
    return Predictions(
        forecasts_df, write_once(demand.quality(forecasts_df), folder / "quality")
    )
