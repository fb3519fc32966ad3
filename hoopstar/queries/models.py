"""Queries for team ratings, win models, play style clustering and forecasts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hoopstar.models import forecast, ratings, styles, winning
from hoopstar.queries.inputs import cleaned, publish_view

log = logging.getLogger(__name__)


def opponent_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring margin per season, adjusted for opponent strength."""
    return ratings.opponent_adjusted_rating(cleaned(spark, data_dir, "game"))


def win_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much shooting, rebounds, assists and turnovers each contribute to winning."""
    return winning.win_factor_weights(cleaned(spark, data_dir, "game"))


def win_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probabilities on a holdout set of the latest five seasons.

    Evaluation metrics are published as the ``win_model_error`` view.
    """
    predictions, metrics = winning.evaluate_win_model(cleaned(spark, data_dir, "game"))
    log.info(
        "on the held-out seasons: %s",
        publish_view(metrics, "win_model_error").first().asDict(),
    )
    return predictions


def team_season_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons into four play styles and report their win rates."""
    return styles.cluster_team_styles(cleaned(spark, data_dir, "game"))


def franchise_potential_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active franchises by forecast win rate over the next three seasons."""
    games, teams = (cleaned(spark, data_dir, table) for table in ("game", "team"))
    return forecast.franchise_potential_forecast(games, teams)
