"""Forecast each franchise's win rate over the coming seasons.

Each past team season is a training example, with end-of-season features and the subsequent win
rate as its label. The model is a weighted least-squares regression on recent and long-run win
records and point margins. Observed records include noise, so forecasts regress toward 0.5.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    zeroifnull,
)

from hoopstar.functions.numbers import is_finite
from hoopstar.functions.scores import season_year, weighted_score, win_flag
from hoopstar.operators.ranking import score_order
from hoopstar.operators.reshape import unpivot_sides
from hoopstar.runtime.scratch import materialize

# Rolling window sizes for the features, in seasons, including the current season.
LOOKBACK_SEASONS = (1, 3, 10)

# Smooth each record with this many neutral games, so a few wins do not inflate the forecast.
PRIOR_GAMES = 10

_FEATURES = [
    f"{metric}_{lookback}"
    for metric in ("record", "margin")
    for lookback in LOOKBACK_SEASONS
]
_RIDGE_PENALTY = 0.05


def build_team_season_features(
    games: DataFrame, horizon: int, max_margin: float | None = None
) -> DataFrame:
    """Build rolling features per team season, plus games and win rate over the next ``horizon``."""
    team_games = unpivot_sides(
        games, ["game_id", "season_id"], ["team_id", "wl", "pts"], ["pts"]
    )
    margin = col("pts") - col("opp_pts")
    clipped_margin = margin
    if max_margin is not None:
        clipped_margin = greatest(least(margin, lit(max_margin)), lit(-max_margin))
    season_totals = (
        team_games.filter(is_finite(margin))
        .dropna(subset=["season_id", "team_id", "game_id"])
        .groupBy("team_id", season_year(col("season_id")).alias("season"), "game_id")
        .agg(
            F.max(win_flag(col("wl")).cast("int")).alias("win"),
            avg(clipped_margin).alias("by"),
        )
        .groupBy("team_id", "season")
        .agg(
            count("*").alias("games"),
            F.sum(col("win") - 0.5).alias("record"),
            F.sum("by").alias("margin"),
        )
    )

    def rolling_sum(column: str, start: int, end: int) -> Column:
        return F.sum(column).over(
            Window.partitionBy("team_id").orderBy("season").rangeBetween(start, end)
        )

    rolling_features = [
        (
            rolling_sum(metric, 1 - lookback, 0)
            / (rolling_sum("games", 1 - lookback, 0) + PRIOR_GAMES)
        ).alias(f"{metric}_{lookback}")
        for metric in ("record", "margin")
        for lookback in LOOKBACK_SEASONS
    ]
    return season_totals.select(
        "team_id",
        "season",
        (0.5 + col("record") / col("games")).alias("winrate"),
        *rolling_features,
        rolling_sum("games", 1, horizon).alias("next_games"),
        (
            0.5 + rolling_sum("record", 1, horizon) / rolling_sum("games", 1, horizon)
        ).alias("next_winrate"),
    )


def fit_forecast(history: DataFrame) -> Column:
    """Fit on the labelled rows of :func:`build_team_season_features`; return a prediction column."""
    features = [col(name) for name in _FEATURES]
    terms = [*features, col("next_winrate") - 0.5]
    sums = [
        zeroifnull(F.sum(col("next_games") * x * y)) for x in features for y in terms
    ]
    moments = np.reshape(history.agg(*sums).first(), (len(features), len(terms)))
    gram, target = moments[:, :-1], moments[:, -1]
    weights = np.linalg.lstsq(
        gram + _RIDGE_PENALTY * np.diag(gram.diagonal()), target, rcond=None
    )[0]
    prediction = 0.5 + weighted_score(zip(map(float, weights), features))
    return greatest(least(prediction, lit(1.0)), lit(0.0))


def franchise_potential_forecast(
    games: DataFrame,
    teams: DataFrame,
    horizon: int = 3,
    test_seasons: int = 10,
    max_margin: float | None = None,
) -> DataFrame:
    """Rank the latest season's ``teams`` by forecast win rate over the next ``horizon`` seasons.

    ``holdout_error`` is the backtest RMSE on the last ``test_seasons`` seasons with complete
    labels, using a model trained without any of the outcomes being predicted.
    ``naive_error`` is the RMSE of a baseline that predicts each team's latest win rate.

    Margins are not clipped by default. Set ``max_margin`` to limit the effect of mistyped scores.
    """
    history = materialize(build_team_season_features(games, horizon, max_margin))
    season = col("season")
    (latest_season,) = history.agg(zeroifnull(F.max(season))).first()

    first_test_season = latest_season - horizon - test_seasons + 1
    backtest_forecast = fit_forecast(
        history.filter(season + horizon <= first_test_season)
    )

    def rmse(forecast: Column) -> Column:
        weighted_sse = F.sum(
            col("next_games") * F.pow(forecast - col("next_winrate"), 2)
        )
        return sqrt(weighted_sse / F.sum("next_games"))

    holdout = history.filter(season.between(first_test_season, latest_season - horizon))
    holdout_error, naive_error = holdout.agg(
        rmse(backtest_forecast), rmse(col("winrate"))
    ).first()

    # An unpartitioned window is safe here: there is at most one row per team in the team table.
    rank = row_number().over(
        Window.orderBy(*score_order("forecast_winrate", "team_id"))
    )
    return (
        history.filter(season == latest_season)
        .join(teams, "team_id")
        .withColumn("forecast_winrate", fit_forecast(history))
        .select(
            rank.alias("rank"),
            "team_id",
            "full_name",
            (season + 1).alias("first_season"),
            (season + horizon).alias("last_season"),
            col("winrate").alias("latest_winrate"),
            "forecast_winrate",
            lit(holdout_error).cast("double").alias("holdout_error"),
            lit(naive_error).cast("double").alias("naive_error"),
        )
    )
