"""Logistic regression that predicts home wins from box score differentials."""

import math
import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    stddev_pop,
    when,
    zeroifnull,
)

from hoopstar.functions.numbers import is_finite
from hoopstar.functions.scores import (
    season_year,
    has_multiple_values,
    weighted_score,
    win_flag,
)
from hoopstar.operators.frames import create_literal_df
from hoopstar.operators.reshape import SUFFIXES
from hoopstar.runtime.scratch import materialize

FACTORS = ("fg_pct", "fg3m", "ftm", "reb", "ast", "tov")

# L2 regularization strength: the weight of the squared coefficients in the loss.
L2_PENALTY = 0.005


@dataclass(frozen=True)
class WinModel:
    """A fitted logistic regression model whose weights apply to standardized features.

    If the training data lacks wins or losses, it has no weights and predicts the base win rate.
    """

    examples: int
    winrate: float
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    def features(self) -> list[Column]:
        """Return the standardized feature columns, with constant features set to 0."""
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(FACTORS, self.means, self.deviations)
        ]

    def probability(self) -> Column:
        """Return the predicted probability of a home win."""
        if not self.weights:
            return lit(self.winrate)
        log_odds = self.intercept + weighted_score(zip(self.weights, self.features()))
        return 1 / (1 + exp(-log_odds))


def build_win_examples(games: DataFrame) -> DataFrame:
    """Build home-minus-away features for games with a recorded result and a complete box score."""
    finite_checks = [
        is_finite(col(name + suffix)) for name in FACTORS for suffix in SUFFIXES
    ]
    is_valid = reduce(operator.and_, finite_checks, col("wl_home").isin("W", "L"))
    return games.filter(is_valid).select(
        "game_id",
        season_year(col("season_id")).alias("season"),
        win_flag(col("wl_home")).cast("int").alias("home_win"),
        *[(col(f"{name}_home") - col(f"{name}_away")).alias(name) for name in FACTORS],
    )


def fit_win_model(examples: DataFrame, penalty: float = L2_PENALTY) -> WinModel:
    """Minimize the mean log loss plus ``penalty`` times the sum of the squared weights."""
    stddev_exprs = [
        when(has_multiple_values(col(n)), stddev_pop(n)).otherwise(0.0) for n in FACTORS
    ]
    count, winrate, means, stddevs = examples.agg(
        F.count("*"),
        coalesce(avg("home_win"), lit(0.5)),
        array(*map(avg, FACTORS)),
        array(*stddev_exprs),
    ).first()
    baseline_model = WinModel(count, winrate, tuple(means), tuple(stddevs))
    if count == 0 or winrate in (0, 1):
        return baseline_model

    features = array_to_vector(array(*baseline_model.features()))
    # Spark halves the L2 penalty, and by default would rescale by the sample standard deviation.
    estimator = LogisticRegression(
        labelCol="home_win", regParam=2 * penalty, standardization=False, tol=1e-8
    )
    fitted_model = estimator.fit(
        examples.select("home_win", features.alias("features"))
    )
    weights = tuple(map(float, fitted_model.coefficients))
    return replace(baseline_model, intercept=fitted_model.intercept, weights=weights)


def win_factor_weights(games: DataFrame) -> DataFrame:
    """Return each feature's coefficient and home-win odds ratio per standard deviation."""
    model = fit_win_model(build_win_examples(games))
    terms = [
        ("intercept", model.intercept, None),
        *zip(FACTORS, model.weights, model.deviations),
    ]
    rows = [(term, w, math.exp(w), stddev, model.examples) for term, w, stddev in terms]
    return create_literal_df(
        games.sparkSession,
        rows if model.weights else [],
        "term string, weight double, odds_ratio double, feature_std double, examples bigint",
    )


def evaluate_win_model(
    games: DataFrame, test_seasons: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Train on earlier seasons and evaluate on the latest ``test_seasons``.

    Returns the test games with their predicted ``probability``, and a one-row summary comparing
    the model's mean squared error with a baseline that always predicts the training win rate.
    """
    examples = materialize(build_win_examples(games).filter(isnotnull("season")))
    (latest_season,) = examples.agg(zeroifnull(F.max("season"))).first()
    is_test = col("season") > latest_season - test_seasons
    model = fit_win_model(examples.filter(~is_test))
    predictions = examples.filter(is_test).select(
        "game_id", "season", "home_win", model.probability().alias("probability")
    )
    metrics = predictions.agg(
        lit(model.examples).cast("bigint").alias("training_examples"),
        F.count("*").alias("test_examples"),
        avg(F.pow(col("home_win") - col("probability"), 2)).alias("model_error"),
        avg(F.pow(col("home_win") - model.winrate, 2)).alias("baseline_error"),
    )
    return predictions, metrics
