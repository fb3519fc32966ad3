"""Validate the models against NumPy reference solutions and holdout games."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, translate, when, xxhash64

from hoopstar.models import forecast, ratings, styles, winning
from hoopstar.queries import models
from hoopstar.queries.catalog import QUERIES
from hoopstar.queries.inputs import cleaned
from tests.support.compare import assert_rows, run_sql

GAME_SCHEMA = "season_id int, team_id_home bigint, team_id_away bigint, pts_home double, pts_away double"


def query_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    schema, rows = run_sql(data_dir, statement)
    return pd.DataFrame(rows, columns=[name for name, _ in schema])


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(models, name)])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(models, name)(spark, empty_dir).collect() == []


def test_ratings_match_linear_system_solution(spark, data_dir):
    required = ["season_id", "team_id", "opponent_id", "pts", "opp_pts"]
    sides = (
        query_to_pandas(data_dir, "game_sides")
        .dropna(subset=required)
        .query("team_id != opponent_id")
    )
    expected = []
    for season, group in sides.groupby(sides.season_id.abs() % 10000):
        matchups = pd.crosstab(group.team_id, group.opponent_id)
        games = matchups.sum(axis=1)
        schedule = matchups.div(games, axis=0).to_numpy()
        margins = (group.pts - group.opp_pts).groupby(group.team_id).mean()
        strength = np.linalg.solve(np.eye(len(games)) - 0.85 * schedule, margins)
        columns = games.index, games, margins, 100 + schedule @ strength, 100 + strength
        expected += [
            (int(season), int(t), n, *map(float, rest)) for t, n, *rest in zip(*columns)
        ]
    assert_rows(
        models.opponent_adjusted_rating(spark, data_dir), expected, tolerance=1e-8
    )


def test_join_fallback_above_max_pairings_gives_same_ratings(spark, small_dir):
    games = cleaned(spark, small_dir, "game")
    join_ratings = ratings.opponent_adjusted_rating(games, max_pairings=10)
    assert_rows(join_ratings, ratings.opponent_adjusted_rating(games), tolerance=1e-10)


def test_ratings_raise_on_non_convergence(table, monkeypatch):
    monkeypatch.setattr(ratings, "_plain_steps", lambda tolerance: 2)
    with pytest.raises(ArithmeticError, match="converge"):
        ratings.opponent_adjusted_rating(
            table(GAME_SCHEMA, (21990, 1, 2, 99.0, 90.0)), max_pairings=1
        )


def test_margins_are_clipped_only_when_max_margin_is_set(table):
    schema = f"{GAME_SCHEMA}, game_id int, wl_home string, wl_away string"
    blowout = table(schema, (21990, 1, 2, 160.0, 50.0, 1, "W", "L"))
    for max_margin, expected_margin in ((None, 110), (44, 44)):
        features = (
            forecast.build_team_season_features(blowout, 3, max_margin)
            .where("team_id = 1")
            .first()
        )
        assert features.margin_1 == expected_margin / (1 + forecast.PRIOR_GAMES)


def test_factor_weights_minimize_regularized_log_loss(spark, data_dir):
    games = query_to_pandas(data_dir, "clean_games").query("wl_home in ('W', 'L')")
    factors = pd.DataFrame(
        {n: games[f"{n}_home"] - games[f"{n}_away"] for n in winning.FACTORS}
    )
    factors = factors.dropna()
    labels = (games.wl_home[factors.index] == "W").to_numpy()
    x = np.column_stack(
        [np.ones(len(labels)), (factors - factors.mean()) / factors.std(ddof=0)]
    )
    penalty = np.diag([0] + [0.01] * 6)
    weights = np.zeros(7)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * (p * (1 - p)) @ x / len(labels) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (p - labels) / len(labels) + penalty @ weights
        )

    terms = zip(["intercept", *factors], weights.tolist(), [None, *factors.std(ddof=0)])
    expected = [
        (term, w, float(np.exp(w)), stddev, len(labels)) for term, w, stddev in terms
    ]
    assert_rows(models.win_factor_weights(spark, data_dir), expected, tolerance=1e-3)


def test_win_model_beats_baseline_on_holdout_without_label_leakage(spark, medium_dir):
    games = cleaned(spark, medium_dir, "game")
    scored, errors = winning.evaluate_win_model(games)
    metrics = errors.first()
    assert metrics.model_error < 0.6 * metrics.baseline_error
    assert sorted(
        row.season for row in scored.select("season").distinct().collect()
    ) == [*range(2020, 2025)]

    is_test = col("season_id") % 10000 >= 2020
    flipped = when(is_test, translate("wl_home", "WL", "LW")).otherwise(col("wl_home"))
    rescored, _ = winning.evaluate_win_model(games.withColumn("wl_home", flipped))
    assert_rows(rescored.drop("home_win"), scored.drop("home_win"), tolerance=1e-6)


def test_win_model_scores_each_holdout_example_once(spark, data_dir):
    required = [
        f"{name}_{side}" for name in winning.FACTORS for side in ("home", "away")
    ]
    schema, rows = run_sql(data_dir, "clean_games")
    games = [dict(zip(dict(schema), row)) for row in rows]
    examples = [
        (game["game_id"], abs(game["season_id"]) % 10000, int(game["wl_home"] == "W"))
        for game in games
        if game["wl_home"] in ("W", "L")
        and None not in map(game.get, ["season_id", *required])
    ]
    latest_season = max(season for _, season, _ in examples)
    expected = [example for example in examples if example[1] >= latest_season - 4]
    assert_rows(models.win_model_holdout(spark, data_dir).drop("probability"), expected)


def test_win_model_handles_empty_or_single_class_training_data(spark, small_dir):
    games = cleaned(spark, small_dir, "game")
    scored, _ = winning.evaluate_win_model(games, test_seasons=100)
    assert_rows(scored.select("probability").distinct(), [(0.5,)])
    assert winning.win_factor_weights(games.where("wl_home = 'W'")).isEmpty()


def test_style_clusters_are_compact_and_non_empty(spark, data_dir):
    actual = models.team_season_styles(spark, data_dir).toPandas()
    features = list(styles.STYLE_FEATURES)
    sides = query_to_pandas(data_dir, "game_sides").dropna(
        subset=["team_id", "season_id", "pts", *features]
    )
    season = sides.season_id.astype(int).abs() % 10000
    by_season = sides.groupby([sides.team_id.astype(int), season])
    expected = pd.concat(
        [by_season.size(), by_season[["win", *features]].mean()], axis=1
    )
    assert_rows(
        actual.drop(columns="style").itertuples(index=False),
        expected.reset_index().itertuples(index=False),
    )

    points = (
        (actual[features] - actual[features].mean()) / actual[features].std(ddof=0)
    ).to_numpy()
    labels = actual["style"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.75 * (points**2).sum()


@pytest.mark.parametrize(("games", "expected"), [(1, 2), (2, 4)])
def test_small_input_gets_one_cluster_per_team_season(
    spark, small_dir, games, expected
):
    required = [
        f"{name}_{side}"
        for name in (*styles.STYLE_FEATURES, "pts")
        for side in ("home", "away")
    ]
    complete_games = cleaned(spark, small_dir, "game").dropna(
        subset=["game_id", *required]
    )
    actual = styles.cluster_team_styles(
        complete_games.orderBy(xxhash64("game_id")).limit(games)
    )
    assert_rows(actual.select("style"), zip(range(expected)))


def test_forecast_beats_naive_baseline(spark, medium_dir):
    actual = (
        models.franchise_potential_forecast(spark, medium_dir).orderBy("rank").collect()
    )
    rates = [row.forecast_winrate for row in actual]
    assert rates == sorted(rates, reverse=True)
    assert 0 < rates[-1] < 0.5 < rates[0] < 1
    assert actual[0].holdout_error < 0.8 * actual[0].naive_error


def test_forecast_ranks_synthetic_teams_by_strength(table):
    rng = random.Random(1)
    strengths = {1: 8, 2: 0, 3: -8, 4: 3}
    rows = []
    for game_id in range(3000):
        home, away = rng.sample(list(strengths), 2)
        margin = strengths[home] - strengths[away] + rng.gauss(0, 12)
        outcomes = "WL" if margin > 0 else "LW"
        rows.append(
            (21995 + game_id % 25, home, away, 100 + margin, 100.0, game_id, *outcomes)
        )
    games = table(
        f"{GAME_SCHEMA}, game_id int, wl_home string, wl_away string",
        *rows,
        (None,) * 8,
    )
    teams_df = table(
        "team_id bigint, full_name string", (1, "A"), (2, "B"), (3, None), (5, "Folded")
    )
    actual = forecast.franchise_potential_forecast(games, teams_df)
    assert_rows(
        actual["rank", "team_id", "first_season"], [(n, n, 2020) for n in (1, 2, 3)]
    )
