"""Team ratings based on scoring margin, adjusted for strength of schedule.

A team's strength is its mean margin plus ``DAMPING`` times its opponents' mean strength. This
defines one linear system per season. Games are first aggregated into team-opponent matchups, so
the size of the system does not depend on the number of games.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from hoopstar.functions.numbers import is_finite
from hoopstar.functions.scores import season_year
from hoopstar.operators.joins import find_hot_keys, lookup_join
from hoopstar.operators.reshape import unpivot_sides
from hoopstar.runtime.scratch import IterationCheckpointer, materialize

PAR = 100.0
DAMPING = 0.85
MAX_PAIRINGS_PER_TASK = 1_000_000

_TEAM = ["season", "team_id"]


def opponent_adjusted_rating(
    games: DataFrame,
    tolerance: float = 1e-12,
    max_pairings: int = MAX_PAIRINGS_PER_TASK,
) -> DataFrame:
    """Compute each team's ``rating`` and mean opponent rating per season; ``PAR`` is average.

    ``tolerance`` is the error allowed relative to the largest strength. Seasons with at most
    ``max_pairings`` matchups are solved in a single task. Larger seasons use distributed joins
    and raise ``ArithmeticError`` if the solver does not converge.
    """
    matchups = materialize(_aggregate_matchups(games))
    season_sizes = matchups.groupBy("season").count()
    large_seasons = [
        row.season for row in season_sizes.filter(col("count") > max_pairings).collect()
    ]
    is_large_season = col("season").isin(large_seasons)

    solution = _solve_per_season(matchups.filter(~is_large_season), tolerance)
    if large_seasons:
        solution = solution.unionByName(
            _solve_by_joins(matchups.filter(is_large_season), tolerance)
        )
    return solution.select(
        *_TEAM,
        "games",
        "avg_margin",
        (PAR + col("opposition")).alias("opp_rating"),
        (PAR + col("avg_margin") + DAMPING * col("opposition")).alias("rating"),
    )


def _aggregate_matchups(games: DataFrame) -> DataFrame:
    valid_games = games.filter(
        isnotnull("season_id")
        & (col("team_id_home") != col("team_id_away"))
        & is_finite(col("pts_home"))
        & is_finite(col("pts_away"))
    ).withColumn("season", season_year(col("season_id")))
    side_columns = ["team_id", "pts"]
    return (
        unpivot_sides(valid_games, ["season"], side_columns, side_columns)
        .groupBy(*_TEAM, "opp_team_id")
        .agg(
            count("*").alias("games"),
            F.sum(col("pts") - col("opp_pts")).alias("margin"),
        )
    )


def _plain_steps(tolerance: float) -> int:
    """Return the number of fixed-point iterations needed; each scales the error by ``DAMPING``."""
    return math.ceil(math.log(tolerance, DAMPING))


def _solve_per_season(matchups: DataFrame, tolerance: float) -> DataFrame:
    num_iterations = _plain_steps(tolerance)

    def solve(season: pa.Table) -> pa.Table:
        team_ids, team_idx = np.unique(
            season["team_id"].to_numpy(), return_inverse=True
        )
        opp_idx = np.searchsorted(team_ids, season["opp_team_id"].to_numpy())
        matchup_games = season["games"].to_numpy()
        games = np.bincount(team_idx, matchup_games)
        avg_margin = np.bincount(team_idx, season["margin"].to_numpy()) / games
        opp_strength = np.zeros_like(avg_margin)
        for _ in range(num_iterations):
            strength = avg_margin + DAMPING * opp_strength
            opp_strength = (
                np.bincount(team_idx, matchup_games * strength[opp_idx]) / games
            )
        return pa.table(
            {
                "season": pa.repeat(season["season"][0], len(team_ids)),
                "team_id": team_ids.astype(np.int64),
                "games": games.astype(np.int64),
                "avg_margin": avg_margin,
                "opposition": opp_strength,
            }
        )

    schema = (
        "season int, team_id bigint, games bigint, avg_margin double, opposition double"
    )
    return matchups.groupBy("season").applyInArrow(solve, schema)


def _solve_by_joins(matchups: DataFrame, tolerance: float) -> DataFrame:
    """Solve the system with distributed joins, using second-order Richardson iteration.

    This takes less than a third as many steps as plain fixed-point iteration.
    """
    relaxation = 2 / (1 + math.sqrt(1 - DAMPING**2))
    join_keys = ["season", "opp_team_id"]
    hot_keys = find_hot_keys(matchups, join_keys)

    teams = matchups.groupBy(*_TEAM).agg(
        F.sum("games").alias("games"),
        (F.sum("margin") / F.sum("games")).alias("avg_margin"),
        lit(0.0).alias("strength"),
        lit(0.0).alias("previous"),
    )
    target = col("avg_margin") + DAMPING * col("opposition")
    updates = {
        "strength": relaxation * target + (1 - relaxation) * col("previous"),
        "previous": col("strength"),
    }
    error_bound = F.max(F.abs(target - col("previous"))) / (1 - DAMPING)
    checkpointer = IterationCheckpointer()
    for _ in range(_plain_steps(tolerance)):
        strengths = teams.select(
            "season", col("team_id").alias("opp_team_id"), "strength"
        )
        opp_strength = (
            lookup_join(matchups, strengths, join_keys, "inner", hot_keys)
            .groupBy(*_TEAM)
            .agg(
                (F.sum(col("games") * col("strength")) / F.sum("games")).alias(
                    "opposition"
                )
            )
        )
        teams = checkpointer.store(
            teams.drop("opposition").join(opp_strength, _TEAM).withColumns(updates)
        )
        if teams.agg(error_bound <= tolerance * F.max(F.abs(target))).first()[0]:
            return teams.drop("strength", "previous")
    raise ArithmeticError(f"the ratings did not converge to within {tolerance}")
