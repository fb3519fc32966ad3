"""Fact tables of the star schema. The grain of each is one row per game and side (home/away)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull

from hoopstar.functions.scores import outcome
from hoopstar.operators.joins import (
    HotKeys,
    find_hot_keys,
    apply_with_skew_split,
    lookup_join,
)
from hoopstar.operators.ranking import top_k
from hoopstar.operators.reshape import SUFFIXES, with_opponent_value, unpivot_sides
from hoopstar.plans.dimensions import league_team_ids, repair_game_teams

GAME_DATE_COLUMNS = ["game_id", "game_date", "date_key"]
BOX_SCORE = "pts fgm fga fg3m ftm fta oreb dreb ast tov blk stl plus_minus".split()
FACT_COLUMNS = [
    *GAME_DATE_COLUMNS,
    "team_id",
    "side",
    "team_abbr",
    "team_name",
    *BOX_SCORE,
]

# Game columns required to build the main fact table.
_SIDE_COLUMNS = ["team_id", "team_abbreviation", "team_name", *BOX_SCORE]
GAME_COLUMNS = [
    "game_id",
    *(name + suffix for suffix in SUFFIXES for name in _SIDE_COLUMNS),
]

# Limits memory per task: each task sorts its games for the join, then sorts the unpivoted rows by
# game and again for the write, and holds all three sorts at once.
GAMES_PER_TASK = 125_000

# Maps other_stats source columns to their measure names in fact_other_stats_team.
POSSESSION_MEASURES = {
    "team_turnovers": "turnovers",
    "team_rebounds": "rebounds",
    "pts_off_to": "pts_off_turnovers",
}


def find_hot_game_keys(games: DataFrame) -> HotKeys:
    """Find skewed ``game_id`` values. Null ids are ignored, as they never reach a fact table."""
    return find_hot_keys(games.filter(isnotnull("game_id")), "game_id")


def _join_game_dates(
    games: DataFrame, dim_game: DataFrame, how: str, hot: HotKeys | None = None
) -> DataFrame:
    return lookup_join(
        games, dim_game.select(*GAME_DATE_COLUMNS), "game_id", how, hot, GAMES_PER_TASK
    )


def _unpivot_dated_games(
    games: DataFrame, measures: list[str], extra: Sequence[str] = ()
) -> DataFrame:
    sides = unpivot_sides(games, [*GAME_DATE_COLUMNS, *extra], measures)
    return sides.withColumn("team_id", col("team_id").cast("bigint"))


def game_sides(
    games: DataFrame,
    dim_game: DataFrame,
    dim_team: DataFrame,
    keep_undated: bool = False,
    hot: HotKeys | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build candidate rows for the main fact table, flagging known league teams as ``listed``.

    Dates are joined before unpivoting, which halves the rows to shuffle. ``extra`` game
    columns are copied to both the home and away rows.
    """
    how = "left" if keep_undated else "inner"
    repaired = repair_game_teams(games.select(*GAME_COLUMNS, *extra))
    dated_games = _join_game_dates(repaired, dim_game, how, hot)
    return (
        _unpivot_dated_games(dated_games, _SIDE_COLUMNS, extra)
        .join(broadcast(league_team_ids(dim_team)), "team_id", "left")
        .withColumnRenamed("team_abbreviation", "team_abbr")
        .select(*FACT_COLUMNS, *extra, isnotnull("listed").alias("listed"))
    )


def fact_game_team(
    games: DataFrame,
    dim_game: DataFrame,
    dim_team: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the box score fact from rows whose game and repaired team id match the dimensions.

    The date comes from ``dim_game``. Team names come from the game row, so historical names are kept.
    """
    return (
        game_sides(games, dim_game, dim_team, hot=hot).filter("listed").drop("listed")
    )


def fact_with_win(
    games: DataFrame,
    dim_game: DataFrame,
    dim_team: DataFrame,
    keep_undated: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the main fact table with opponent points and a win flag derived from the score."""

    def build_fact_rows(games_subset: DataFrame, hot_keys: HotKeys) -> DataFrame:
        sides = game_sides(games_subset, dim_game, dim_team, keep_undated, hot_keys)
        return with_opponent_value(
            sides.filter("listed").drop("listed"), "game_id", "pts", hot=hot_keys
        )

    fact = apply_with_skew_split(
        games, find_hot_game_keys(games) if hot is None else hot, build_fact_rows
    )
    return fact.withColumn("win", outcome(col("pts"), col("opp_pts")))


def fact_other_stats_team(other_stats: DataFrame, dim_game: DataFrame) -> DataFrame:
    """Return team turnovers, team rebounds and points off turnovers for games in ``dim_game``."""
    dated_stats = _join_game_dates(repair_game_teams(other_stats), dim_game, "inner")
    return (
        _unpivot_dated_games(dated_stats, ["team_id", *POSSESSION_MEASURES])
        .withColumnsRenamed(POSSESSION_MEASURES)
        .select(*GAME_DATE_COLUMNS, "team_id", "side", *POSSESSION_MEASURES.values())
    )


def fact_team_game(other_stats: DataFrame) -> DataFrame:
    """Unpivot ``other_stats`` by ``venue`` (home/away) without dropping rows or repairing ids."""
    home_suffix = SUFFIXES[0]
    shared_cols = [name for name in other_stats.columns if not name.endswith(SUFFIXES)]
    measures = [
        name.removesuffix(home_suffix)
        for name in other_stats.columns
        if name.endswith(home_suffix)
    ]
    sides = unpivot_sides(
        other_stats, shared_cols, measures, tag="venue", tags=("home", "away")
    )
    return sides.select(*shared_cols, *measures, "venue")


def fact_preview(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows with a ``rank``, ordered by game, side, then other columns."""
    return top_k(fact, list(dict.fromkeys(["game_id", "side", *fact.columns])), limit)


def sort_for_storage(fact: DataFrame, *partition_by: str) -> DataFrame:
    """Sort within partitions by date and team to enable data skipping. Does not shuffle."""
    return fact.sortWithinPartitions(*partition_by, "date_key", "team_id")
