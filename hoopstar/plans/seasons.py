"""Team results over time: trends, standings, rolling form and streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    row_number,
    to_date,
    when,
)

from hoopstar.operators.sequences import longest_runs, rolling_means

SEASON_TEAM_KEY = ["season_id", "team_id"]
SEASON_GAME_KEY = [*SEASON_TEAM_KEY, "game_id"]
GAME_ORDER = ["game_date", "game_id"]


def yearly_trend(sides: DataFrame) -> DataFrame:
    """Compute average points per team and game by calendar year, from ``team_games`` rows."""
    return (
        sides.groupBy("year")
        .agg(count("year").alias("sides"), avg("pts").alias("avg_pts"))
        .filter(col("sides") > 0)
    )


def season_games(sides: DataFrame) -> DataFrame:
    """Deduplicate by season, team and game, keeping the max points and a win if any row has one.

    The aggregation is idempotent, so it can be applied incrementally.
    """
    return (
        sides.dropna(subset=SEASON_GAME_KEY)
        .groupBy(*SEASON_GAME_KEY)
        .agg(bool_or("win").alias("win"), F.max("pts").alias("pts"))
    )


def season_records(sides: DataFrame) -> DataFrame:
    """Compute games, wins, win rate and points per game for each team and season."""
    return (
        season_games(sides)
        .groupBy(*SEASON_TEAM_KEY)
        .agg(
            count("*").alias("games"),
            count_if("win").alias("wins"),
            avg(col("win").cast("int")).alias("winrate"),
            avg("pts").alias("ppg"),
        )
    )


def season_standings(sides: DataFrame) -> DataFrame:
    """Rank teams within each season by win rate, then by wins."""
    window = Window.partitionBy("season_id").orderBy(
        desc("winrate"), desc("wins"), "team_id"
    )
    return season_records(sides).select(
        *SEASON_TEAM_KEY,
        "wins",
        (col("games") - col("wins")).alias("losses"),
        "winrate",
        "ppg",
        row_number().over(window).alias("rank"),
    )


def _schedule(sides: DataFrame) -> DataFrame:
    """Deduplicate by team and game, keeping the earliest ``game_date`` and ignoring undated rows."""
    has_date = isnotnull("game_date")
    return (
        sides.dropna(subset=["team_id", "game_id"])
        .groupBy("team_id", "game_id")
        .agg(
            F.min("game_date").alias("game_date"),
            bool_or(has_date & col("win")).alias("win"),
            F.max(when(has_date, col("pts"))).alias("pts"),
        )
        .filter(has_date)
    )


def rolling_form(sides: DataFrame, window_size: int = 10) -> DataFrame:
    """Compute each team's rolling win rate and scoring over ``window_size`` games, across seasons."""
    metrics = {"form_winrate": col("win").cast("int"), "form_ppg": col("pts")}
    return rolling_means(
        _schedule(sides), ["team_id"], GAME_ORDER, window_size, metrics
    ).select(
        "team_id", "game_id", "game_date", col("row_no").alias("game_no"), *metrics
    )


def longest_streaks(sides: DataFrame) -> DataFrame:
    """Find each team's longest winning and losing streaks across seasons, with their start dates."""
    streak_exprs = []
    for name, condition in (("wins", col("win")), ("losses", ~col("win"))):
        streak_exprs += [
            F.max(when(condition, col("length")).otherwise(0)).alias(f"longest_{name}"),
            F.max(when(condition, to_date("start.game_date"))).alias(f"{name}_from"),
        ]
    runs = longest_runs(_schedule(sides), ["team_id"], GAME_ORDER, "win")
    return runs.groupBy("team_id").agg(F.sum("rows").alias("games"), *streak_exprs)
