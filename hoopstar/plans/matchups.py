"""Head-to-head records and the relationship between game metrics and winning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    posexplode,
    to_date,
    when,
)

from hoopstar.functions.scores import correlation, season_year
from hoopstar.operators.frames import label_at
from hoopstar.operators.joins import lookup_join
from hoopstar.operators.reshape import unpivot_sides
from hoopstar.plans.teams import team_games

BOX_SCORE_METRICS = tuple("fg_pct fg3_pct ft_pct oreb dreb ast stl blk tov pf".split())

# Maps the scoring columns in other_stats to the output names of their averages.
SCORING_SOURCES = {
    "pts_paint": "avg_paint",
    "pts_2nd_chance": "avg_2nd_chance",
    "pts_fb": "avg_fast_break",
    "pts_off_to": "avg_off_turnovers",
}


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute each team's all-time record per opponent, deriving outcomes from the score."""
    valid_games = games.filter(col("team_id_home") != col("team_id_away")).dropna(
        subset=["pts_home", "pts_away"]
    )
    side_cols = ["team_id", "pts"]
    sides = unpivot_sides(
        valid_games,
        ["game_date"],
        side_cols,
        side_cols,
        tag="at_home",
        tags=(True, False),
    )
    points = col("pts")
    opp_points = col("opp_pts")
    return sides.groupBy("team_id", col("opp_team_id").alias("opponent_id")).agg(
        count("*").alias("meetings"),
        count_if("at_home").alias("home_meetings"),
        count_if(points > opp_points).alias("wins"),
        count_if(points < opp_points).alias("losses"),
        count_if(points == opp_points).alias("draws"),
        avg(points).alias("avg_pts"),
        avg(opp_points).alias("avg_opp_pts"),
        to_date(F.max("game_date")).alias("last_met"),
    )


def metric_win_correlation(
    games: DataFrame, metrics: tuple[str, ...] = BOX_SCORE_METRICS
) -> DataFrame:
    """Compute each metric's mean in wins, mean in losses and correlation with winning, by decade."""
    season = season_year(col("season_id"))
    metric_values = team_games(games.filter(isnotnull("season_id")), metrics).select(
        (season - season % 10).alias("decade"),
        "win",
        posexplode(array(*metrics)).alias("index", "value"),
    )
    value, win = col("value"), col("win")

    def mean_if(condition: Column) -> Column:
        return avg(when(condition, value))

    agg_exprs = {
        "n": count("*"),
        "mean_in_wins": mean_if(win),
        "mean_in_losses": mean_if(~win),
        "correlation": F.round(correlation(value, win.cast("double")), 6),
    }
    return (
        metric_values.filter(value.isNotNull())
        .groupBy("decade", "index")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select("decade", label_at("index", metrics).alias("metric"), *agg_exprs)
    )


def other_stats_by_outcome(other_stats: DataFrame, games: DataFrame) -> DataFrame:
    """Average each team's points by scoring source, separately for wins and losses."""
    home_pts = F.max("pts_home")
    away_pts = F.max("pts_away")
    outcomes = (
        games.groupBy("game_id")
        .agg(when(home_pts != away_pts, home_pts > away_pts).alias("home_won"))
        .filter(isnotnull("home_won"))
    )
    sides = unpivot_sides(
        lookup_join(other_stats, outcomes, "game_id", "inner"),
        shared=["home_won"],
        measures=["team_id", *SCORING_SOURCES],
        tag="at_home",
        tags=(True, False),
    )
    avg_exprs = [avg(source).alias(name) for source, name in SCORING_SOURCES.items()]
    return (
        sides.filter(isnotnull("team_id"))
        .groupBy("team_id", (col("at_home") == col("home_won")).alias("won"))
        .agg(count("*").alias("sides"), *avg_exprs)
    )
