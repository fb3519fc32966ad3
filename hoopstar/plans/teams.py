"""Franchise performance: all-time metrics, the team scorecard and rankings derived from it.

The analysis reads the curated games rather than the star schema. It includes games without a
summary and non-league teams, and uses the recorded win flag. Games are not deduplicated, so
every duplicate counts towards the averages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    row_number,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    year,
)

from hoopstar.functions.scores import correlation, weighted_score, win_flag
from hoopstar.operators.ranking import (
    is_recent,
    min_max_scale,
    filter_min_sample_size,
    score_order,
    top_k,
)
from hoopstar.operators.reshape import unpivot_sides
from hoopstar.runtime.scratch import materialize

# A team must have more than this many games to be ranked.
MIN_GAMES = 10

# A game is recent if it was played at most this many years before the latest year in the data.
LOOKBACK_YEARS = 10

# Weights of the performance score components, each of which is scaled to [0, 1].
SCORE_WEIGHTS = {
    "winrate": 0.4,
    "momentum": 0.2,
    "shooting": 0.2,
    "defence": 0.1,
    "steadiness": 0.1,
}

METRIC_COLUMNS = ["games", "winrate", "ppg", "fg_pct", "tov"]
VOLATILITY_COLUMNS = ["ppg_std", "win_std"]
AGE_COLUMNS = ["first_year", "age"]


def _all_sides(games: DataFrame, *measures: str) -> DataFrame:
    sides = unpivot_sides(
        games,
        shared=["game_id", "game_date", "season_id"],
        measures=["team_id", "pts", "wl", *measures],
        opposing=["pts"],
        tag="is_home",
        tags=(1, 0),
    )
    return sides.withColumns({"win": win_flag(col("wl")), "year": year("game_date")})


def team_games(
    games: DataFrame, measures: tuple[str, ...] = ("fg_pct", "tov")
) -> DataFrame:
    """Unpivot games by side, dropping null points. ``year`` is the calendar year, not the season."""
    sides = _all_sides(games, *measures).filter(isnotnull("pts"))
    return sides.select(
        "game_id",
        "game_date",
        "season_id",
        "team_id",
        "pts",
        "win",
        *measures,
        "is_home",
        "year",
    )


def team_totals(games: DataFrame) -> DataFrame:
    """Compute each team's all-time metrics. Spark prunes any that the caller does not select.

    All metrics except ``games`` come from one aggregation, which shuffles one row per team and
    task. Distinct games are counted separately, because that shuffles one row per team and game
    and should include only the two id columns.
    """
    sides = _all_sides(games, "fg_pct", "tov").filter(isnotnull("team_id"))
    totals = sides.groupBy("team_id").agg(*_metric_aggregates())
    return totals.join(_games_played(sides), "team_id", "left")


def _metric_aggregates() -> list[Column]:
    """Return the metric aggregate expressions, usable with any grouping of per-side rows."""
    has_points = isnotnull("pts")
    is_home = col("is_home") == 1
    win = when(has_points, col("win").cast("int"))

    # Derive the standard deviation from counts so equal or reversed win-loss records tie exactly.
    n = count("pts").cast("double")
    wins = F.sum(win)
    win_std = sqrt(try_divide(wins * (n - wins), n * (n - 1)))
    return [
        count("pts").alias("sides"),
        wins.alias("wins"),
        avg(win).alias("winrate"),
        avg("pts").alias("ppg"),
        *[avg(when(has_points, col(name))).alias(name) for name in ("fg_pct", "tov")],
        stddev_samp("pts").alias("ppg_std"),
        win_std.alias("win_std"),
        count("opp_pts").alias("scored_games"),
        avg("opp_pts").alias("opp_pts"),
        avg(when(is_home, win)).alias("home_wr"),
        avg(when(~is_home, win)).alias("away_wr"),
    ]


def _games_played(sides: DataFrame) -> DataFrame:
    sides_with_points = sides.filter(isnotnull("pts"))
    return sides_with_points.groupBy("team_id").agg(
        count_distinct("game_id").alias("games")
    )


def _teams_with_sides(games: DataFrame) -> DataFrame:
    return team_totals(games).filter(col("sides") > 0)


def team_metrics(games: DataFrame) -> DataFrame:
    """Return each team's game count, win rate, scoring, shooting, turnovers and volatility."""
    return _teams_with_sides(games).select(
        "team_id", *METRIC_COLUMNS, *VOLATILITY_COLUMNS
    )


def points_allowed(games: DataFrame) -> DataFrame:
    """Return each team's average points allowed, including games where its own points are null."""
    return team_totals(games).select("team_id", "scored_games", "opp_pts")


def team_history(games: DataFrame, lookback: int = LOOKBACK_YEARS) -> DataFrame:
    """Compute each team's recent win rate, momentum and age as of the latest year in the data.

    That year is derived from aggregates by team and year, so the games are scanned only once.
    """
    yearly = materialize(
        team_games(games)
        .groupBy("team_id", "year")
        .agg(count("*").alias("sides"), count_if("win").alias("wins"))
    )
    return _aggregate_history(yearly, lookback)


def _aggregate_history(yearly: DataFrame, lookback: int) -> DataFrame:
    in_lookback = col("recent")
    recent_sides = F.sum(when(in_lookback, col("sides")).otherwise(0))
    recent_wins = F.sum(when(in_lookback, col("wins")))
    latest_year = yearly.agg(F.max("year")).scalar()
    return (
        yearly.withColumn("recent", is_recent(yearly, "year", lookback))
        .filter(isnotnull("team_id"))
        .groupBy("team_id")
        .agg(
            (F.sum("wins") / F.sum("sides")).alias("winrate"),
            recent_sides.alias("recent_sides"),
            try_divide(recent_wins, recent_sides).alias("winrate_recent"),
            F.min("year").alias("first_year"),
        )
        .withColumn("momentum", col("winrate_recent") - col("winrate"))
        .withColumn("age", latest_year - col("first_year"))
    )


def team_momentum(games: DataFrame, lookback: int = LOOKBACK_YEARS) -> DataFrame:
    """Return each team's momentum: recent minus all-time win rate, or null with no recent games."""
    history = team_history(games, lookback)
    return history.select(
        "team_id", "winrate", "recent_sides", "winrate_recent", "momentum"
    )


def team_age(games: DataFrame) -> DataFrame:
    """Return each team's ``first_year`` of play and its ``age`` as of the latest year."""
    return team_history(games).select("team_id", *AGE_COLUMNS)


def team_scorecard(games: DataFrame, team: DataFrame) -> DataFrame:
    """Compute metrics, ``performance_score`` and ``rank`` for each eligible team.

    ``consistency`` measures volatility, so lower is better. A team missing a score component,
    for example because it has no recent games, gets a null score and ranks last.

    One scan of the games produces both the yearly and all-time metrics. A second, column-pruned
    scan counts distinct games.
    """
    sides = _all_sides(games, "fg_pct", "tov")
    by_period = sides.groupingSets(
        [["team_id"], ["team_id", "year"]], "team_id", "year"
    )
    period_metrics = materialize(
        by_period.agg(grouping("year").alias("all_time"), *_metric_aggregates())
    )
    totals = period_metrics.filter("all_time = 1").join(_games_played(sides), "team_id")
    history = _aggregate_history(
        period_metrics.filter("all_time = 0 AND sides > 0"), LOOKBACK_YEARS
    )
    stat_cols = [
        *METRIC_COLUMNS,
        "opp_pts",
        "winrate_recent",
        "momentum",
        *VOLATILITY_COLUMNS,
        *AGE_COLUMNS,
    ]
    eligible = (
        filter_min_sample_size(totals, "games", MIN_GAMES)
        .join(history.drop("winrate"), "team_id")
        .join(team, "team_id")
        .select("team_id", "full_name", "abbreviation", *stat_cols)
        .dropna(subset=["full_name", "abbreviation", "fg_pct", "tov"])
    )

    # An unpartitioned window is safe here: there is at most one row per team in the team table.
    global_window = Window.partitionBy()
    measures = ["winrate", "momentum", "fg_pct", "opp_pts", *VOLATILITY_COLUMNS]
    scaled = {name: col(f"{name}_scaled") for name in measures}
    consistency = (scaled["ppg_std"] + scaled["win_std"]) / 2
    components = {
        "winrate": scaled["winrate"],
        "momentum": scaled["momentum"],
        "shooting": scaled["fg_pct"],
        "defence": 1 - scaled["opp_pts"],
        "steadiness": 1 - consistency,
    }
    score = weighted_score(
        (weight, components[name]) for name, weight in SCORE_WEIGHTS.items()
    )
    rank = row_number().over(
        global_window.orderBy(*score_order("performance_score", "team_id"))
    )
    return (
        min_max_scale(eligible, measures, over=global_window)
        .withColumns({"consistency": consistency, "performance_score": score})
        .select(
            *eligible.columns, "consistency", "performance_score", rank.alias("rank")
        )
    )


def _top_teams(
    df: DataFrame,
    order_col: str,
    output_cols: list[str],
    k: int,
    ascending: bool = False,
) -> DataFrame:
    return top_k(
        df.select("team_id", *output_cols),
        score_order(order_col, "team_id", ascending),
        k,
    )


def best_teams(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` franchises by performance score."""
    output_cols = ["full_name", "abbreviation", "winrate", "ppg", "performance_score"]
    return _top_teams(scorecard, "performance_score", output_cols, k)


def most_consistent(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` teams with the lowest volatility in points and wins."""
    output_cols = ["full_name", *VOLATILITY_COLUMNS, "consistency"]
    return _top_teams(scorecard, "consistency", output_cols, k, ascending=True)


def best_recent(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` teams by recent win rate. ``ppg`` is the all-time average."""
    output_cols = ["full_name", "abbreviation", "winrate_recent", "ppg"]
    return _top_teams(scorecard, "winrate_recent", output_cols, k)


def home_advantage(games: DataFrame, team: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` named teams by home minus away win rate, with no minimum game count."""
    named_teams = _teams_with_sides(games).join(
        team.dropna(subset="full_name"), "team_id"
    )
    with_home_edge = named_teams.withColumn(
        "home_edge", col("home_wr") - col("away_wr")
    )
    return _top_teams(
        with_home_edge, "home_edge", ["full_name", "home_wr", "away_wr", "home_edge"], k
    )


def team_efficiency(scorecard: DataFrame) -> DataFrame:
    """Compute offensive and defensive efficiency, both signed so that higher is better."""
    return scorecard.select(
        "team_id",
        "full_name",
        (col("fg_pct") - col("tov") / 100).alias("off_eff"),
        (-col("opp_pts")).alias("def_eff"),
    )


def age_winrate_correlation(scorecard: DataFrame) -> DataFrame:
    """Return each eligible team's age and win rate, with their ``correlation`` across teams."""
    team_ages = materialize(scorecard.select("team_id", *AGE_COLUMNS, "winrate"))
    overall_corr = team_ages.agg(correlation(col("age"), col("winrate")))
    return team_ages.withColumn("correlation", overall_corr.scalar())
