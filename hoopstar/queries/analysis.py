"""Analytical queries on franchises, seasons and players."""

from pyspark.sql import DataFrame, SparkSession

from hoopstar.operators.ranking import filter_recent_years
from hoopstar.plans import matchups, players, seasons, teams
from hoopstar.queries.inputs import cleaned, curated


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format analysis table: one row per game and side with non-null points."""
    return teams.team_games(cleaned(spark, data_dir, "game"))


def recent_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the momentum lookback window: the latest year and the ten before it."""
    return filter_recent_years(
        team_games(spark, data_dir), "year", teams.LOOKBACK_YEARS
    )


def team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's game count, win rate, scoring, shooting, turnovers and volatility."""
    return teams.team_metrics(cleaned(spark, data_dir, "game"))


def points_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's average points allowed."""
    return teams.points_allowed(cleaned(spark, data_dir, "game"))


def team_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's recent and all-time win rates."""
    return teams.team_momentum(cleaned(spark, data_dir, "game"))


def team_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's first year of play and its age as of the latest game in the data."""
    return teams.team_age(cleaned(spark, data_dir, "game"))


def _scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.team_scorecard(
        cleaned(spark, data_dir, "game"), cleaned(spark, data_dir, "team")
    )


def team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all eligible teams on win rate, momentum, shooting, defence and consistency."""
    return _scorecard(spark, data_dir).drop(*teams.AGE_COLUMNS)


def best_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best franchises by performance score."""
    return teams.best_teams(_scorecard(spark, data_dir))


def most_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten teams with the lowest volatility in points and wins."""
    return teams.most_consistent(_scorecard(spark, data_dir))


def best_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by recent win rate."""
    return teams.best_recent(_scorecard(spark, data_dir))


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible team's offensive and defensive efficiency."""
    return teams.team_efficiency(_scorecard(spark, data_dir))


def age_winrate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible team's age and win rate, with their correlation across teams."""
    return teams.age_winrate_correlation(_scorecard(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten teams with the largest home-court advantage."""
    return teams.home_advantage(
        cleaned(spark, data_dir, "game"), cleaned(spark, data_dir, "team")
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average points per team and game by calendar year."""
    return seasons.yearly_trend(team_games(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within each season by win rate."""
    return seasons.season_standings(team_games(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's ten-game rolling win rate and scoring average."""
    return seasons.rolling_form(team_games(spark, data_dir))


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning and losing streaks."""
    return seasons.longest_streaks(team_games(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's all-time record against each opponent."""
    return matchups.head_to_head(cleaned(spark, data_dir, "game"))


def metric_win_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each box score metric with winning, by decade."""
    return matchups.metric_win_correlation(cleaned(spark, data_dir, "game"))


def other_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team's points by scoring source, separately for wins and losses."""
    other_stats, games = (
        cleaned(spark, data_dir, table) for table in ("other_stats", "game")
    )
    return matchups.other_stats_by_outcome(other_stats, games)


def undrafted_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undrafted players."""
    return players.undrafted_count(curated(spark, data_dir, "common_player_info"))


def height_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric height and weight of players who have both."""
    return players.height_weight(cleaned(spark, data_dir, "common_player_info"))


def weight_from_height_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of player weight on height, overall and per position."""
    return players.regress_weight_on_height(
        cleaned(spark, data_dir, "common_player_info")
    )


def team_roster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's total and active player counts, and average weight and experience."""
    details = curated(spark, data_dir, "common_player_info")
    player, team = (cleaned(spark, data_dir, table) for table in ("player", "team"))
    return players.team_roster_profile(details, player, team)
