"""Franchise analysis job that builds the team scorecard and answers ten analytical questions."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, lit, min_by, struct

from hoopstar.jobs.inputs import InputFolder
from hoopstar.operators.frames import create_literal_df
from hoopstar.plans import players, seasons, teams
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources.files import write_table

log = logging.getLogger(__name__)

_PLAYER_INFO_TABLE = "common_player_info"
_HEADLINE_SCHEMA = (
    "question int, answer string, row_count bigint, team_id bigint, headline double"
)


class Question(NamedTuple):
    """An analytical question, defined by its transformation, input tables and headline metric.

    The headline metric is the value of ``column`` in the first row when sorted by the SQL
    expression ``order``, or the column's mean if ``order`` is not set.
    """

    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    column: str
    order: str | None = None


QUESTIONS = {
    1: Question(teams.best_teams, ("scorecard",), "performance_score", "rank"),
    2: Question(teams.age_winrate_correlation, ("scorecard",), "correlation"),
    3: Question(players.undrafted_count, (_PLAYER_INFO_TABLE,), "undrafted"),
    4: Question(seasons.yearly_trend, ("sides",), "avg_pts", "-year"),
    5: Question(teams.most_consistent, ("scorecard",), "consistency", "rank"),
    6: Question(teams.home_advantage, ("game", "team"), "home_edge", "rank"),
    7: Question(teams.team_efficiency, ("scorecard",), "off_eff", "-off_eff"),
    8: Question(seasons.longest_streaks, ("sides",), "longest_wins", "-longest_wins"),
    9: Question(players.height_weight, (_PLAYER_INFO_TABLE,), "weight"),
    10: Question(teams.best_recent, ("scorecard",), "winrate_recent", "rank"),
}


def run_analysis(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Write ``team_scorecard`` and one table per question, and return the headline metrics.

    If the player info table is missing, player questions are skipped with a warning.
    """
    inputs = InputFolder(spark, input_dir)
    tables = map_concurrently(spark, ["game", "team"], inputs.cleaned)
    scorecard = teams.team_scorecard(tables["game"], tables["team"]).orderBy("rank")
    tables["scorecard"] = write_table(scorecard, out_dir, "team_scorecard")
    tables["sides"] = teams.team_games(tables["game"])
    if _PLAYER_INFO_TABLE in inputs.names:
        tables[_PLAYER_INFO_TABLE] = inputs.curated(_PLAYER_INFO_TABLE)
    else:
        log.warning(
            "%s has no player details; skipping the questions about players", input_dir
        )

    def run_question(number: int) -> tuple:
        question = QUESTIONS[number]
        name = question.plan.__name__
        result = write_table(
            question.plan(*[tables[t] for t in question.inputs]), out_dir, name
        )
        return (
            number,
            name,
            *result.agg(
                count("*"), *_build_headline_aggregates(question, result)
            ).first(),
        )

    runnable = [
        n for n, question in QUESTIONS.items() if set(question.inputs) <= set(tables)
    ]
    return create_literal_df(
        spark,
        map_concurrently(spark, runnable, run_question).values(),
        _HEADLINE_SCHEMA,
    )


def _build_headline_aggregates(
    question: Question, result: DataFrame
) -> tuple[Column, Column]:
    """Return aggregates for the headline metric's team id (null if not applicable) and value."""
    value = col(question.column).cast("double")
    null_team_id = lit(None).cast("bigint")
    if question.order is None:
        return null_team_id, avg(value)
    team_id = col("team_id") if "team_id" in result.columns else null_team_id
    sort_key = struct(expr(question.order), team_id)
    return min_by(team_id, sort_key), min_by(value, sort_key)
