"""Data quality checks specific to the league's tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from hoopstar import league
from hoopstar.functions.scores import outcome, season_year, win_flag
from hoopstar.operators import checks, keys
from hoopstar.operators.frames import Tables, union_with_source_label
from hoopstar.operators.repair import key_in_range_or_unknown
from hoopstar.operators.reshape import SIDES, unpivot_sides

# Invariants of a valid box score. Percentages are recorded to three decimal places.
BOX_SCORE_RULES = {
    "points_add_up": "pts = 2 * fgm + fg3m + ftm",
    "rebounds_add_up": "reb = oreb + dreb",
    "margin_matches_score": "plus_minus = pts - opp_pts",
    "shooting_matches_shots": "abs(fg_pct - try_divide(fgm, fga)) <= 0.001",
    "field_goals_within_tries": "fgm <= fga",
    "threes_within_tries": "fg3m <= fg3a",
    "free_throws_within_tries": "ftm <= fta",
}


def _count_team_references(tables: Tables) -> DataFrame:
    """Count rows per team foreign key and value, with orphan status before and after key repair.

    The repair is applied to the aggregated counts, so both stages need only one scan.
    """
    team_id = col("value")
    repaired_id = key_in_range_or_unknown(
        team_id, *league.TEAM_ID_RANGE, league.UNKNOWN_TEAM_ID
    )
    is_unknown = repaired_id == league.UNKNOWN_TEAM_ID
    return keys.count_fk_values(tables, league.GAME_TEAM_KEYS).select(
        "origin",
        team_id.alias("team_id"),
        "n",
        col("orphan").alias("orphans_before"),
        is_unknown.alias("unknown_after"),
        (col("orphan") & ~is_unknown).alias("orphans_after"),
    )


def find_orphan_teams(tables: Tables) -> DataFrame:
    """Find orphaned team foreign keys at the ``raw`` and ``repaired`` stages."""
    stages = array(
        when(col("orphans_before"), "raw"), when(col("orphans_after"), "repaired")
    )
    team_refs = _count_team_references(tables).filter(col("n") > 0)
    return team_refs.select(
        explode(array_compact(stages)).alias("stage"), "origin", "team_id", "n"
    )


def count_orphan_teams(tables: Tables) -> DataFrame:
    """Count orphans before and after repair, and rows mapped to unknown, per team foreign key."""
    agg_exprs = [
        F.sum(col("n") * col(name).cast("int")).alias(name)
        for name in ("orphans_before", "unknown_after", "orphans_after")
    ]
    return (
        _count_team_references(tables)
        .groupBy("origin")
        .agg(F.sum("n").alias("row_count"), *agg_exprs)
    )


def find_out_of_season_games(games: DataFrame, summaries: DataFrame) -> DataFrame:
    """Find box scores and summaries dated outside their season."""

    def check_dates(df: DataFrame, date_col: str, season: Column) -> DataFrame:
        game_dates = df.select(
            "game_id",
            to_date(date_col).alias("game_date"),
            season.cast("bigint").alias("season"),
        )
        return checks.check_dates_in_season(game_dates, col("game_date"), col("season"))

    return union_with_source_label(
        {
            "game": check_dates(games, "game_date", season_year(col("season_id"))),
            "game_summary": check_dates(summaries, "game_date_est", col("season")),
        }
    )


def reconcile(games: DataFrame, summaries: DataFrame) -> DataFrame:
    """Reconcile box scores with summaries, returning each failing game's most severe ``issue``.

    The tables are unioned and grouped by game and teams, because a join would fan out
    many-to-many on duplicate keys.
    """
    from_games = games.select(
        "game_id",
        col("team_id_home").alias("home"),
        col("team_id_away").alias("away"),
        lit(1).alias("game_rows"),
        to_date("game_date").alias("game_date"),
    )
    from_summaries = summaries.select(
        "game_id",
        col("home_team_id").alias("home"),
        col("visitor_team_id").alias("away"),
        lit(1).alias("summary_rows"),
        to_date("game_date_est").alias("summary_date"),
    )
    agg_exprs = [
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("game_rows", "summary_rows")
        ],
        *[F.max(name).alias(name) for name in ("game_date", "summary_date")],
    ]
    game_rows = col("game_rows")
    summary_rows = col("summary_rows")
    teams_match = (
        isnotnull("home") & isnotnull("away") & (game_rows > 0) & (summary_rows > 0)
    )
    issue = (
        when(summary_rows == 0, "no_summary")
        .when(game_rows == 0, "no_game")
        .when(isnull("game_date") | isnull("summary_date"), "no_date")
        .when(col("game_date") != col("summary_date"), "date_differs")
        .when(~col("teams_agree"), "teams_differ")
        .when((game_rows > 1) | (summary_rows > 1), "repeated")
    )
    return (
        from_games.unionByName(from_summaries, allowMissingColumns=True)
        .filter(isnotnull("game_id"))
        .groupBy("game_id", "home", "away")
        .agg(*agg_exprs)
        .groupBy("game_id")
        .agg(*agg_exprs, bool_or(teams_match).alias("teams_agree"))
        .withColumn("issue", issue)
        .filter(isnotnull("issue"))
        .select(
            "game_id", "issue", game_rows, summary_rows, "game_date", "summary_date"
        )
    )


def audit_win_definitions(games: DataFrame) -> DataFrame:
    """Count mismatches between the recorded win flag and the score-based outcome per season."""
    games_with_season = games.filter(isnotnull("season_id"))
    sides = unpivot_sides(
        games_with_season, ["season_id"], ["wl", "pts"], opposing=["pts"]
    )
    recorded_win = win_flag(col("wl"))
    score_outcome = outcome(col("pts"), col("opp_pts"))
    return sides.groupBy("season_id").agg(
        count("*").alias("sides"),
        count_if(recorded_win).alias("flag_wins"),
        count_if(score_outcome == 1).alias("score_wins"),
        count_if(score_outcome.isNull()).alias("undecided"),
        count_if(recorded_win & (score_outcome == 0)).alias("flagged_losses"),
        count_if(~recorded_win & (score_outcome == 1)).alias("unflagged_wins"),
    )


def check_box_scores(games: DataFrame) -> DataFrame:
    """Count checked and failing sides for each of :data:`BOX_SCORE_RULES`, skipping nulls."""
    measures = "pts fgm fga fg_pct fg3m fg3a ftm fta oreb dreb reb plus_minus".split()
    rule_counts = [
        struct(
            lit(name).alias("rule"),
            count(expr(rule)).alias("checked_sides"),
            count_if(~expr(rule)).alias("broken_sides"),
        )
        for name, rule in BOX_SCORE_RULES.items()
    ]
    sides = unpivot_sides(games, [], measures, opposing=["pts"])
    return sides.agg(array(*rule_counts).alias("rules")).select(inline("rules"))


def find_grain_violations(fact: DataFrame) -> DataFrame:
    """Find games that do not have exactly two fact rows, with their row count per side."""
    side_filters = {f"{side.lower()}_rows": col("side") == side for side in SIDES}
    return keys.check_grain(fact, "game_id", len(SIDES), side_filters)


def find_invalid_points(fact: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` fact rows with null or negative points, and the total invalid count."""
    points = fact.select("game_id", "game_date", "team_id", "side", "pts")
    return checks.find_invalid_metric_rows(
        points, "pts", ["game_id", "side", "team_id", "pts"], n
    )
