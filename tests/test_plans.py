"""Test query plan properties that affect scalability, and team analysis edge cases."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from hoopstar.plans import facts, teams
from hoopstar.queries.catalog import QUERIES
from hoopstar.queries.inputs import cleaned, read_raw_table
from tests.support.compare import assert_rows
from tests.support.plans import (
    before_every_write,
    get_physical_plan,
    get_scanned_columns,
)


@pytest.mark.parametrize(
    "name",
    [
        "clean_games",
        "clean_score_sheets",
        "team_games",
        "fact_team_game",
        "height_weight",
    ],
)
def test_cleaning_and_reshaping_scan_once_without_shuffles_or_udfs(
    spark, small_dir, name
):
    result = QUERIES[name](spark, small_dir)
    assert len(get_scanned_columns(result)) == 1
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Exchange", "Python", "Arrow")
    )


@pytest.mark.parametrize(
    ("name", "widths"),
    {
        "points_allowed": [4],
        "yearly_trend": [3],
        "head_to_head": [5],
        "season_standings": [8],
        "reconcile_games_and_summaries": [4, 4],
        "top_values": [2] * 6,
    }.items(),
)
def test_scans_prune_unused_columns(spark, small_dir, name, widths):
    assert [
        len(columns) for columns in get_scanned_columns(QUERIES[name](spark, small_dir))
    ] == widths


@pytest.mark.parametrize("name", ["key_audit", "fk_coverage", "data_dictionary"])
def test_multi_table_reports_scan_each_table_once(spark, small_dir, name):
    assert len(get_scanned_columns(QUERIES[name](spark, small_dir))) == 6


@pytest.mark.parametrize("hot_game", [None, 7])
def test_null_keys_add_no_scan_and_hot_key_filter_is_pushed_down(
    spark, small_dir, tmp_path, as_on_a_cluster, hot_game
):
    tables = {
        name: read_raw_table(spark, small_dir, name)
        for name in ("game", "game_summary", "team")
    }
    skewed_df = tables["game"].withColumn("game_id", lit(hot_game).cast("bigint"))
    tables["game"] = tables["game"].union(skewed_df).union(skewed_df)
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}_raw.parquet")
    plans = []
    with before_every_write(plans.append):
        QUERIES["fact_with_win"](spark, str(tmp_path))
    for plan in plans:
        for column in ("pts_home", "game_date_est"):
            assert sum(column in scan for scan in get_scanned_columns(plan)) == 1
    assert len(plans) == (2 if hot_game else 1)
    pushed = re.findall(
        r"PushedFilters: .*(?<!Not\()EqualTo\(game_id,7\)", get_physical_plan(plans[0])
    )
    assert len(pushed) == (2 if hot_game else 0)


def test_fact_partition_count_scales_with_input_size(
    spark, table, settings, as_on_a_cluster
):
    settings({"spark.sql.shuffle.partitions": 2})
    ids = spark.range(400_000).withColumnRenamed("id", "game_id")
    games = ids.withColumns(dict.fromkeys(facts.GAME_COLUMNS[1:], col("game_id") % 100))
    game_dates = ids.selectExpr(
        "game_id", "DATE '2020-01-01' AS game_date", "20200101 AS date_key"
    )
    fact = facts.fact_with_win(games, game_dates, table("team_id bigint", (0,)))
    partition_sizes = fact.groupBy(spark_partition_id()).agg(count("opp_pts")).collect()
    assert sum(row_count for _, row_count in partition_sizes) == 800_000
    assert max(row_count for _, row_count in partition_sizes) <= 250_000
    assert get_physical_plan(fact).count("hashpartitioning(game_id") == 2


@pytest.mark.parametrize("partitions", [1, 7])
def test_zero_variance_metric_makes_all_scores_null(spark, medium_dir, partitions):
    constant_columns = dict.fromkeys(["fg_pct_home", "fg_pct_away"], lit(0.45))
    games = (
        cleaned(spark, medium_dir, "game")
        .repartition(partitions)
        .withColumns(constant_columns)
    )
    scorecard = teams.team_scorecard(games, cleaned(spark, medium_dir, "team"))
    assert_rows(scorecard.select("performance_score").distinct(), [(None,)])


def test_scorecard_scans_metrics_once_and_game_ids_separately(spark, small_dir):
    plans = []
    with before_every_write(plans.append):
        plans.append(QUERIES["team_scorecard"](spark, small_dir))
    scans = [
        scan
        for plan in plans
        for scan in get_scanned_columns(plan)
        if "pts_home" in scan
    ]
    assert [(len(scan), "game_id" in scan) for scan in scans] == [
        (11, False),
        (5, True),
    ]


def test_top_values_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "10, Partial" in get_physical_plan(QUERIES["top_values"](spark, small_dir))


@pytest.fixture
def league_of_four(table):
    """Build home games for four teams: ten scored for team 1, eleven for the rest, none recent for team 4."""
    side_template = "team_id_{0} int, wl_{0} string, pts_{0} double, fg_pct_{0} double, tov_{0} double"
    side_fields = ", ".join(map(side_template.format, ("home", "away")))
    schema = f"game_id int, season_id int, game_date timestamp_ntz, {side_fields}"
    game_rows = [
        (100 * team + n, 1, datetime(1980 if team == 4 else 2000 + 2 * n, 1, 1))
        + (
            team,
            "W" if n % 4 < team - 1 else "L",
            90.0 + n * team,
            0.4 + team / 50,
            12.0,
        )
        + (None, None, 80.0 + team, None, None)
        for team in (1, 2, 3, 4)
        for n in range(10 if team == 1 else 11)
    ]
    null_points_row = (
        999,
        1,
        None,
        1,
        "W",
        None,
        0.9,
        1.0,
        None,
        None,
        191.0,
        None,
        None,
    )
    team_rows = [(team, f"Team {team}", f"T{team}") for team in (1, 2, 3, 4)]
    teams_df = table("team_id int, full_name string, abbreviation string", *team_rows)
    return table(schema, *game_rows, game_rows[0], null_points_row), teams_df


def test_scorecard_requires_eleven_distinct_games_and_ranks_inactive_teams_last(
    league_of_four,
):
    scorecard = teams.team_scorecard(*league_of_four)
    actual = scorecard.selectExpr("team_id", "performance_score IS NULL", "rank = 3")
    assert_rows(actual, [(2, False, False), (3, False, False), (4, True, True)])
    assert teams.home_advantage(*league_of_four).count() == 4


def test_game_with_null_team_points_counts_in_defensive_stats(league_of_four):
    totals = teams.team_totals(league_of_four[0]).filter("team_id = 1").first()
    assert (totals.games, totals.sides, totals.scored_games) == (10, 11, 12)
    assert totals.fg_pct == pytest.approx(0.42)
