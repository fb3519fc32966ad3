"""Player analytics built on the curated player details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    regr_count,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from hoopstar.functions.numbers import (
    coerce_integer,
    extract_number,
    height_in_inches,
    is_number,
)
from hoopstar.functions.scores import correlation, has_multiple_values
from hoopstar.plans.dimensions import dim_team, repair_player_teams


def undrafted_count(details: DataFrame) -> DataFrame:
    """Count players whose ``draft_round`` is null or zero.

    Non-numeric values, including ``Undrafted``, are counted separately as ``other_text``.
    """
    draft_round = col("draft_round").cast("string")
    return details.agg(
        count("*").alias("players"),
        count_if(draft_round.isNull() | (coerce_integer(draft_round) == 0)).alias(
            "undrafted"
        ),
        count_if(~is_number(draft_round)).alias("other_text"),
    )


def height_weight(details: DataFrame) -> DataFrame:
    """Return the numeric height and weight of players who have both.

    ``height`` is the first number in the source string, usually whole feet. ``height_inches``
    is the full height, set only when the string is in plain feet-and-inches format.
    """
    return details.select(
        "player_id",
        extract_number(col("height")).alias("height"),
        height_in_inches(details.height).alias("height_inches"),
        "weight",
    ).dropna(subset=["height", "weight"])


def regress_weight_on_height(details: DataFrame) -> DataFrame:
    """Fit a least-squares regression of weight on height in inches, per position and overall."""
    measurements = details.select(
        "court_position", height_in_inches(col("height")).alias("height"), "weight"
    )
    height, weight = col("height"), col("weight")
    has_slope = has_multiple_values(when(weight.isNotNull(), height))
    regression_exprs = {
        "slope": when(has_slope, regr_slope(weight, height)),
        "intercept": when(has_slope, regr_intercept(weight, height)),
        "correlation": correlation(height, weight),
    }
    is_overall = col("overall") == 1
    return (
        measurements.rollup("court_position")
        .agg(
            grouping("court_position").alias("overall"),
            regr_count(weight, height).alias("pairs"),
            *[F.round(expr, 6).alias(name) for name, expr in regression_exprs.items()],
        )
        .filter((col("pairs") > 0) & (is_overall | isnotnull("court_position")))
        .select(
            when(is_overall, "all").otherwise("position").alias("scope"),
            coalesce("court_position", lit("all")).alias("court_position"),
            "pairs",
            *regression_exprs,
        )
    )


def team_roster_profile(
    details: DataFrame, players: DataFrame, team: DataFrame
) -> DataFrame:
    """Count total, active and unlisted players per team, and average their weight and experience.

    Both player tables are pre-aggregated by player, so duplicates cannot fan out in the join.
    """
    avg_cols = ("weight", "season_exp")
    team_players = (
        repair_player_teams(details, team)
        .groupBy("team_id", "player_id")
        .agg(
            *[
                F.sum(col(name).cast("double")).alias(f"{name}_sum")
                for name in avg_cols
            ],
            *[count(name).alias(f"{name}_n") for name in avg_cols],
        )
    )
    player_status = players.groupBy("player_id").agg(
        bool_or(col("is_active").eqNullSafe(1)).alias("active")
    )
    rosters = (
        team_players.join(player_status, "player_id", "left")
        .groupBy("team_id")
        .agg(
            count("player_id").alias("players"),
            count_if("active").alias("active_players"),
            (count("player_id") - count("active")).alias("unlisted_players"),
            *[
                try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(f"avg_{c}")
                for c in avg_cols
            ],
        )
    )
    return dim_team(team).select("team_id", "full_name").join(rosters, "team_id")
