"""Dashboard KPIs, computed from the main fact table with win flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    month,
    trunc,
    try_divide,
    when,
    year,
)

_COUNTS = ("team_games", "wins", "losses")
_AVERAGED = ("pts", "opp_pts")
_TOTALS = (
    *_COUNTS,
    *(f"{name}_{suffix}" for name in _AVERAGED for suffix in ("sum", "n")),
)


def team_kpis(fact_df: DataFrame) -> DataFrame:
    """Compute mean points, rebounds and assists, FG rate and win rate by team and calendar year."""
    made, attempted = col("fgm"), col("fga")
    fg_rate = try_divide(
        F.sum(when(attempted.isNotNull(), made)),
        F.sum(when(made.isNotNull(), attempted)),
    )
    return fact_df.groupBy("team_id", year("game_date").alias("year")).agg(
        count("*").alias("team_games"),
        avg("pts").alias("avg_pts"),
        avg("opp_pts").alias("avg_opp_pts"),
        avg(col("oreb") + col("dreb")).alias("avg_reb"),
        avg("ast").alias("avg_ast"),
        fg_rate.alias("fg_rate"),
        avg("win").alias("winrate"),
    )


def monthly_totals(fact_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute additive sums and counts per team, ``month_start`` and any ``extra_keys``."""
    return fact_df.groupBy(
        "team_id", trunc("game_date", "month").alias("month_start"), *extra_keys
    ).agg(
        count("*").alias("team_games"),
        count_if(col("win") == 1).alias("wins"),
        count_if(col("win") == 0).alias("losses"),
        *[F.sum(name).alias(f"{name}_sum") for name in _AVERAGED],
        *[count(name).alias(f"{name}_n") for name in _AVERAGED],
    )


def roll_up_monthly_totals(totals_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Roll up :func:`monthly_totals` by team, month and any ``extra_keys``."""
    sums = [F.sum(name).alias(name) for name in _TOTALS]
    return totals_df.groupBy("team_id", "month_start", *extra_keys).agg(*sums)


def monthly_kpis(totals_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each team's monthly win-loss record and mean points from :func:`monthly_totals`."""
    return roll_up_monthly_totals(
        totals_df.filter(isnotnull("month_start")), *extra_keys
    ).select(
        "team_id",
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        *extra_keys,
        *_COUNTS,
        *[
            try_divide(f"{name}_sum", f"{name}_n").alias(f"avg_{name}")
            for name in _AVERAGED
        ],
    )
