"""Build the star schema, with source audits and post-load data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    zeroifnull,
)

from hoopstar import league
from hoopstar.jobs.dimension_loads import store_dim_date, store_dim_game
from hoopstar.jobs.inputs import InputFolder
from hoopstar.operators import keys
from hoopstar.operators.cleaning import cast_if_safe
from hoopstar.operators.frames import Tables, create_literal_df, union_with_source_label
from hoopstar.plans import facts, quality
from hoopstar.plans.dimensions import dim_team, league_team_ids, repair_teams
from hoopstar.runtime.threads import map_concurrently, run_concurrently
from hoopstar.sources.store import TableStore, Transaction

DIMENSION_KEYS = {"dim_team": "team_id", "dim_date": "date_key", "dim_game": "game_id"}
FACTS = ("fact_game_team", "fact_other_stats_team", "fact_with_win")

_RETYPE_SCHEMA = (
    "table_name string, column_name string, target_type string, bad_values bigint,"
    " converted boolean, final_type string"
)


def build_warehouse(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Refresh the warehouse in ``warehouse_dir`` from the six tables in ``input_dir``.

    Atomically publishes the repaired tables, three dimensions, three facts and a ``check_*`` table
    for each audit. Failed checks do not stop the build. Previously stored dates and games are
    retained in their dimensions. Returns a summary of the stored star schema.
    """
    curated = InputFolder(spark, input_dir).all_curated(league.TABLES)
    retyped, retype_report = retype_tables(spark, curated)

    with TableStore(spark, warehouse_dir).transaction() as tx:
        tables = tx.replace_all(repair_teams(retyped))
        # Repairs do not modify keys, so the audit can read the stored tables with column pruning.
        key_audit_tables = {**tables, "team": curated["team"]}
        audits = {
            "check_types": retype_report,
            "check_keys": keys.key_audit(key_audit_tables, league.PRIMARY_KEYS),
            "check_constraints": keys.check_constraints(
                tables, league.PRIMARY_KEYS, league.FOREIGN_KEYS
            ),
            "check_orphans": keys.find_orphan_keys(tables, league.GAME_TEAM_KEYS),
            "check_orphan_counts": keys.count_orphans(tables, league.GAME_TEAM_KEYS),
        }
        star, _ = run_concurrently(
            spark, lambda: _store_star(tx, tables), lambda: tx.replace_all(audits)
        )
        final_checks = {
            "check_grain": quality.find_grain_violations(star["fact_game_team"]),
            "check_points": quality.find_invalid_points(star["fact_game_team"]),
            "check_preview": facts.fact_preview(star["fact_game_team"]),
            "check_star": summarize_star_schema(star),
        }
        return tx.replace_all(final_checks)["check_star"]


def retype_tables(
    spark: SparkSession, tables: Tables
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Cast key and date columns to their warehouse types where the cast is lossless.

    Returns the tables and a report with one row per attempted cast.
    """
    target_types = league.WAREHOUSE_TYPES
    results = map_concurrently(
        spark,
        target_types,
        lambda table: cast_if_safe(tables[table], target_types[table]),
    )
    report = [
        (
            table,
            column,
            target_types[table][column],
            invalid_count,
            invalid_count == 0,
            dict(df.dtypes)[column],
        )
        for table, (df, invalid_counts) in results.items()
        for column, invalid_count in invalid_counts.items()
    ]
    retyped = {table: df for table, (df, _) in results.items()}
    return retyped, create_literal_df(spark, report, _RETYPE_SCHEMA)


def _store_star(tx: Transaction, tables: Tables) -> dict[str, DataFrame]:
    games = tables["game"]
    summaries = tables["game_summary"]
    _, _, dim_game, hot_keys = run_concurrently(
        tx.spark,
        lambda: tx.replace("dim_team", dim_team(tables["team"])),
        lambda: store_dim_date(tx, summaries),
        lambda: store_dim_game(tx, summaries),
        lambda: facts.find_hot_game_keys(games),
    )
    win_fact = facts.fact_with_win(games, dim_game, tx.read("dim_team"), hot=hot_keys)
    other_stats_fact = facts.fact_other_stats_team(tables["other_stats"], dim_game)
    win_part, _ = run_concurrently(
        tx.spark,
        lambda: tx.replace("fact_with_win", facts.sort_for_storage(win_fact)),
        lambda: tx.replace(
            "fact_other_stats_team", facts.sort_for_storage(other_stats_fact)
        ),
    )
    tx.replace("fact_game_team", win_part.without("opp_pts", "win"))
    return {name: tx.read(name) for name in (*DIMENSION_KEYS, *FACTS)}


def summarize_star_schema(star: Tables) -> DataFrame:
    """Count the rows, distinct keys and grain violations in each dimension and fact table.

    For fact tables, also counts unknown-team rows and orphan rows with no match in ``dim_team``.
    """
    team_checks = {
        "unknown_team_rows": col("team_id") == league.UNKNOWN_TEAM_ID,
        "orphan_rows": isnull("listed"),
    }

    def summarize(
        df: DataFrame, key: str, expected_rows_per_key: int, checks: dict
    ) -> DataFrame:
        per_key = df.groupBy(key).agg(
            count("*").alias("n"),
            *[count_if(c).alias(name) for name, c in checks.items()],
        )
        return per_key.agg(
            zeroifnull(F.sum("n")).alias("row_count"),
            count(key).alias("distinct_keys"),
            count_if(col("n") != expected_rows_per_key).alias("grain_faults"),
            *[
                (zeroifnull(F.sum(name)) if checks else lit(None).cast("bigint")).alias(
                    name
                )
                for name in team_checks
            ],
        )

    teams = broadcast(league_team_ids(star["dim_team"]))
    summaries = {
        name: summarize(star[name], key, 1, {}) for name, key in DIMENSION_KEYS.items()
    }
    for name in FACTS:
        joined = star[name].join(teams, "team_id", "left")
        summaries[name] = summarize(joined, "game_id", 2, team_checks)
    return union_with_source_label(summaries)
