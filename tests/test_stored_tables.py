"""Read back and verify the tables written by the cleaning and constraint steps."""

import pytest
from pyspark.sql.functions import col

from hoopstar import league
from hoopstar.jobs.constraints import enforce_constraints
from hoopstar.operators.cleaning import canonicalize_id_columns, drop_empty_rows
from hoopstar.plans.dimensions import repair_teams
from hoopstar.queries import cleaning
from hoopstar.queries.inputs import load_curated_tables, read_raw_table
from hoopstar.sources.store import TableStore
from tests.support.compare import assert_rows


def test_cast_if_safe_writes_all_rows_with_reported_types(spark, small_dir, tmp_path):
    report = cleaning.cast_if_safe(spark, small_dir, str(tmp_path)).collect()
    for name in league.TABLES:
        source_df = canonicalize_id_columns(
            read_raw_table(spark, small_dir, name), name
        )
        output_df = spark.read.parquet(str(tmp_path / name))
        final_types = {
            row.column_name: row.final_type for row in report if row.table_name == name
        }
        assert dict(output_df.dtypes) == dict(source_df.dtypes) | final_types
        assert_rows(output_df, source_df)


@pytest.mark.parametrize(
    ("query", "name", "repaired"),
    [
        (cleaning.repair_game_teams, "game", league.TEAM_COLUMNS["game"]),
        (cleaning.repair_game_teams, "other_stats", league.TEAM_COLUMNS["other_stats"]),
        (cleaning.repair_player_teams, "common_player_info", ("team_id",)),
    ],
)
def test_repair_changes_only_team_ids(
    spark, small_dir, tmp_path, query, name, repaired
):
    report = query(spark, small_dir, str(tmp_path))
    source_df = canonicalize_id_columns(
        drop_empty_rows(read_raw_table(spark, small_dir, name)), name
    )
    output_df = spark.read.parquet(str(tmp_path / name))
    assert output_df.dtypes == source_df.dtypes
    assert_rows(output_df.drop(*repaired), source_df.drop(*repaired))
    table_report = (
        report.filter(col("table_name") == name)
        if "table_name" in report.columns
        else report
    )
    assert_rows(output_df.select(*repaired), table_report.select(*repaired))


def test_loaded_and_quarantined_rows_reconcile_with_repaired_tables(
    spark, awkward_dir, tmp_path
):
    enforce_constraints(spark, awkward_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert_rows(store.read("check_constraints").select("holds"), [(True,)] * 13)
    for name, repaired_df in repair_teams(
        load_curated_tables(spark, awkward_dir)
    ).items():
        quarantined = (
            store.read(f"quarantine_{name}")
            .select(*repaired_df.columns, "copies")
            .collect()
        )
        expanded_rows = [row[:-1] for row in quarantined for _ in range(row.copies)]
        assert_rows(store.read(name).collect() + expanded_rows, repaired_df)
