"""Tests for batch job outputs, failure handling and reruns."""

import logging
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import collect_list, sort_array, spark_partition_id

from hoopstar import league
from hoopstar.jobs import dimension_loads
from hoopstar.jobs.analysis import run_analysis
from hoopstar.jobs.batch_etl import run_batch_etl
from hoopstar.jobs.inputs import InputFolder
from hoopstar.jobs.star_export import EXPORT_SOURCES, export_star
from hoopstar.jobs.sync import sync_changed_tables
from hoopstar.operators.cleaning import ParseOptions
from hoopstar.sources.database import DatabaseConfig, embedded_database, jdbc_replace
from hoopstar.sources.exports import load_final_tables
from hoopstar.sources.snapshots import read_snapshot
from tests.support.compare import assert_matches_sql, assert_rows, run_sql
from tests.support.datasets import read_table
from tests.support.landed_files import table_bytes


@pytest.fixture(scope="module")
def exported(spark, small_dir, tmp_path_factory) -> str:
    """Run the batch ETL on raw CSV files and return the curated zone path."""
    raw_dir = tmp_path_factory.mktemp("raw")
    out_dir = str(tmp_path_factory.mktemp("curated"))
    for name in league.TABLES:
        raw = read_table(small_dir, f"{name}_raw")
        renamed = raw.rename_columns(
            [c.replace("_home", " HOME") for c in raw.column_names]
        )
        pyarrow.csv.write_csv(renamed, raw_dir / f"{name}_raw.csv")
    run_batch_etl(spark, str(raw_dir), out_dir)
    return out_dir


@pytest.mark.parametrize(
    ("name", "statement"),
    [("game", "clean_games"), ("common_player_info", "normalize_player_info")],
)
def test_curated_output_from_csv_matches_reference_sql(
    spark, exported, small_dir, name, statement
):
    schema, expected = run_sql(small_dir, statement)
    curated_df = load_final_tables(spark, exported)[name]
    assert curated_df.dtypes == schema
    assert_rows(curated_df, expected)


@pytest.mark.parametrize(
    "layout", ["csv", "lines.json", "array.json", "xlsx", "parquet"]
)
def test_exports_match_for_file_and_directory_inputs_in_all_formats(
    spark, exported, small_dir, tmp_path, layout
):
    extension = layout.rpartition(".")[2]
    for index, name in enumerate(league.TABLES):
        raw = read_table(small_dir, f"{name}_raw")
        path = tmp_path / f"{name}_raw.{extension}"
        if index % 2:
            path.write_bytes(table_bytes(raw, layout))
        else:
            path.mkdir()
            for part_index, chunk in enumerate((raw[:1], raw[1:])):
                (path / f"{part_index}.{extension}").write_bytes(
                    table_bytes(chunk, layout)
                )
    run_batch_etl(spark, str(tmp_path), str(tmp_path / "out"))
    actual_tables = load_final_tables(spark, str(tmp_path / "out"))
    for name, expected_df in load_final_tables(spark, exported).items():
        assert actual_tables[name].dtypes == expected_df.dtypes
        assert_rows(actual_tables[name], expected_df)


def test_failed_table_is_reported_and_keeps_previous_export(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    out_dir = str(tmp_path / "out")
    raw_dir.mkdir()
    (raw_dir / "team_raw.csv").write_text("ID,Seats\n1,10\n1,NULL\n")
    (raw_dir / "player_raw.json").write_text('{"id": 1}')
    first_summary_df = run_batch_etl(spark, str(raw_dir), out_dir)
    assert_rows(
        first_summary_df, [("team", 2, 8, 1, False, 2), ("player", 1, 5, 0, True, 1)]
    )

    # The team, game and arena files are intentionally malformed.
    (raw_dir / "team_raw.csv").write_text("ID,Seats\n1,2,3\n")
    (raw_dir / "game_raw.parquet").write_text("not Parquet")
    (raw_dir / "arena_raw.csv").write_text("TeamID,team_id\n1,2\n")
    (raw_dir / "player_raw.json").write_text('[{"id": 1}, {"id": 2}, {"id": 3}]')
    assert_rows(
        run_batch_etl(spark, str(raw_dir), out_dir), [("player", 3, 5, 0, True, 2)]
    )
    failures_df = spark.read.parquet(f"{out_dir}/run_report").filter(
        "NOT passed AND detail > ''"
    )
    failures_by_run_df = failures_df.groupBy("started_at").agg(
        sort_array(collect_list("table_name"))
    )
    assert [run[1] for run in sorted(failures_by_run_df.collect())] == [
        ["team"],
        ["arena", "game", "team"],
    ]
    assert_rows(
        load_final_tables(spark, out_dir)["team"]["team_id", "seats"],
        [(1, 10), (1, None)],
    )
    assert InputFolder(spark, out_dir).curated("team").count() == 2
    history_df = spark.read.parquet(f"{out_dir}/run_summary").filter(
        "table_name = 'player'"
    )
    assert [row.row_change for row in history_df.orderBy("started_at").collect()] == [
        1,
        2,
    ]


def test_downstream_jobs_read_curated_parquet_in_place(spark, exported):
    games_df = InputFolder(spark, exported).curated("game")
    assert all("game_final.parquet" in path for path in games_df.inputFiles())
    assert_rows(games_df, load_final_tables(spark, exported)["game"])


def test_text_columns_option_overrides_name_based_type_inference(spark, tmp_path):
    (tmp_path / "coach_raw.csv").write_text("id,middle_name\n1,Lee\n")
    parse_options = ParseOptions(text_columns=("middle_name",))
    run_batch_etl(spark, str(tmp_path), str(tmp_path), spelling=parse_options)
    assert_rows(load_final_tables(spark, str(tmp_path))["coach"], [(1, "Lee")])


def test_sync_exports_and_reloads_only_changed_tables(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    out_dir = str(tmp_path / "out")
    (raw_dir / "player_raw.csv").mkdir(parents=True)
    (raw_dir / "player_raw.csv/part-1.csv").write_text("id\n1\n")
    (raw_dir / "team_raw.csv").write_text("id\n1\n")

    def run_sync(database: DatabaseConfig) -> dict:
        report_df = sync_changed_tables(spark, str(raw_dir), out_dir, database)
        return (
            dict(report_df["table_name", "row_change"].collect()) if report_df else {}
        )

    with embedded_database(spark) as database:
        assert run_sync(DatabaseConfig("jdbc:nowhere")) == {"team": 1, "player": 1}
        assert run_sync(database) == {"team": 0, "player": 0}
        assert run_sync(database) == {}
        (raw_dir / "player_raw.csv/part-2.csv").write_text("id\n2\n3\n")
        assert run_sync(database) == {"player": 2}
        assert spark.read.jdbc(database.url, "player_final").count() == 3
    assert read_snapshot(spark, out_dir) == {"team": 1, "player": 3}


def link_tables(source_dir: str, target_dir: Path, *table_names: str) -> str:
    target_dir.mkdir(exist_ok=True)
    for name in table_names:
        (target_dir / f"{name}.parquet").symlink_to(
            Path(source_dir) / f"{name}.parquet"
        )
    return str(target_dir)


def test_analysis_runs_without_player_details(spark, small_dir, tmp_path, caplog):
    input_dir = link_tables(small_dir, tmp_path / "in", "game_raw", "team_raw")
    with caplog.at_level(logging.WARNING):
        results = run_analysis(spark, input_dir, str(tmp_path / "out")).collect()
    assert sorted(row.question for row in results) == [1, 2, 4, 5, 6, 7, 8, 10]
    assert "no player details" in caplog.text
    for row in results:
        output_df = spark.read.parquet(str(tmp_path / "out" / row.answer))
        assert_matches_sql(output_df, small_dir, row.answer)
    ranks = pq.read_table(tmp_path / "out/team_scorecard")["rank"].to_pylist()
    assert ranks == list(range(1, len(ranks) + 1)) != []


def test_star_export_reconciles_with_source_rows(spark, small_dir, tmp_path):
    for row in export_star(spark, small_dir, str(tmp_path)).collect():
        rejected_df = spark.read.parquet(
            str(tmp_path / "set_aside" / EXPORT_SOURCES[row.table_name])
        )
        counts_by_reason = dict(rejected_df.groupBy("reason").sum("copies").collect())
        assert counts_by_reason.get("no_key", 0) == row.null_key_rows
        assert counts_by_reason.get("repeated_key", 0) == row.duplicates_removed
    games_df = load_final_tables(spark, str(tmp_path))["fact_game"]
    mapped_keys = {
        (row[0], *row[-2:]) for row in run_sql(small_dir, "apply_crosswalk")[1]
    }
    assert (
        set(games_df.select("game_id", "team_id_home", "team_id_away").collect())
        <= mapped_keys
    )
    assert (
        spark.read.parquet(str(tmp_path / "validation/keys"))
        .filter("NOT passed")
        .isEmpty()
    )


def test_job_rejects_store_owned_by_another_job(spark, small_dir, tmp_path):
    dimension_loads.extend_calendar(spark, small_dir, str(tmp_path))
    with pytest.raises(ValueError, match="another job"):
        dimension_loads.upsert_games(spark, small_dir, str(tmp_path))


def test_jdbc_read_balances_partitions_despite_outlier_and_string_key(spark):
    df = spark.range(800).selectExpr("'x' AS name", "CASE WHEN id > 1 THEN id END AS n")
    df = df.union(spark.sql("SELECT 'far', 9000000000000"))
    with embedded_database(spark) as database:
        loaded_df = jdbc_replace(df, database, "spread_final")
        partition_sizes = [
            size
            for _, size in loaded_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 801 and max(partition_sizes) < 130
