"""Tests comparing the landing jobs with a plain Python reference reader on the same files."""

import os
import re
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from hoopstar import league
from hoopstar.jobs.landing_etl import (
    consolidate_table,
    read_all_versions,
    refresh_changed,
    run_landing_etl,
)
from hoopstar.queries import files, streams
from hoopstar.sources import landing
from hoopstar.sources.store import TableStore
from tests.support import plain_landing as plain
from tests.support.compare import assert_rows
from tests.support.landed_files import parquet_bytes

LAYOUT = league.TABLE_SCHEMAS["player"]


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_player_cells(version: plain.FileVersion, record: list) -> list:
    if version.format in ("csv", "xlsx"):
        return [cell or None for cell in record] if len(record) == len(LAYOUT) else []
    cells = [dict(zip(version.header, record)).get(name) for name in LAYOUT]
    py_types = [str if data_type == "string" else int for data_type in LAYOUT.values()]
    typed_cells = [
        cell if type(cell) is py_type else None
        for cell, py_type in zip(cells, py_types)
    ]
    return [
        plain.whole(cell) if py_type is int else cell
        for cell, py_type in zip(typed_cells, py_types)
    ]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "xlsx"])
def test_player_readers_preserve_raw_values(spark, data_dir, file_format):
    expected = [
        (version.file_id, plain.whole(cells[0]), *cells[1:4], plain.whole(cells[4]))
        for version in plain.read_file_versions(data_dir)
        if version.file_name == f"player_raw.{file_format}"
        for record in version.records or []
        for cells in [parse_player_cells(version, record)]
        if any(cell is not None for cell in cells)
    ]
    assert_rows(getattr(files, f"read_{file_format}_files")(spark, data_dir), expected)


def test_headers_are_standardized(spark, data_dir):
    expected = [
        (
            v.file_id,
            position,
            raw_name,
            plain.snake_case(raw_name),
            name,
            v.columns.count(name) > 1,
        )
        for v in plain.read_file_versions(data_dir)
        if v.format == "csv" and v.header
        for position, (raw_name, name) in enumerate(zip(v.header, v.columns), 1)
    ]
    assert_rows(files.standardize_headers(spark, data_dir), expected)


def test_csv_type_inference_uses_all_rows(spark, data_dir):
    def infer_type(values: list[str]) -> str:
        if all(
            re.fullmatch(r"[+-]?[0-9]+", v) and plain.whole(v) is not None
            for v in values
        ):
            return "bigint" if values else "empty"
        return (
            "double" if all(map(plain.NUMBER_PATTERN.fullmatch, values)) else "string"
        )

    expected = [
        (
            v.file_id,
            i + 1,
            name,
            infer_type(values),
            len(values),
            len(v.records) - len(values),
        )
        for v in plain.read_file_versions(data_dir)
        if v.format == "csv" and v.records is not None
        for i, name in enumerate(v.header)
        for values in [
            list(filter(None, (plain.clean(record[i]) for record in v.records)))
        ]
    ]
    assert_rows(files.infer_csv_types(spark, data_dir), expected)


def test_game_summaries_are_consolidated_across_formats(spark, data_dir):
    parsers = dict.fromkeys(files.SUMMARY_COLUMNS, plain.whole)
    parsers.update(
        game_date_est=plain.moment, game_status_text=plain.clean, gamecode=plain.clean
    )
    expected = [
        (
            v.folder,
            *[
                parse(dict(zip(v.columns, record)).get(name))
                for name, parse in parsers.items()
            ],
        )
        for v, status in plain.get_current_files(data_dir)
        if (v.table, status) == ("game_summary", "loaded")
        for record in v.filled
    ]
    assert_rows(files.consolidate_summary_files(spark, data_dir), expected)


def test_latest_valid_version_is_published(spark, data_dir):
    valid_versions = [
        v for v in plain.read_file_versions(data_dir) if v.status == "loaded"
    ]
    counts = Counter((v.folder, v.table) for v in valid_versions)
    latest = {(v.folder, v.table): v for v in valid_versions}
    expected = [
        (*target, v.file_id, len(v.filled), counts[target])
        for target, v in latest.items()
    ]
    assert_rows(streams.watch_and_publish(spark, data_dir), expected)


def test_landed_summaries_are_loaded_into_star_schema(spark, data_dir):
    assert_rows(
        streams.watch_to_warehouse(spark, data_dir), plain.games_in_star(data_dir)
    )


def test_typed_parquet_values_are_preserved(spark, tmp_path):
    timestamp = datetime(2020, 1, 1, 1, 1, 1, 500_000)
    tz_aware_array = pa.array(
        [timestamp.replace(tzinfo=UTC)], pa.timestamp("ns", "Asia/Tokyo")
    )
    (tmp_path / "game_summary_raw.parquet").write_bytes(
        parquet_bytes(GameDateEst=tz_aware_array)
    )
    (tmp_path / "player_raw.parquet").write_bytes(
        parquet_bytes(full_name=[b"Ana"], photo=[b"\xff"], tags=[[1]])
    )
    folders = str(tmp_path), str(tmp_path / "out")
    assert (
        consolidate_table(spark, *folders, "game_summary").first().game_date_est
        == timestamp
    )
    assert (
        read_all_versions(spark, *folders, "player", "parquet").first().full_name
        == "Ana"
    )


def test_empty_files_on_disk_are_reported(spark, tmp_path):
    for name, text in {
        "game_raw.csv": "",
        "team_raw.csv": "",
        "team_raw.json": "[]",
    }.items():
        write_file_with_mtime(tmp_path / "in 100%" / name, text, 1000)
    report_df = run_landing_etl(spark, str(tmp_path / "in 100%"), str(tmp_path / "out"))
    expected = [("game", "unreadable"), ("team", "name_clash"), ("team", "name_clash")]
    assert_rows(report_df.select("table_name", "status"), expected)


def write_file_with_mtime(path, text: str, mtime: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (mtime, mtime))


def test_landing_etl_cleans_records_and_overwrites_previous_output(spark, tmp_path):
    out_dir = tmp_path / "out"
    write_file_with_mtime(tmp_path / "old/team_raw.csv", "id\n1\n", 1000)
    write_file_with_mtime(
        tmp_path / "in/a/game_raw.csv",
        "GameID,Fecha,Note\n0021,11/04/2018, hi \n,,\n",
        1000,
    )
    write_file_with_mtime(
        tmp_path / "in/b/game_raw.json", '{"gameid": "x", "note": "NULL"}', 1000
    )
    run_landing_etl(spark, str(tmp_path / "old"), str(out_dir))
    run_landing_etl(spark, str(tmp_path / "in/*"), str(out_dir))
    expected = [
        ("game", {"game_id": "21", "fecha": "2018-11-04 00:00:00", "note": "hi"}),
        ("game", {"game_id": None, "note": None}),
    ]
    output_df = spark.read.parquet(str(out_dir / "rows")).orderBy("folder")
    assert output_df.select("table_name", "record").collect() == expected


def test_incremental_refresh_loads_only_changed_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")

    def run_refresh() -> tuple[dict, set, Counter]:
        changes = refresh_changed(spark, str(input_dir), out_dir).collect()
        store = TableStore(spark, out_dir)
        return (
            {row.file_name[0]: row.action for row in changes},
            {row.table_name for row in store.read("load_report").collect()},
            Counter(
                (row.table_name, row.record["n"])
                for row in store.read("rows").collect()
            ),
        )

    for name in "abcde":
        write_file_with_mtime(input_dir / f"{name}_raw.csv", "n\n1\n", 1000)
    run_refresh()
    write_file_with_mtime(input_dir / "b_raw.csv", "n\n2\n", 2000)
    write_file_with_mtime(input_dir / "c_raw.csv", "n\nmade,broken\n", 2000)
    write_file_with_mtime(input_dir / "d_raw.csv", "n\n", 2000)
    (input_dir / "e_raw.csv").unlink()
    write_file_with_mtime(input_dir / "f_raw.csv", "n\n2\n", 500)

    actions, loaded_tables, stored_rows = run_refresh()
    rewritten = dict.fromkeys("bcd", "rewritten")
    assert actions == {"a": "unchanged", **rewritten, "e": "deleted", "f": "new"}
    assert loaded_tables == set("bcdf")
    assert stored_rows == Counter(
        [("a", "1"), ("b", "2"), ("c", "1"), ("e", "1"), ("f", "2")]
    )
    assert run_refresh() == (dict.fromkeys("abcdf", "unchanged"), set(), stored_rows)
