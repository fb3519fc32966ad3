"""Tests for raw file readers and CSV exports. All test data, valid or malformed, is synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from hoopstar.sources import exports, files, snapshots
from tests.support.compare import assert_rows
from tests.support.landed_files import parquet_bytes, workbook_bytes, workbook_from_xml

SPECIAL_CHARS_NAME = 'A "B",\nC\\'
CONTENT_BY_FORMAT = {
    "csv": b'\xef\xbb\xbfid,name\r\n1,"A ""B"",\nC\\"\r\n2,\r\n',
    "array.json": b'\n [{"id": 1, "name": "A \\"B\\",\\nC\\\\"},\n{"id": 2}]',
    "lines.json": b'{"id": 1, "name": "A \\"B\\",\\nC\\\\"}\n{"id": 2}\n',
    "parquet": parquet_bytes(id=["1", "2"], name=[SPECIAL_CHARS_NAME, None]),
    "xlsx": workbook_bytes([["id", "name"], [1, SPECIAL_CHARS_NAME], [2]]),
}


def test_find_tables_matches_only_top_level_raw_files(spark, tmp_path):
    folder = tmp_path / "drop [1]"
    (folder / "old").mkdir(parents=True)
    ignored = ["team_RAW.csv", "team_raw.csv.tmp", "team_final.csv", "old/team_raw.csv"]
    for name in ["game_raw.csv", "game.v2_raw.json", "player_raw.xls", *ignored]:
        (folder / name).write_text("id\n1\n")
    paths_by_table = files.find_tables(spark, str(folder))
    assert {name: len(paths) for name, paths in paths_by_table.items()} == {
        "game": 2,
        "player": 1,
    }
    assert_rows(files.read_table(spark, paths_by_table["game"][1:]), [("1",)])


@pytest.mark.parametrize("ending", CONTENT_BY_FORMAT)
def test_read_table_returns_same_rows_for_all_formats(spark, tmp_path, ending):
    path = tmp_path / f"player.{ending}"
    path.write_bytes(CONTENT_BY_FORMAT[ending])
    df = files.read_table(spark, [str(path)])
    assert df.columns == ["id", "name"]
    assert_rows(df, [("1", SPECIAL_CHARS_NAME), ("2", None)])


@pytest.mark.parametrize("can_split", [True, False])
def test_csv_is_splittable_only_without_multiline_fields(
    spark, tmp_path, settings, can_split
):
    note = 'a, ""b"" ' * 20_000 if can_split else "a\nb"
    settings({"spark.sql.files.maxPartitionBytes": 4096})
    path = tmp_path / "player_raw.csv"
    path.write_text(
        '"id",height,note\r\n' + "1,6'9\",\r\n" * 2000 + f'2,,"{note}"', "utf-8-sig"
    )
    df = files.read_csv(spark, str(path))
    assert (df.rdd.getNumPartitions() > 1) == can_split
    assert_rows(
        df, [("1", "6'9\"", None)] * 2000 + [("2", None, note.replace('""', '"'))]
    )


def test_read_xlsx_aligns_columns_by_header(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook_bytes([["id", "name"], [1, "A"]]))
    (tmp_path / "b.xlsx").write_bytes(workbook_bytes([["note", "id"], ["x", "2.0"]]))
    df = files.read_xlsx(spark, str(tmp_path), "id bigint, name string")
    assert_rows(df, [(1, "A"), (2, None)])


def test_read_xlsx_merges_schemas_without_data_loss(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook_bytes([["id", "full_name"], [1, "A"]]))
    (tmp_path / "b.xlsx").write_bytes(
        workbook_bytes([["PlayerID", "Full Name", "x"], [2, "B", 1]])
    )
    df = files.read_xlsx(spark, str(tmp_path), table="player")
    assert df.columns == ["player_id", "full_name", "x"]
    assert_rows(df, [("1", "A", None), ("2", "B", "1")])


def test_readers_handle_long_headers_and_leading_whitespace(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n" * 70_000 + "n" * 70_000 + ",last\n1,2\n")
    (tmp_path / "a.json").write_text(" " * 70_000 + '[{"last": 2},\n{"last": 3}]')
    assert files.read_csv(spark, str(tmp_path / "a.csv")).columns == [
        "n" * 70_000,
        "last",
    ]
    assert_rows(files.read_csv(spark, str(tmp_path / "a.csv")), [("1", "2")])
    assert_rows(files.read_json(spark, str(tmp_path / "a.json")), [("2",), ("3",)])


def test_json_array_preserves_precision_without_read_amplification(spark, tmp_path):
    def get_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    numbers = [f"{9_007_199_254_740_993 + n}.0" for n in range(2000)]
    path = tmp_path / "a.json"
    path.write_text(
        "[" + ",\n".join(f'{{"id": {n}}}' for n in numbers) + "]", "utf-8-sig"
    )
    bytes_before = get_bytes_read()
    assert [row.id for row in files.read_json(spark, str(path)).collect()] == numbers
    assert get_bytes_read() - bytes_before < 5 * path.stat().st_size


def test_read_json_detects_layout_per_file(spark, tmp_path):
    (tmp_path / "1 [a].json").write_text('[{"id": 1},\n{"id": 2}]')
    (tmp_path / "2.json").write_text('{"id": 3}\n{"id": 4, "x": 5}')
    expected = [("1", None), ("2", None), ("3", None), ("4", "5")]
    assert_rows(files.read_json(spark, str(tmp_path)), expected)


def test_read_xlsx_parses_shared_strings_rich_text_and_dates(spark, tmp_path):
    shared_strings = "<si><t>who</t></si><si><r><t>An</t></r><r><t>a</t></r><rPh><t>hint</t></rPh></si>"
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="0.0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="164"/><xf numFmtId="22"/></cellXfs>'
    )
    sheet = (
        '<row><c t="s"><v>0</v></c></row>'
        '<row><c t="s"><v>1</v></c><c s="1"><v>43831.5</v></c><c s="0"><v>3</v></c></row>'
    )
    (tmp_path / "a.xlsx").write_bytes(workbook_from_xml(sheet, shared_strings, styles))
    df = files.read_xlsx(spark, str(tmp_path / "a.xlsx"))
    assert df.columns == ["who", "unnamed_2", "unnamed_3"]
    assert_rows(df, [("Ana", "2020-01-01 12:00:00", "3")])


def test_csv_export_round_trips_and_overwrites_previous_output(spark, table, tmp_path):
    texts = [
        SPECIAL_CHARS_NAME,
        "a\rb\r\nc",
        "#1",
        "\ufeffx",
        " pad ",
        "",
        "null",
        "a\0b",
        "é" * 30_000,
        None,
    ]
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 5)
    df = table(
        "text string, x double, at timestamp_ntz, day date",
        *[(text, 1 / 3, timestamp, date(1500, 3, 1)) for text in texts],
        (None, float("-inf"), None, None),
        (None, None, None, None),
    )
    for _ in range(2):
        exports.export_csv(df, str(tmp_path), "notes")
    loaded_df = exports.load_final_tables(spark, str(tmp_path))["notes"]
    assert loaded_df.dtypes == df.dtypes
    assert_rows(loaded_df, df, tolerance=0)


def test_csv_export_is_readable_by_standard_csv_parser(table, tmp_path):
    df = table("id int, name string", (1, SPECIAL_CHARS_NAME), (2, None))
    (part_file,) = Path(
        exports.export_csv(df, str(tmp_path), "team", single_part=True)
    ).glob("part*")
    assert part_file.read_bytes().startswith(b"\xef\xbb\xbfid,name\n")
    with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
        assert sorted(csv.reader(csv_file)) == [
            ["1", SPECIAL_CHARS_NAME],
            ["2", ""],
            ["id", "name"],
        ]


def test_infers_schema_for_external_csv_export(spark, tmp_path):
    (tmp_path / "team_final.csv").write_text(
        "team_id,city,year\n1,N/A,1949.0\n", "utf-8-sig"
    )
    team_df = exports.load_final_tables(spark, str(tmp_path))["team"]
    assert team_df.dtypes == [
        ("team_id", "bigint"),
        ("city", "string"),
        ("year", "double"),
    ]


@pytest.mark.parametrize("name", ["", "..", "a/../.."])
def test_write_table_rejects_empty_name_and_path_traversal(table, tmp_path, name):
    with pytest.raises(ValueError, match="not the name"):
        files.write_table(table("id int"), str(tmp_path / "out" / "tables"), name)


def test_missing_or_corrupt_snapshot_reads_as_empty(spark, tmp_path):
    assert snapshots.read_snapshot(spark, str(tmp_path)) == {}
    (tmp_path / snapshots.SNAPSHOT_NAME).write_text("not Parquet")
    assert snapshots.read_snapshot(spark, str(tmp_path)) == {}
    snapshots.save_snapshot(spark, str(tmp_path), {"team": 3})
    assert snapshots.read_snapshot(spark, str(tmp_path)) == {"team": 3}
