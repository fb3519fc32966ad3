"""Raw files for the tests. Their people are invented, and the broken ones are broken on purpose."""

import io
import json
import zipfile
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

PLAYER_HEADER = ["ID", "Full Name", "FirstName", "last_name", "IS_ACTIVE"]


def parquet_bytes(**columns: list) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def table_bytes(table: pa.Table, file_format: str) -> bytes:
    """Serialize a table as ``csv``, ``lines.json``, ``array.json``, ``xlsx`` or ``parquet``."""
    records, buffer = table.to_pylist(), io.BytesIO()
    objects = [
        {key: value for key, value in row.items() if value is not None}
        for row in records
    ]
    match file_format:
        case "lines.json":
            return "\n".join(map(json.dumps, objects)).encode()
        case "array.json":
            return json.dumps(objects, indent=1).encode()
        case "xlsx":
            return workbook_bytes(
                [table.column_names, *(list(row.values()) for row in records)]
            )
    (pyarrow.csv.write_csv if file_format == "csv" else pq.write_table)(table, buffer)
    return buffer.getvalue()


def workbook_bytes(rows: list[list]) -> bytes:
    """Serialize rows as XLSX with inline strings and numeric cells, omitting ``None`` cells."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    letters = [
        first + last for first in ("", *ascii_uppercase) for last in ascii_uppercase
    ]
    xml_rows = [
        "".join(
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(letters, row)
        )
        for row_number, row in enumerate(rows, 1)
    ]
    return workbook_from_xml(
        "".join(f"<row>{cells_xml}</row>" for cells_xml in xml_rows)
    )


def workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", styles_xml: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored as ``sheet2.xml``, after a notes sheet."""
    targets = {
        "notes": ("worksheet", "worksheets/sheet1.xml"),
        "data": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "text": ("sharedStrings", "sharedStrings.xml"),
        "looks": ("styles", "styles.xml"),
    }
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in targets.items()
    )
    sheet_template = (
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Data" sheetId="2" r:id="data"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
        "</sheets></workbook>",
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "worksheets/sheet1.xml": sheet_template.format(
            '<row><c r="A1"><v>1</v></c></row>'
        ),
        "worksheets/sheet2.xml": sheet_template.format(rows_xml),
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles_xml}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def build_edge_case_files() -> list[tuple[str, str, bytes | None]]:
    """Return ``(folder, file_name, content)`` tuples covering edge cases in every file format."""
    header = ",".join(PLAYER_HEADER).encode()
    sheet_rows = [
        [7, None, " Ana ", "", "1.0"],
        ["x"],
        [],
        [None, ""],
        ["0021", 5, None, "B"],
    ]
    workbook = workbook_bytes([PLAYER_HEADER, *sheet_rows])
    player_files = {
        "csv": [
            b"\xef\xbb\xbf"
            + header
            + b'\r\n0021,"Lee, ""Al""","a\r\nb", c\\,1.0\r\n\r\n,,,,\r\n',
            header + b"\nx,,,,\n12.5,NULL, ,\xc3\xa9,1e0",
            header + b"\n" + b"1,A B,A,B,1\n" * 4500,
            header + b"\n1," + b"n" * 200_000 + b",A,B,1\n",
            header + b"\n",
            header + b'\n1,lone\rreturn,"in\rquotes",B,1\r\n',
            header + b'\n1,"never closed,A,B,1\n',
            header + b"\n1,A,B,1\n",
            header + b"\n1,\xff,A,B,1\n",
            b"id,Person ID,,FG3M,Win %\n1,2,3,4,5\n",
            b"id,name\n1,A\n",
            b"\n\n",
            b"",
            None,
        ],
        "json": [
            b' \n[{"id": 1, "full_name": "A\\n\\u00e9"},\n {"is_active": 1, "extra": [1]}, {}]',
            b'{"id": 1, "last_name": "x\xe2\x80\xa8y"}\r\n\r\n{"id": 2, "first_name": ""}\n',
            b'{"id": "3", "is_active": true, "full_name": 5}\n{"id": 4.0}\n{"id": 1e30}\n{"ID": 9}',
            b'{"id": 99999999999999999999}\n{"id": null}',
            b'{"id": 1}\n{"id": 2',
            b'{"id": 1} trailing',
            b'[{"id": 1}, 2]',
            b"[]",
        ],
        "parquet": [
            parquet_bytes(
                last_name=[" NULL ", None, None], extra=[1, 2, None], id=[5, None, None]
            ),
            parquet_bytes(id=[1])[:-3],
        ],
        "xlsx": [workbook, workbook[:-30], workbook_bytes([PLAYER_HEADER])],
        "xls": [b"\xd0\xcf\x11\xe0"],
    }
    summary_files = {
        "csv": b"Season, GameID ,Game Date Est\n2018.0,0021,11/04/2018\n ,x,TBD\n",
        "json": b'[{"game_id": 21, "season": 2018, "game_date_est": "2018-11-04", "gamecode": 7}]',
        "parquet": parquet_bytes(
            game_id=[21.0, float("nan")], game_status_text=[" Final\t", None]
        ),
        "xlsx": workbook_bytes([["GAMEID", "season"], [21, "2018"]]),
    }
    return [
        *[
            (f" odd {ext} {index} ", f"player_raw.{ext}", content)
            for ext, contents in player_files.items()
            for index, content in enumerate(contents)
        ],
        *[
            (f"NULL/{ext}", f"game_summary_raw.{ext}", data)
            for ext, data in summary_files.items()
        ],
        *[("NULL", "game_summary_raw.csv", summary_files["csv"])] * 2,
        *[
            ("clash", f"game_summary_raw.{ext}", data)
            for ext, data in summary_files.items()
        ],
        ("names", "_raw.csv", b"id\n1\n"),
        (
            "names",
            "team_player_raw_raw.csv",
            b"Id,\xc3\x91and\xc3\xba 2B,a.b`c\n1,2,3\n",
        ),
        ("names", "sub/team_raw.csv", b"id\n1\n"),
        ("names", "team_raw.csv\n", b"id\n1\n"),
    ]
