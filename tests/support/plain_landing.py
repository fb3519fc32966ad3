"""Reference implementation of the landing jobs that processes one file at a time without Spark."""

import io
import json
import re
import zipfile
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from xml.dom import minidom

import pyarrow.parquet as pq

from hoopstar.functions.names import canonical_name, snake_case
from tests.support.compare import run_sql
from tests.support.datasets import read_table

_CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*+)"|(?!")((?:[^,\r\n]|\r(?!\n))*+))(,|\r?\n|\Z)'
)
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@dataclass
class FileVersion:
    file_id: int
    folder: str
    file_name: str
    modified_at: datetime
    content: bytes | None
    header: list | None = None
    records: list | None = None

    @property
    def table(self) -> str:
        return self.file_name.replace("_raw", "").split(".")[0]

    @property
    def format(self) -> str:
        return self.file_name.split(".")[-1]

    @property
    def columns(self) -> list[str]:
        return [canonical_name(snake_case(name), self.table) for name in self.header]

    @property
    def filled(self) -> list[list]:
        return [
            record
            for record in self.records
            if any(cell is not None for cell in record)
        ]

    @property
    def status(self) -> str:
        if self.records is None:
            return "unsupported" if self.format == "xls" else "unreadable"
        return (
            "loaded" if len(set(self.columns)) == len(self.columns) else "column_clash"
        )


def read_file_versions(data_dir: str) -> list[FileVersion]:
    """Return all raw file versions, oldest first, with their content parsed where possible."""
    versions = [
        FileVersion(**row) for row in read_table(data_dir, "landing_files").to_pylist()
    ]
    raw_versions = [
        v
        for v in versions
        if re.fullmatch(r"[^/]*_raw\.(csv|json|parquet|xlsx?)", v.file_name)
    ]
    for version in raw_versions:
        if version.content and version.format in _READERS:
            try:
                _READERS[version.format](version)
            except (ValueError, AttributeError, zipfile.BadZipFile):
                version.records = None
    return sorted(raw_versions, key=lambda v: (v.modified_at, v.file_id))


def get_modification_times(data_dir: str) -> list[datetime]:
    """Return the modification times of all landing files, including non-raw files."""
    return read_table(data_dir, "landing_files")["modified_at"].to_pylist()


def get_current_files(data_dir: str) -> list[tuple[FileVersion, str]]:
    """Return the latest version and load status of each raw file, excluding deleted files."""
    latest = {(v.folder, v.file_name): v for v in read_file_versions(data_dir)}
    files = [v for v in latest.values() if v.content is not None]
    file_counts = Counter((v.folder, v.table) for v in files)
    return [
        (v, "name_clash" if file_counts[v.folder, v.table] > 1 else v.status)
        for v in files
    ]


def games_in_star(data_dir: str) -> list[tuple]:
    """Return the latest summary of each game with its side count and home and away points."""
    games = {}
    for version in read_file_versions(data_dir):
        if (version.table, version.status) == ("game_summary", "loaded"):
            entries = []
            for record in version.filled:
                get_cell = dict(zip(version.columns, record)).get
                game_id, played_at = whole(get_cell("game_id")), moment(
                    get_cell("game_date_est")
                )
                status = whole(get_cell("game_status_id")), clean(
                    get_cell("game_status_text")
                )
                if played_at and game_id is not None:
                    entries.append((game_id, played_at.date(), *status))
            entries.sort(
                key=lambda entry: [(value is not None, value) for value in entry]
            )
            for game_id, day, *status in entries:
                games[game_id] = (
                    game_id,
                    version.file_id,
                    day,
                    int(f"{day:%Y%m%d}"),
                    *status,
                )
    sides = {game_id: [] for game_id in games}
    for game_id, _, side, _, _, pts, *_ in run_sql(data_dir, "listed_sides")[1]:
        sides.get(game_id, []).append((side, pts))

    def get_max_points(game_id: int, target_side: str) -> float | None:
        return max(
            (p for side, p in sides[game_id] if side == target_side and p is not None),
            default=None,
        )

    return [
        (*games[g], len(sides[g]), get_max_points(g, "HOME"), get_max_points(g, "AWAY"))
        for g in games
    ]


def clean(value: object) -> str | None:
    text = str(value).strip()
    return None if text in ("", "None", "NULL", "nan", "NaN") else text


def whole(value: object) -> int | None:
    number = (
        Fraction(clean(value)) if NUMBER_PATTERN.fullmatch(clean(value) or "") else None
    )
    is_int64 = (
        number is not None and number.denominator == 1 and -(2**63) <= number < 2**63
    )
    return int(number) if is_int64 else None


def moment(value: object) -> datetime | None:
    for date_format in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%m/%d/%Y",
    ):
        try:
            return datetime.strptime(clean(value) or "", date_format)
        except ValueError:
            continue
    return None


def _read_csv(version: FileVersion) -> None:
    text, position, rows, row = version.content.decode("utf-8-sig"), 0, [], []
    while position < len(text) or row:
        field_match = _CSV_FIELD_PATTERN.match(text, position)
        quoted, unquoted, delimiter = field_match.groups()
        row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        position = field_match.end()
        if delimiter != ",":
            rows += [row] if len(row) > 1 or unquoted != "" else []
            version.header, row = rows[0] if rows else None, []
    if len({len(row) for row in rows}) == 1:
        version.records = [[cell or None for cell in row] for row in rows[1:]]


def _read_json(version: FileVersion) -> None:
    text = version.content.decode().strip()
    lines = filter(str.strip, text.split("\n"))
    objects = json.loads(text) if text.startswith("[") else list(map(json.loads, lines))
    version.header = sorted({key for item in objects for key in item.keys()})
    version.records = [[item.get(key) for key in version.header] for item in objects]


def _read_parquet(version: FileVersion) -> None:
    table = pq.read_table(io.BytesIO(version.content))
    version.header = table.column_names
    version.records = [list(row.values()) for row in table.to_pylist()]


def _read_xlsx(version: FileVersion) -> None:
    archive = zipfile.ZipFile(io.BytesIO(version.content))

    def read_elements(part: str, tag: str) -> list:
        content = archive.read("xl/" + part.removeprefix("/xl/"))
        return minidom.parseString(content).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            c.data for elem in node.getElementsByTagName(tag) for c in elem.childNodes
        )

    rel_id = read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    rels = read_elements("_rels/workbook.xml.rels", "Relationship")
    (sheet_path,) = [
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") == rel_id
    ]
    shared_strings = [
        get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]

    def get_cell_value(cell) -> str:
        text = get_text(cell, "v") + get_text(cell, "t")
        return shared_strings[int(text)] if cell.getAttribute("t") == "s" else text

    header, *rows = [
        {
            cell.getAttribute("r")[0]: get_cell_value(cell)
            for cell in row.getElementsByTagName("c")
        }
        for row in read_elements(sheet_path, "row")
    ]
    version.header = list(header.values())
    version.records = [[row.get(letter) for letter in header] for row in rows]


_READERS = {
    "csv": _read_csv,
    "json": _read_json,
    "parquet": _read_parquet,
    "xlsx": _read_xlsx,
}
