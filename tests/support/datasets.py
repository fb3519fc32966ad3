"""Empty and edge-case variants of the test tables. All data corruption here is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hoopstar.operators.joins import MIN_HOT_KEY_ROWS
from tests.support.landed_files import build_edge_case_files

SCALABLE_TABLES = (
    "player_raw",
    "common_player_info_raw",
    "game_raw",
    "game_summary_raw",
    "other_stats_raw",
    "score_sheet_raw",
)
TABLES = (
    *SCALABLE_TABLES,
    "team_raw",
    "summary_updates",
    "team_xref",
    "data_status",
    "landing_files",
)

EDGE_CASE_STRINGS = [
    *["", " ", "\u2003\x85", "NULL", " None\t", "nan", "NaN", "none", "null", "N/A"],
    *["W", " W\n", "w", "#1", "\ufeffmark", "'q'"],
    *[
        "2019-02-30",
        "2018-11-04",
        "2018-11-04T00:30:00",
        "11/04/2018",
        "2019",
        "2019-1-5",
    ],
    *[
        "2020-01-01 24:00:00",
        "0000-01-01",
        "1500-03-01",
        "\u30002031-12-31 23:59:59\xa0",
    ],
    *[
        "0",
        "00",
        "-0.0",
        "0021",
        "12.0",
        "12.5",
        ".5",
        "101.",
        "1.02e2",
        "1e999",
        "1d",
        "Infinity",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "\u0661\u0662",
        "500",
        "501",
        "9000",
        "R",
    ],
    *[
        "6-10",
        "6,11",
        "6-12",
        "7-00",
        "2.03 m",
        "all",
        "\U0001f3c0",
        "\uffee",
        "e\u0301",
        "\xe9",
    ],
    *['say "hi", then', "back\\slash\\", "two\nlines", "cr\rlf\r\nend"],
    "long " * 5000,
]
EDGE_CASE_DOUBLES = [float("nan"), 0.0, -1.0, 100.0, 1990.75, 12345.5]
EDGE_CASE_INTEGERS = [
    0,
    1,
    -5,
    1610612736,
    1610612737,
    1610612760,
    1610612766,
    1610612767,
    2**31,
    2**40,
]


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def write_empty_dataset(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of every table, preserving its schema."""
    for name in TABLES:
        pq.write_table(
            read_table(source_dir, name).slice(0, 0), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> str:
    """Inject edge-case values and hot keys, then write each table as a directory of part files."""
    rng = random.Random(7)
    tables = {name: read_table(source_dir, name) for name in TABLES}
    records = {name: table.to_pylist() for name, table in tables.items()}
    hot_game_id = next(r["game_id"] for r in records["summary_updates"] if r["game_id"])

    for name in SCALABLE_TABLES:
        schema, source_rows = tables[name].schema, records[name]
        key_column = schema.names[0]
        hot_key = hot_game_id if key_column == "game_id" else source_rows[0][key_column]
        hot_key_rows = [
            {**_corrupt_row(rng.choice(source_rows), schema, rng), key_column: value}
            for value in (hot_key, None)
            for _ in range(MIN_HOT_KEY_ROWS + 1)
        ]
        corrupted_rows = [_corrupt_row(row, schema, rng) for row in source_rows]
        records[name] = [
            *corrupted_rows,
            *rng.sample(source_rows, 30),
            *hot_key_rows,
            {},
            {},
        ]

    for index, update in enumerate(records["summary_updates"][:40]):
        records["summary_updates"].append(
            update
            | {
                "update_id": -index - 1,
                "delivery_no": rng.choice([-1, 0, 5, 40]),
                "game_id": rng.choice([hot_game_id, update["game_id"], None]),
                "game_date_est": rng.choice(["2018-11-04", "03/01/1999", "TBD", None]),
                "game_status_text": rng.choice(EDGE_CASE_STRINGS),
            }
        )
    records["team_raw"].append(
        {"id": 0, "full_name": " Free agents ", "abbreviation": "FA"}
    )
    records["team_xref"] += [
        {"old_team_id": 9000 + i, "new_team_id": 9001 + i} for i in range(20)
    ]
    records["landing_files"] += [
        {
            "file_id": -file_number,
            "folder": folder,
            "file_name": file_name,
            "modified_at": datetime(2025, 8, 1)
            + timedelta(hours=file_number // 2 * 20),
            "content": content,
        }
        for file_number, (folder, file_name, content) in enumerate(
            build_edge_case_files(), 1
        )
    ]

    for name, rows in records.items():
        rng.shuffle(rows)
        folder = target_dir / f"{name}.parquet"
        folder.mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], tables[name].schema)
            pq.write_table(table, folder / f"part-{part}.parquet")
    return str(target_dir)


def _corrupt_row(row: dict, schema: pa.Schema, rng: random.Random) -> dict:
    values_by_type = {
        pa.string(): EDGE_CASE_STRINGS,
        pa.float64(): EDGE_CASE_DOUBLES,
        pa.int64(): EDGE_CASE_INTEGERS,
    }
    return row | {
        field.name: (
            None if rng.random() < 0.2 else rng.choice(values_by_type[field.type])
        )
        for field in schema
        if rng.random() < 0.15
    }
