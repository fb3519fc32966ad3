"""Test that streaming matches batch results regardless of arrival order, batch size, restarts and replays."""

import math
import os
import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hoopstar.sources import arrivals
from hoopstar.sources.database import embedded_database
from hoopstar.sources.store import MAX_CHANGES, TableStore
from hoopstar.streaming import games, mirror, revisions, star, watcher
from hoopstar.streaming.runner import TriggerConfig
from tests.support import plain_landing as plain
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.datasets import read_table
from tests.support.landed_files import parquet_bytes, table_bytes
from tests.support.plans import before_every_write, get_physical_plan

SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Stream a table to a job as three files of shuffled rows, restarting before the last file.

    Each file's modification time is a year before the previous one's. The latest checkpoint commit
    is deleted before the restart, so Spark replays that micro-batch. A deliberately truncated file
    arrives with the last file.
    """

    def run(start_stream, stem: str, suffix: str, static_tables=()) -> TableStore:
        in_dir = tmp_path / "in"
        out_dir = tmp_path / "out"
        (in_dir / "old").mkdir(parents=True)
        for name in static_tables:
            (in_dir / f"{name}.parquet").symlink_to(
                Path(awkward_dir) / f"{name}.parquet"
            )
        rows = read_table(awkward_dir, stem + suffix)
        file_name = f"{stem}{suffix}.parquet"
        for ignored_file in (
            f"old/{file_name}",
            f"{file_name}.tmp",
            f"other_{file_name}",
        ):
            pq.write_table(rows, in_dir / ignored_file)

        shuffled_indices = random.Random(11).sample(range(len(rows)), len(rows))
        for parts in ((0, 1), (2,)):
            for part in parts:
                path = in_dir / f"{stem}.{part}{suffix}.parquet"
                pq.write_table(rows.take(shuffled_indices[part::3]), path)
                os.utime(path, (time.time() - part * SECONDS_PER_YEAR,) * 2)
            start_stream(
                spark, str(in_dir), str(out_dir), TriggerConfig(max_files=1)
            ).awaitTermination()
            if 2 not in parts:
                (in_dir / f"{stem}.cut{suffix}.parquet").write_bytes(
                    path.read_bytes()[:-9]
                )
                for name in ("1", ".1.crc"):
                    (out_dir / "_checkpoint" / "commits" / name).unlink(missing_ok=True)
        store = TableStore(spark, str(out_dir))
        assert [".cut" in row.file for row in store.read("bad_files").collect()] == [
            True
        ]
        return store

    return run


def test_games_are_cleaned_exactly_once(deliver, awkward_dir):
    store = deliver(games.start_cleaning, "game", "_raw")
    assert_matches_sql(store.read("game").drop("format"), awkward_dir, "clean_games")


def test_columns_are_matched_by_name_and_bad_files_add_no_rows(spark, tmp_path):
    valid_files = {
        "1_raw.csv": b'id,full_name\n0021," Ana\nLee "\n',
        "2_raw.csv": b"is_active,last_name,Person ID\n1,Ito,77\n",
        "3_raw.json": b'{"id": 3, "is_active": 1.0}',
        "4_raw.json": b'[{"ID": 4},\n{"ID": 5}]',
        "5_raw.parquet": parquet_bytes(IsActive=[0.0], id=["6"]),
        "6_raw.parquet": parquet_bytes(id=[7]),
    }
    # The files in bad_files are deliberately malformed.
    valid_parquet = parquet_bytes(id=list(range(1000)))
    bad_files = {
        "a_raw.csv": b"id,full_name\n8,Bo\n9,too,many\n",
        "b_raw.csv": b"id,PlayerID\n8,9\n",
        "c_raw.csv": b"\n",
        "d_raw.json": b'{"id": 8}\n{"id": ',
        "e_raw.json": b'[{"id": 8},\n{"id"',
        "f_raw.parquet": valid_parquet[:-9],
        "g_raw.parquet": valid_parquet[:4] + bytes(200) + valid_parquet[204:],
        "h_raw.csv": b"8,Bo\n9,header missing\n",
    }
    for name, content in (valid_files | bad_files).items():
        (tmp_path / f"player.{name}").write_bytes(content)
    games.start_cleaning(
        spark, str(tmp_path), f"{tmp_path}/out", table="player"
    ).awaitTermination()
    store = TableStore(spark, f"{tmp_path}/out")
    assert_rows(
        store.read("player").select("player_id", "full_name", "is_active", "format"),
        [
            (21, "Ana\nLee", None, "csv"),
            (77, None, 1, "csv"),
            (3, None, 1, "json_lines"),
            (4, None, None, "json_array"),
            (5, None, None, "json_array"),
            (6, None, 0, "parquet"),
            (7, None, None, "parquet"),
        ],
    )
    reported = store.read("bad_files").filter("reason > ''").collect()
    assert sorted(row.file.rpartition("player.")[2] for row in reported) == list(
        bad_files
    )


@pytest.mark.parametrize(
    ("ending", "good", "bad"),
    [
        ("csv", "id,name\n1,a\n", "id,name\n2,b\n3,too,many\n"),
        ("csv", 'id,name\n1,"a\nb"\n', "id,name\n2,b\n3\n"),
        ("json", '{"id": 1}\n\n', '{"id": 2}\n{"id": '),
        ("json", '[{"id": 1}\n]', '[{"id": 2},\n{"id"'),
    ],
)
def test_malformed_files_do_not_trigger_reprocessing_of_valid_files(
    spark, tmp_path, ending, good, bad
):
    folder = tmp_path / "drop [1] 5%"
    transform_calls = []
    folder.mkdir()
    paths = [f"{folder}/player.{n}_raw.{ending}" for n in range(6)]
    for n, path in enumerate(paths):
        # Every third test file is deliberately malformed.
        Path(path).write_text(good if n % 3 else bad)

    def transform(df, _):
        transform_calls.append(df)
        return df

    with arrivals.read_arrivals(spark, paths, transform) as result:
        assert_rows(result.rows.select("id"), [("1",)] * 4)
        assert_rows(
            result.bad_files.filter("reason > ''").select("file"),
            [(paths[0],), (paths[3],)],
        )
    assert len(transform_calls) == 1


def test_storage_error_propagates_instead_of_rejecting_valid_file(
    spark, tmp_path, monkeypatch
):
    def raise_storage_error(df):
        raise OSError("made-up outage")

    (tmp_path / "player_raw.csv").write_text("id\n1\n")
    monkeypatch.setattr(arrivals, "staged", raise_storage_error)
    read_context = arrivals.read_arrivals(
        spark, [f"{tmp_path}/player_raw.csv"], lambda df, _: df
    )
    with pytest.raises(OSError, match="outage"), read_context:
        pass


def test_mixed_format_stream_loads_game_fact_and_season_tables(
    spark, small_dir, tmp_path
):
    rows = read_table(small_dir, "game_raw")
    for n, file_format in enumerate(["csv", "lines.json", "array.json", "parquet"]):
        content = table_bytes(rows.take(list(range(n, len(rows), 4))), file_format)
        (tmp_path / f"game.{n}_raw.{file_format.rpartition('.')[2]}").write_bytes(
            content
        )
    out_dir = f"{tmp_path}/out"
    games.start_game_files(
        spark, str(tmp_path), out_dir, TriggerConfig(), small_dir
    ).awaitTermination()
    store = TableStore(spark, out_dir)
    assert_matches_sql(store.read("game").drop("format"), small_dir, "clean_games")
    assert_matches_sql(
        store.read("fact_game_team").drop("format"), small_dir, "fact_game_team"
    )
    assert_matches_sql(store.read("season_records"), small_dir, "stream_team_metrics")


def test_late_game_updates_totals_without_shuffling_season(
    spark, tmp_path, as_on_a_cluster
):
    out_dir, plans = f"{tmp_path}/out", []
    for n, (ids, pts, wl) in enumerate(
        [([1, 2], [-math.inf, 90.0], "L"), ([1], [100.0], "W")]
    ):
        common_fields = {"season_id": 1, "team_id_home": 7, "wl_home": wl}
        columns = {name: [value] * len(ids) for name, value in common_fields.items()}
        content = parquet_bytes(game_id=ids, pts_home=pts, **columns)
        (tmp_path / f"game.{n}_raw.parquet").write_bytes(content)
        with before_every_write(plans.append):
            games.start_season_figures(spark, str(tmp_path), out_dir).awaitTermination()
    assert_rows(
        TableStore(spark, out_dir).read("season_records"), [(1, 7, 2, 1, 0.5, 95.0)]
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(plans[-1])


def test_folder_count_stays_bounded_across_many_batches(spark, table, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = table("batch int, n int", *[(n, n) for n in range(50)])
    for partition in store.write_ahead("log", df, "batch", range(50)).values():
        with store.transaction() as tx:
            tx.append("log", partition)
    log_df = TableStore(spark, str(tmp_path)).read("log")
    assert_rows(log_df, df.select("n"))
    assert len({os.path.dirname(file) for file in log_df.inputFiles()}) <= MAX_CHANGES


def test_every_game_side_is_loaded_or_quarantined(deliver, awkward_dir):
    store = deliver(
        games.start_fact_load, "game", "_raw", ["game_summary_raw", "team_raw"]
    )
    assert_matches_sql(
        store.read("fact_game_team").drop("format"), awkward_dir, "fact_game_team"
    )
    sides = games.get_side_load_statuses(store)[
        "game_id", "side", "team_id", "date_key", "pts", "outcome"
    ]
    assert_matches_sql(sides, awkward_dir, "stream_fact_load")


def test_redelivered_games_are_deduplicated(deliver, awkward_dir):
    store = deliver(games.start_season_figures, "game", "_raw")
    assert_matches_sql(store.read("season_records"), awkward_dir, "stream_team_metrics")


def test_late_revisions_do_not_overwrite_newer_ones(deliver, awkward_dir):
    store = deliver(
        revisions.start_game_upserts, "summary_updates", "", ["game_summary_raw"]
    )
    dim_game = store.read("dim_game").drop("revised_at")
    assert_matches_sql(dim_game, awkward_dir, "stream_dim_game_upsert")
    reasons = store.read("rejected_updates").select("reason").distinct()
    assert_rows(reasons, [("no_game_id",), ("no_date",)])


def test_late_rows_are_attributed_to_original_delivery(deliver, awkward_dir):
    store = deliver(revisions.start_delivery_audit, "summary_updates", "")
    assert_matches_sql(
        revisions.get_delivery_audit(store), awkward_dir, "stream_delivery_audit"
    )


def test_only_latest_valid_file_version_is_published(deliver, awkward_dir):
    store = deliver(watcher.start_watcher, "landing_files", "")
    valid = [
        version
        for version in plain.read_file_versions(awkward_dir)
        if version.status == "loaded"
    ]
    latest = {(v.folder, v.table): v for v in valid}.values()
    published = store.read("published")
    assert_rows(
        published["file_id", "row_count"], [(v.file_id, len(v.filled)) for v in latest]
    )
    assert_rows(published.groupBy().sum("good_versions"), [(len(valid),)])
    rows_per_file = store.read("rows").groupBy("file_id").count()
    assert_rows(rows_per_file, [(v.file_id, len(v.filled)) for v in latest if v.filled])
    assert_rows(
        store.read("row_counts"), published.groupBy("table_name").sum("row_count")
    )


def test_star_schema_reflects_latest_version_of_each_game(deliver, awkward_dir):
    store = deliver(
        star.start_warehouse_feed, "landing_files", "", ["game_raw", "team_raw"]
    )
    assert_rows(star.summarize_star_games(store), plain.games_in_star(awkward_dir))
    fact = store.read("fact_game_team")
    dim_game = store.read("dim_game")
    assert fact.join(dim_game, ["game_id", "date_key"], "anti").isEmpty()
    assert dim_game.join(store.read("dim_date"), "date_key", "anti").isEmpty()
    assert not store.read("rejected_summaries").isEmpty()


def test_only_changed_folders_reload_and_wide_file_does_not_block_others(
    spark, tmp_path, monkeypatch
):
    wide_row = ",".join(f"c{n}" for n in range(1_200))
    changes = [
        {
            "a": "id\n1\n",
            "b": "id\n2\n",
            "header only": wide_row,
            "too wide": f"{wide_row}\n{wide_row}",
        },
        {"b": "id\n3\n4\n"},
    ]
    in_dir, out_dir = str(tmp_path), f"{tmp_path}/out"
    with embedded_database(spark) as database:
        for n, files in enumerate(changes, 1):
            common_fields = {
                "file_name": "team_raw.csv",
                "modified_at": datetime(2020, 1, n),
            }
            versions = [
                {
                    "file_id": 10 * n + i,
                    "folder": folder,
                    "content": text.encode(),
                    **common_fields,
                }
                for i, (folder, text) in enumerate(files.items())
            ]
            pq.write_table(
                pa.Table.from_pylist(versions), tmp_path / f"landing_files.{n}.parquet"
            )
            watcher.start_watcher(
                spark, in_dir, out_dir, TriggerConfig(), database
            ).awaitTermination()
            monkeypatch.setattr(mirror, "jdbc_replace", None)
        loaded_df = spark.read.jdbc(database.url, "team_final").drop("source_key")
        assert_rows(loaded_df, [(1, "a"), (3, "b"), (4, "b")])
    store = TableStore(spark, out_dir)
    assert_rows(store.read("database_report"), [("team", 1, None)])
    assert_rows(store.read(mirror.STALE), [("too wide", "team")])


def test_overwritten_file_is_synced_to_database(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    out_dir = str(tmp_path / "out")
    stop_event = threading.Event()
    raw_dir.mkdir()

    with embedded_database(spark) as database, ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            watcher.watch_folder, spark, str(raw_dir), out_dir, stop_event, database
        )

        def overwrite_and_fetch(text: str) -> list:
            version = TableStore(spark, out_dir).version
            deadline = time.monotonic() + 180
            (raw_dir / "draft").write_text(text)
            os.replace(raw_dir / "draft", raw_dir / "team_raw.csv")
            while TableStore(spark, out_dir).version < version + 2:
                assert not future.done(), future.exception()
                assert time.monotonic() < deadline
                time.sleep(0.2)
            return spark.read.jdbc(database.url, "team_final")[
                "team_id", "city"
            ].collect()

        try:
            assert_rows(
                overwrite_and_fetch("ID,City\n1, Avon \n2,Bree\n"),
                [(1, "Avon"), (2, "Bree")],
            )
            assert_rows(
                overwrite_and_fetch("ID,City\nmade,broken,here\n"),
                [(1, "Avon"), (2, "Bree")],
            )
            assert_rows(
                overwrite_and_fetch("City,TeamID,Seats\nCair,3.0,900\n"), [(3, "Cair")]
            )
        finally:
            stop_event.set()
        future.result()
