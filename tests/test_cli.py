from datetime import datetime

import pytest

from hoopstar.cli import main
from hoopstar.sources.exports import load_final_tables
from tests.support.compare import assert_rows


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert "best_teams: The ten best franchises" in capsys.readouterr().out


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "."])
    assert "there is no query nonsense" in capsys.readouterr().err


def test_query_prints_result(spark, small_dir, capsys):
    main(["query", "dim_team", small_dir])
    assert "Unknown Team" in capsys.readouterr().out


def test_streaming_output_can_be_queried(spark, small_dir, tmp_path, capsys):
    main(["stream-audit", small_dir, str(tmp_path)])
    main(["sql", str(tmp_path), "SELECT count(*) AS deliveries FROM delivery_counts"])
    assert " 12|" in capsys.readouterr().out


def test_etl_accepts_custom_null_values_and_date_formats(spark, tmp_path):
    (tmp_path / "arena_raw.csv").write_text(
        "Opening Date,Seats\n04.11.2018,N/A\n,1200\n"
    )
    main(
        [
            "etl",
            str(tmp_path),
            str(tmp_path),
            "--null",
            "N/A",
            "--date-format",
            "dd.MM.yyyy",
        ]
    )
    arenas = load_final_tables(spark, str(tmp_path))["arena"]
    assert_rows(arenas, [(datetime(2018, 11, 4), None), (None, 1200)])


def test_etl_handles_empty_input_directory(spark, tmp_path, capsys):
    main(["etl", str(tmp_path), str(tmp_path / "out")])
    assert "row_change" in capsys.readouterr().out
