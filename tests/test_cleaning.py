from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, when

from hoopstar.operators import cleaning
from hoopstar.plans.curation import (
    curate,
    infer_undeclared_types,
    normalize_player_info,
)
from tests.support.compare import assert_rows


def test_drops_all_null_rows_but_keeps_rows_of_null_placeholders(table):
    raw = table(
        "GameID string, Fecha string, Pts double",
        (None,) * 3,
        (" ", "NULL", float("nan")),
    )
    cleaned = cleaning.clean_table(raw)
    assert cleaned.dtypes == [
        ("game_id", "bigint"),
        ("fecha", "timestamp_ntz"),
        ("pts", "double"),
    ]
    assert_rows(cleaned, [(None, None, None)])


def test_casts_ids_and_dates_from_any_source_type(table):
    raw = table(
        "a_id double, b_id int, c_date date",
        (12.0, 3, date(2020, 1, 2)),
        (12.5, 4, None),
    )
    assert_rows(
        cleaning.clean_table(raw), [(12, 3, datetime(2020, 1, 2)), (None, 4, None)]
    )


def test_name_based_id_inference_can_be_overridden(table):
    raw = table("middle_name string", (" Lee ",))
    assert_rows(cleaning.clean_table(raw), [(None,)])
    assert_rows(cleaning.clean_table(raw, types={"middle_name": "string"}), [("Lee",)])
    assert cleaning.infer_types_from_names(["middle_name", "id"], ["middle_name"]) == {
        "id": "bigint"
    }


def test_supports_numeric_and_date_null_placeholders(table):
    raw = table(
        "game_id string, fecha string", (" -999", "1900-01-01"), ("7", "1990-01-01")
    )
    cleaned = cleaning.clean_table(
        raw, spelling=cleaning.ParseOptions(("-999", "1900-01-01"))
    )
    assert_rows(cleaned, [(None, None), (7, datetime(1990, 1, 1))])


def test_rejects_column_name_collisions(table):
    with pytest.raises(cleaning.ColumnNameCollisionError, match="player_id"):
        cleaning.clean_table(table("`Person ID` int, player_id int"))


def test_handles_special_characters_in_column_names(table):
    raw = table("`a.b` string, `c``d` string", (" x ", "NaN"))
    assert_rows(cleaning.clean_values(cleaning.drop_empty_rows(raw)), [("x", None)])


def test_query_planning_handles_wide_table_with_renamed_columns(spark):
    columns = [
        when(col("id") > 0, col("id") + n).alias(f"Count{n}X") for n in range(40)
    ]
    cleaned = cleaning.clean_table(spark.range(3).select(*columns).repartition(2))
    assert (
        cleaned.distinct().join(cleaned.select("count0_x"), "count0_x", "left").count()
        == 2
    )


def test_skips_cast_for_columns_with_invalid_values(table):
    df = table(
        "good string, junk string, large bigint", ("1", "1", 2**31), (None, "x", 1)
    )
    result, invalid_counts = cleaning.cast_if_safe(df, dict.fromkeys(df.columns, "int"))
    assert invalid_counts == {"good": 0, "junk": 1, "large": 1}
    assert_rows(result, [(1, "1", 2**31), (None, "x", 1)])


def test_infers_undeclared_column_types_from_all_values(table):
    raw = table(
        "id string, Seats string, Share string, Code string, Blank string",
        ("1", " 12 ", "1", "7", None),
        ("2", "NULL", "1e-1", "7b", ""),
    )
    assert infer_undeclared_types(raw, "team") == {"seats": "bigint", "share": "double"}


def test_normalizes_player_info_columns_when_present(table):
    schema = "person_id int, height string, weight int, season_exp string"
    raw = table(schema, (1, "6-9", 2150, "R"))
    assert_rows(curate(raw, "common_player_info"), [(1, "6,9", 215.0, 0)])
    assert_rows(normalize_player_info(raw.select("person_id")), [(1,)])
