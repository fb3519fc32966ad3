import itertools
import re
import sys
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct

from hoopstar.functions import dates, names, numbers, scores, text
from hoopstar.operators.frames import create_literal_df


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_func, values, data_type="string"):
        df = create_literal_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(column_func(col("value"))).collect()]

    return apply_to_values


@pytest.fixture
def check(evaluate):
    def assert_cases(column_func, cases: dict, data_type="string"):
        assert dict(zip(cases, evaluate(column_func, cases, data_type))) == cases

    return assert_cases


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == whitespace - separators


def test_clean_text(check):
    unchanged_cases = {
        word: word for word in ("none", "null", "N/A", "a  b", "~", "é", "\u200bx")
    }
    null_cases = dict.fromkeys(
        ["", " ", "None", " NULL\t", "nan", "NaN", text.WHITE_SPACE, None]
    )
    check(
        text.clean_text,
        {f"{s}a{s}": "a" for s in text.WHITE_SPACE} | unchanged_cases | null_cases,
    )


def test_clean_text_with_custom_null_tokens(check):
    check(lambda c: text.clean_text(c, ["N/A"]), {"N/A": None, "None": "None"})


def test_replace_separator(check):
    check(text.replace_separator, {"6-10": "6,10", "--": ",,", None: None})


def test_numeric_coercion_matches_exact_arithmetic(evaluate):
    components = [
        ["", "+", "-", " "],
        [
            "",
            "0",
            "0021",
            "120",
            "9007199254740993",
            "9223372036854775807",
            "9223372036854775808",
        ],
        ["", ".", ".0", ".5", ".50", "." + "0" * 40 + "1", ",5"],
        ["", "e0", "E+1", "e-1", "e2", "e41", "e400", "e-400", "e", "d", "\n"],
    ]
    values = ["".join(parts) for parts in itertools.product(*components)]
    values += [
        "Infinity",
        "NaN",
        "0x10",
        "0x1p3",
        "0X1P3",
        "\x011",
        "1_0",
        "\u0661\u0662",
        "1 2",
    ]

    def parse_fraction(value: str) -> Fraction | None:
        is_number = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(), re.ASCII
        )
        return Fraction(value) if is_number else None

    def to_bigint(x: Fraction | None) -> int | None:
        return (
            int(x)
            if x is not None and x.denominator == 1 and -(2**63) <= x < 2**63
            else None
        )

    def to_double(x: Fraction | None) -> float | None:
        return float(x) if x is not None and abs(x) < sys.float_info.max else None

    assert evaluate(numbers.coerce_integer, values) == [
        to_bigint(parse_fraction(v)) for v in values
    ]
    assert evaluate(numbers.coerce_numeric, values) == [
        to_double(parse_fraction(v)) for v in values
    ]


def test_coerce_integer_handles_extreme_exponents_without_hanging(check):
    cases = {
        "1e999999999": None,
        "1e-999999999": None,
        "0e99999999999": 0,
        "1e99999999999": None,
    }
    check(numbers.coerce_integer, cases)


def test_truncate_to_integer(check):
    cases = {1.9: 1, -1.9: -1, 2.0**63: None, -(2.0**63): -(2**63), float("inf"): None}
    check(numbers.truncate_to_integer, cases, "double")


def test_rescale_outliers_divides_once(check):
    cases = {500.0: 500.0, 501.0: 50.1, 9000.0: 900.0, None: None}
    check(lambda c: numbers.rescale_outliers(c, 500, 10), cases, "double")


def test_parse_coded_int(check):
    cases = {"R": 7, " R ": 7, "3.0": 3, "3.5": 0, "x": 0, None: 0}
    check(lambda c: numbers.parse_coded_int(c, {"R": 7}), cases)


def test_height_parsing(check):
    check(
        numbers.extract_number,
        {"6,10": 6.0, "6-10": 6.0, "2.03 m": 2.03, "6.": 6.0, "x": None},
    )
    inches = {
        "6-10": 82,
        "6,1": 73,
        "7-00": 84,
        "6-12": None,
        "6-": None,
        "16-1": None,
        "6": None,
    }
    check(numbers.height_in_inches, inches)


def test_parse_timestamp(check):
    date_cases = dict.fromkeys(
        ["2018-11-04", "\xa02018-11-04\n", "11/04/2018"], datetime(2018, 11, 4)
    )
    dst_gap_cases = dict.fromkeys(
        ["2018-11-04 00:30:00", "2018-11-04T00:30:00"], datetime(2018, 11, 4, 0, 30)
    )
    invalid_values = [
        "TBD",
        "2019-02-30",
        "02/30/2019",
        "2019",
        "2019-1-5",
        "0000-01-01",
        "1/5/2019",
        None,
    ]
    invalid_values += [
        "2019-01-05 24:00:00",
        "2019-01-05 10:00",
        "2019-01-05T10:00:00Z",
    ]
    check(
        dates.parse_timestamp,
        date_cases | dst_gap_cases | dict.fromkeys(invalid_values),
    )


def test_parse_timestamp_with_custom_formats(check):
    cases = {"04.11.2018 09:05": datetime(2018, 11, 4, 9, 5), "04x11x2018 09:05": None}
    check(lambda c: dates.parse_timestamp(c, ["dd.MM.yyyy HH:mm"]), cases)
    with pytest.raises(ValueError, match="needs yyyy"):
        dates.parse_timestamp(col("value"), ["MM/yy"])


def test_calendar_attributes(check):
    def build_attributes(date_col):
        return struct(dates.date_key(date_col), *dates.date_parts(date_col).values())

    expected = (20240107, 2024, 1, 7, "January", 1, 1, "Sunday")
    check(build_attributes, {date(2024, 1, 7): expected}, "date")


def test_snake_case_matches_in_python_and_spark(check):
    cases = {
        "TeamID": "team_id",
        "TEAMID": "teamid",
        "FG3M": "fg3_m",
        "Año Base": "año_base",
        "Win %": "win",
        "__Game..Id__": "game_id",
        "%": "",
    }
    assert {name: names.snake_case(name) for name in cases} == cases
    check(names.snake_case_of, cases)


@pytest.mark.parametrize(
    ("table", "key"),
    [
        ("team", "team_id"),
        ("player", "player_id"),
        ("team_player", "team_id"),
        ("game", "id"),
    ],
)
def test_canonical_name_matches_in_python_and_spark(check, table, key):
    cases = {
        "id": key,
        "person_id": "player_id",
        "gameid": "game_id",
        "season_id": "season_id",
    }
    assert {name: names.canonical_name(name, table) for name in cases} == cases
    check(lambda c: names.canonical_name_expr(c, lit(table)), cases)


def test_table_name_matches_in_python_and_spark(check):
    cases = {"team_raw_raw.csv": "team", "game_summary.v2_raw.json": "game_summary"}
    assert {name: names.table_name(name) for name in cases} == cases
    check(names.table_name_of, cases)


def test_win_flag_uses_result_code_and_outcome_uses_scores(check):
    check(scores.win_flag, {"W": True, "L": False, "w": False, None: False})
    check(lambda c: scores.outcome(c, lit(2)), {3: 1, 1: 0, 2: None, None: None}, "int")


def test_weighted_score_propagates_nulls(check):
    cases = {4.0: 3.0, None: None}
    check(lambda c: scores.weighted_score([(0.5, c), (0.25, lit(4))]), cases, "double")


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(0, 99, numPartitions=7).withColumns(
        {"flat": lit(0.1), "down": -col("id")}
    )
    x = col("id")
    constant_corr, negative_corr = df.agg(
        scores.correlation(x, df.flat), scores.correlation(x, df.down)
    ).first()
    assert constant_corr is None
    assert negative_corr == pytest.approx(-1)
