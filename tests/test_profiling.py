import json
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from hoopstar import league
from hoopstar.functions.text import NULL_TOKENS, WHITE_SPACE
from hoopstar.operators import profiling
from hoopstar.queries import profiles
from tests.support.compare import assert_rows
from tests.support.datasets import read_table


def test_quartiles_are_interpolated(table):
    sparse_rows = [(x, None, None) for x in (2, 3, 4)]
    df = table("x int, one double, none double", (1, 5.0, None), *sparse_rows)
    expected = [
        ("t", "x", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0, 0.0),
        ("t", "one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0, 75.0),
        ("t", "none", 0, *[None] * 7, 100.0),
    ]
    assert_rows(profiling.numeric_summary({"t": df}), expected)


def test_null_percentages_round_half_to_even(table):
    df = table("a int, b int", (None, None), (1, None), (1, None), *[(1, 1)] * 13)
    assert_rows(
        profiling.null_profile({"t": df}),
        [("t", 1, "b", 3, 18.8), ("t", 2, "a", 1, 6.2)],
    )


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("bigint", [-(2**63), -1, 0, 2**63 - 1]),
        ("bigint", [2**60 + step for step in range(41)]),
        ("double", [step / 10 for step in range(21)]),
        ("int", [7, 7]),
    ],
)
def test_boundary_values_fall_in_the_correct_bin(table, data_type, values):
    padding = Fraction(1, 2) if len(set(values)) == 1 else 0
    low = Fraction(min(values)) - padding
    high = Fraction(max(values)) + padding
    bins = Counter(
        min(20, 1 + 20 * (Fraction(x) - low) // (high - low)) for x in values
    )
    df = table(f"x {data_type}, none int", (None, None), *[(x, None) for x in values])
    actual = profiling.histogram({"t": df}).select("bin", "n")
    assert_rows(actual, [(bin_id, bins[bin_id]) for bin_id in range(1, 21)])


def test_infinite_values_fall_in_the_outer_bins(table):
    df = table("x double", (-math.inf,), (0.0,), (1.0,), (math.inf,))
    assert_rows(
        profiling.histogram({"t": df}, bins=2).select("lo", "n"), [(0.0, 2), (0.5, 2)]
    )


def test_tables_without_eligible_columns_return_no_rows(table):
    tables = {"t": table("`it's a.b` boolean", (True,))}
    for profile in (
        "numeric_summary",
        "histogram",
        "top_values",
        "period_counts",
        "id_duplicates",
    ):
        assert getattr(profiling, profile)(tables).isEmpty()
    assert profiling.data_dictionary(tables).first().column_name == "it's a.b"
    with pytest.raises(ValueError, match="rename it"):
        profiling.data_dictionary({"t": tables["t"].toDF("${x}")})


def test_previews_return_first_three_rows_with_nulls_last(table):
    tables = {"t": table("x int", (3,), (None,), (1,), (2,), (4,))}
    previews = profiling.table_previews(tables).collect()
    assert sorted(json.loads(preview.row)["x"] for preview in previews) == [1, 2, 3]


def test_previews_return_lowest_primary_keys_per_table(spark, awkward_dir):
    previews = profiles.table_previews(spark, awkward_dir).collect()
    for name, key in league.PRIMARY_KEYS.items():
        lowest_keys = sorted(
            read_table(awkward_dir, f"{name}_raw")[0].drop_null().to_pylist()
        )[:3]
        assert (
            sorted(json.loads(r.row)[key] for r in previews if r.table_name == name)
            == lowest_keys
        )


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartile_rank_error_is_within_one_percent(spark, data_dir):
    games = read_table(data_dir, "game_raw")
    actual = profiles.quartiles_approx(spark, data_dir).collect()
    assert len(actual) == 36
    for name, n, low, *quartiles, high in actual:
        values = games[name].to_numpy()
        values = values[~np.isnan(values)]
        assert n == len(values)
        if n == 0:
            assert {low, high, *quartiles} == {None}
            continue
        assert [low, *quartiles, high] == [
            values.min(),
            *sorted(quartiles),
            values.max(),
        ]
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_approx_distinct_key_count_is_within_five_percent(spark, data_dir):
    actual = profiles.distinct_keys_approx(spark, data_dir).collect()
    assert len(actual) == 16
    for table_name, column, non_null_count, estimate in actual:
        values = read_table(data_dir, f"{table_name}_raw")[column].drop_null()
        distinct_count = len(values.unique())
        assert non_null_count == len(values)
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
        assert min(1, non_null_count) <= estimate <= non_null_count


def test_frequent_values_are_reported_and_rare_values_excluded(spark, data_dir):
    actual = profiles.frequent_values_approx(spark, data_dir).collect()
    for name in ("game", "game_summary", "other_stats"):
        raw_table = read_table(data_dir, f"{name}_raw")
        for column in (
            field.name for field in raw_table.schema if field.type == "string"
        ):
            stripped = (
                text.strip(WHITE_SPACE)
                for text in raw_table[column].drop_null().to_pylist()
            )
            counts = Counter(
                value for value in stripped if value and value not in NULL_TOKENS
            )
            total = counts.total()
            reported = {r.value: r for r in actual if r[:2] == (name, column)}
            assert {value for value, n in counts.items() if n >= 0.02 * total} <= set(
                reported
            )
            for value, row in reported.items():
                assert row.column_values == total
                assert counts[value] >= 0.01 * total
                assert abs(row.approx_count - counts[value]) <= 0.01 * total
