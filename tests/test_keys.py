import pytest

from hoopstar.operators import checks, keys
from hoopstar.operators.keys import ForeignKey, Key
from tests.support.compare import assert_rows

FOREIGN_KEY = ForeignKey(Key("child", "k"), Key("parent", "k"))


@pytest.fixture
def family(table):
    return {
        "child": table("k int", (1,), (9,), (None,)),
        "parent": table("k bigint", (1,), (1,)),
    }


def test_validate_pk_counts_duplicate_and_surplus_rows(table):
    result = keys.validate_pk(table("k int", (1,), (1,), (None,), (None,)), "k").first()
    assert (result.null_keys, result.duplicate_rows, result.surplus_rows) == (2, 2, 3)
    assert not result.passed


def test_missing_key_column_fails_validation_without_raising(table):
    assert_rows(keys.validate_pk(table("k int", (1,)), "other"), [(*[None] * 5, False)])


def test_require_unique(table):
    df = table("a int, b int", (1, 1), (1, 2))
    keys.require_unique(df, ["a", "b"])
    with pytest.raises(keys.KeyViolation):
        keys.require_unique(df, "a")


def test_null_foreign_key_handling_differs_by_check(family, table):
    assert_rows(
        keys.validate_fk(family, [FOREIGN_KEY]), [("child.k", "parent.k", 2, False)]
    )
    report_df = keys.check_constraints(family, {}, [FOREIGN_KEY])
    assert_rows(report_df, [("FK", "child", "k", "parent", 1, False)])

    family["parent"] = table("k int", (1,), (None,))
    assert_rows(
        keys.validate_fk(family, [FOREIGN_KEY]), [("child.k", "parent.k", 1, False)]
    )
    assert_rows(
        keys.find_orphan_keys(family, [FOREIGN_KEY]),
        [("child.k", 9, 1), ("child.k", None, 1)],
    )
    assert_rows(keys.count_orphans(family, [FOREIGN_KEY]), [("child.k", 3, 2)])


def test_fk_coverage_supports_string_keys(table):
    tables = {
        "child": table("k string", ("a",), ("b",)),
        "parent": table("k string", ("a",)),
    }
    assert_rows(
        keys.fk_coverage(tables, [FOREIGN_KEY], 0.5),
        [("child.k", "parent.k", 2, 1, 0.5, True)],
    )


def test_missing_foreign_key_column_fails_validation(family):
    invalid_fk = ForeignKey(Key("child", "gone"), Key("parent", "k"))
    assert_rows(
        keys.validate_fk(family, [invalid_fk]),
        [("child.gone", "parent.k", None, False)],
    )
    assert not keys.fk_coverage(family, [invalid_fk], 0.5).first().passed


def test_missing_required_column_counts_as_all_null(family):
    report_df = checks.check_required_columns(family, {"parent": ["k", "gone"]})
    assert_rows(
        report_df, [("parent", "k", 2, 0, True), ("parent", "gone", 2, 2, False)]
    )


def test_snapshot_delta(table):
    schema = "table_name string, row_count bigint"
    previous_df = table(schema, ("a", 5), ("b", 2), ("d", 1))
    current_df = table(schema, ("a", 3), ("c", 4), ("d", 1))
    assert_rows(
        checks.snapshot_delta(current_df, previous_df),
        [("a", 3, 5, -2), ("c", 4, 0, 4)],
    )
