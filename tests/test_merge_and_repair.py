from collections import Counter

import pytest
from pyspark.sql.functions import rand

from hoopstar.operators import merge, ranking, repair
from hoopstar.queries import cleaning as queries
from tests.support.compare import assert_rows, rows, run_sql

KEY_VALUE_SCHEMA = "k int, v string"


def test_upsert_overwrites_with_nulls_and_is_idempotent(table):
    target_df = table(KEY_VALUE_SCHEMA, (1, "a"), (2, "b"))
    source_df = table(KEY_VALUE_SCHEMA, (2, None), (3, "c"))
    merged_df = merge.merge_upsert(target_df, source_df, "k")
    assert_rows(merged_df, [(1, "a"), (2, None), (3, "c")])
    assert_rows(merge.merge_upsert(merged_df, source_df, "k"), merged_df)


def test_insert_missing_does_not_update_existing_rows(table):
    target_df = table(KEY_VALUE_SCHEMA, (2, "b"))
    source_df = table(KEY_VALUE_SCHEMA, (2, None), (3, "c"))
    result_df = merge.insert_missing(
        merge.insert_missing(target_df, source_df, "k"), source_df, "k"
    )
    assert_rows(result_df, [(2, "b"), (3, "c")])


def test_deduplicated_and_rejected_rows_reconcile_with_input(table):
    df = table(
        KEY_VALUE_SCHEMA,
        (1, None),
        (1, "b"),
        (1, "a"),
        (1, "a"),
        (2, None),
        (None, "x"),
    )
    assert_rows(merge.dedupe_by_key(df, "k"), [(1, "a", 4, 0), (2, None, 1, 1)])
    deduped_df, rejected_df = merge.split_duplicates(df, "k")
    assert_rows(deduped_df, [(1, "a"), (2, None)])
    duplicates = [("repeated_key", 1, value, 1) for value in (None, "a", "b")]
    assert_rows(rejected_df, [*duplicates, ("no_key", None, "x", 1)])


def test_dedupe_games_keeps_most_complete_row_deterministically(spark, awkward_dir):
    deduped_df = queries.dedupe_games(spark, awkward_dir)
    deduped_rows = rows(deduped_df)
    _, completeness = run_sql(awkward_dir, "game_completeness")
    assert_rows([(row[0], *row[-2:]) for row in deduped_rows], completeness)
    source_rows = Counter(run_sql(awkward_dir, "clean_games")[1])
    assert all(
        row[:-2] in source_rows and row[:-2].count(None) == row[-1]
        for row in deduped_rows
    )

    reordered_df = queries.clean_games(spark, awkward_dir).orderBy(rand(1))
    assert rows(merge.dedupe_by_key(reordered_df, "game_id")) == deduped_rows


def test_remap_out_of_range_uses_inclusive_bounds(table):
    ids_df = table("k int", (9,), (10,), (20,), (21,), (None,))
    assert_rows(
        repair.remap_out_of_range(ids_df, ["k"], 10, 20),
        [(0,), (10,), (20,), (0,), (0,)],
    )


def test_orphan_foreign_keys_map_to_unknown_member(table):
    child_df = table(KEY_VALUE_SCHEMA, (1, "a"), (9, "b"), (None, "c"))
    parent_df = table("id int", (1,), (1,), (None,))
    assert_rows(
        repair.remap_unknown_fk(child_df, "k", parent_df, "id"),
        [(1, "a"), (0, "b"), (0, "c")],
    )
    assert repair.remap_unknown_fk(child_df, "other", parent_df, "id") is child_df


def test_ensure_unknown_member_is_idempotent(table):
    dim_df = repair.ensure_unknown_member(
        table(KEY_VALUE_SCHEMA, (1, "a")), "k", {"k": 0}
    )
    assert_rows(
        repair.ensure_unknown_member(dim_df, "k", {"k": 0, "v": "?"}),
        [(0, None), (1, "a")],
    )


def test_transitive_mapping_resolves_long_chains_and_returns_null_for_cycles(table):
    chain = [(i, i + 1) for i in range(70)]
    cycle = [(100, 101), (101, 102), (102, 103), (103, 100), (99, 100)]
    resolved_df = repair.resolve_transitive_mapping(
        table("old_id int, new_id int", *chain, *cycle)
    )
    assert_rows(
        resolved_df,
        [(i, 70, 70 - i) for i, _ in chain] + [(i, None, None) for i, _ in cycle],
    )


def test_filter_recent_years_defaults_to_eleven_year_window(table):
    years_df = table("year int", (2009,), (2010,), (2020,), (None,))
    assert_rows(ranking.filter_recent_years(years_df), [(2010,), (2020,)])


def test_min_max_scale_returns_null_for_constant_column(table):
    df = table("x int, flat double", (1, 5.0), (2, 5.0), (3, 5.0), (None, 5.0))
    scaled_df = ranking.min_max_scale(df, df.columns).drop(*df.columns)
    assert_rows(scaled_df, [(0.0, None), (0.5, None), (1.0, None), (None, None)])


@pytest.mark.parametrize(
    ("ascending", "order"), [(False, [2, 3, 4, 1]), (True, [4, 2, 3, 1])]
)
def test_ranking_ignores_floating_point_noise_and_sorts_nulls_last(
    table, ascending, order
):
    df = table("k int, score double", (1, None), (2, 0.5), (3, 0.5 + 1e-12), (4, 0.1))
    ranked_df = ranking.top_k(df, ranking.score_order("score", "k", ascending))
    assert_rows(ranked_df.select("rank", "k"), enumerate(order, 1))
