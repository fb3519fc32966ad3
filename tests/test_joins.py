import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, spark_partition_id, when

from hoopstar.operators import joins
from hoopstar.operators.reshape import with_opponent_value, unpivot_sides
from tests.support.compare import assert_rows
from tests.support.plans import get_physical_plan

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Return a skewed DataFrame where a third of the keys are 7 and a third are null."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, ROW_COUNT, numPartitions=8).select(key.alias("k"), "id")


@pytest.fixture
def partners(spark):
    return spark.range(1, ROW_COUNT, 2).selectExpr("int(id) AS k", "id AS v")


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(skewed, partners, how):
    assert_rows(
        joins.lookup_join(skewed, partners, "k", how), skewed.join(partners, "k", how)
    )


def test_lookup_join_avoids_partition_skew_from_hot_keys(skewed, partners):
    hot_keys = joins.find_hot_keys(skewed, "k")
    assert (list(hot_keys.values.values()), hot_keys.many_nulls) == ([(7,)], True)
    assert get_max_partition_size(skewed.join(partners, "k", "left")) >= ROW_COUNT / 3
    assert (
        get_max_partition_size(joins.lookup_join(skewed, partners, "k"))
        < ROW_COUNT / 10
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_rows_per_task_limits_partition_size_without_changing_results(
    skewed, partners, how
):
    assert (
        joins.find_hot_keys(skewed, "k").other_rows
        == skewed.filter("NOT k <=> 7").count()
    )
    joined_df = joins.lookup_join(skewed, partners, "k", how, rows_per_task=200)
    assert_rows(joined_df, skewed.join(partners, "k", how))
    assert get_max_partition_size(joined_df) < 300


def test_hot_key_threshold_is_half_a_shuffle_partition(spark, settings):
    df = spark.range(100_000).selectExpr("IF(id < 2000, 7, id) AS k")
    assert not joins.find_hot_keys(df, "k")
    settings({"spark.sql.shuffle.partitions": 30})
    assert joins.find_hot_keys(df, "k")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_handles_skewed_composite_and_date_keys(skewed, partners, how):
    date_col = date_from_unix_date(col("k").cast("int"))
    df = skewed.withColumn("day", when(col("id") % 5 > 0, date_col))
    for join_keys, lookup_df in [
        (["k", "day"], partners.withColumn("day", date_col)),
        (["day"], partners.select(date_col.alias("day"), "v")),
    ]:
        assert_rows(
            joins.lookup_join(df, lookup_df, join_keys, how),
            df.join(lookup_df, join_keys, how),
        )


def test_lookup_join_skips_broadcast_without_hot_keys(partners, as_on_a_cluster):
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(partners, partners.select("k"), "k")
    )


def test_lookup_table_is_broadcast_only_within_row_limit(partners, as_on_a_cluster):
    lookup_df = partners.select("k")
    assert "Broadcast" in get_physical_plan(
        joins.broadcast_lookup_join(partners, lookup_df, "k")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.broadcast_lookup_join(partners, lookup_df, "k", max_rows=10)
    )


def test_group_aggregates_match_with_and_without_hot_keys(skewed):
    expected_df = skewed.join(skewed.groupBy("k").agg(F.max("id")), "k", "left")
    for min_rows in (1000, ROW_COUNT):
        hot_keys = joins.find_hot_keys(skewed, "k", min_rows)
        assert_rows(
            joins.with_group_aggregates(skewed, "k", {"top": F.max("id")}, hot_keys),
            expected_df,
        )


def test_prefilter_by_batch_keys_applies_only_to_small_batches(partners, table):
    batch_df = table("k int", (1,), (1,), (2,), (None,))
    assert_rows(joins.prefilter_by_batch_keys(batch_df, partners, "k"), [(1, 1)])
    assert (
        joins.prefilter_by_batch_keys(batch_df, partners, "k", max_rows=2) is partners
    )


@pytest.mark.parametrize("max_literals", [2, 100])
def test_filter_by_keys_matches_semi_join(skewed, table, max_literals):
    keys_df = table("k bigint", (1,), (7,), (-1,))
    assert_rows(
        joins.filter_by_keys(skewed, keys_df, max_literals),
        skewed.join(keys_df, "k", "semi"),
    )


def test_unpivot_keeps_sides_with_null_values(table):
    games_df = table("id int, pts_home int, pts_away int", (1, 90, None))
    expected = [(1, "HOME", 90, None), (1, "AWAY", None, 90)]
    assert_rows(unpivot_sides(games_df, ["id"], ["pts"], ["pts"]), expected)


def test_with_opponent_value(table):
    rows = [(1, "HOME", 90), (2, "HOME", 80), (2, "AWAY", 70), (2, "AWAY", 75)]
    result_df = with_opponent_value(
        table("id int, side string, pts int", *rows), "id", "pts"
    )
    assert_rows(
        result_df, [(*row, opp_pts) for row, opp_pts in zip(rows, [None, 75, 80, 80])]
    )
