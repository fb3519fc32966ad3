"""Compare partitioned window operators with pure Python, down to single-row partitions."""

import itertools
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hoopstar.operators import sequences
from tests.support.compare import assert_rows

_rng = random.Random(3)
SERIES = {
    "mixed": [int(_rng.random() < 0.7) for _ in range(120)],
    "unbeaten": [1] * 45,
    "tied runs": [1, 1, 0, 0] * 6,
    "single": [0],
}


@pytest.fixture(params=[1, 7, 150], ids=lambda count: f"{count} slices")
def series(request, table, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [
        (name, t, x) for name, values in SERIES.items() for t, x in enumerate(values)
    ]
    return table("name string, t int, x int", *random.Random(5).sample(rows, len(rows)))


def test_running_total(series):
    actual = sequences.running_total(series, ["name"], ["t"], "x", {"total": col("x")})
    expected = [
        (name, t, x, sum(values[:t]), sum(values))
        for name, values in SERIES.items()
        for t, x in enumerate(values)
    ]
    assert_rows(actual, expected)


def test_rolling_means(series):
    actual = sequences.rolling_means(series, ["name"], ["t"], 10, {"form": col("x")})
    expected = [
        (name, t, x, t + 1, float(mean(values[max(0, t - 9) : t + 1])))
        for name, values in SERIES.items()
        for t, x in enumerate(values)
    ]
    assert_rows(actual, expected)


def test_longest_runs(series):
    expected = []
    for name, values in SERIES.items():
        groups = itertools.groupby(range(len(values)), values.__getitem__)
        runs = [(x, list(indices)) for x, indices in groups]
        for state in set(values):
            longest = max((indices for x, indices in runs if x == state), key=len)
            expected.append(
                (name, state, values.count(state), len(longest), longest[0])
            )
    actual = sequences.longest_runs(series, ["name"], ["t"], "x")
    assert_rows(actual.withColumn("start", col("start.t")), expected)


def test_skewed_group_is_split_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(8000).selectExpr("'all' AS name", "id AS t", "1 AS x")
    for result in (
        sequences.running_total(df, ["name"], ["t"], "x"),
        sequences.rolling_means(df, ["name"], ["t"], 10, {"form": col("x")}),
    ):
        partition_sizes = Counter(
            row[-1] for row in result.select("*", spark_partition_id()).collect()
        )
        assert max(partition_sizes.values()) < 4000
