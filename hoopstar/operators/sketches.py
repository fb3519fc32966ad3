"""Approximate profiling for datasets where exact profiling is too expensive.

Each profile takes one scan and shuffles only a fixed-size sketch per column and task. At high
task counts even the sketches would overload a single reducer, so they are merged in two stages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    spark_partition_id,
)
from pyspark.sql.types import NumericType, StringType

from hoopstar.operators.frames import Tables, create_literal_df, get_spark_session
from hoopstar.operators.profiling import (
    COLUMN,
    MAXIMUM,
    MINIMUM,
    QUARTILES,
    Statistic,
    column_stats,
    select_columns,
)

_MERGE_GROUPS = 1024


def _sketch_columns(
    tables: Tables,
    sketch_sql: str,
    merge_exprs: Sequence[Column],
    exact: Sequence[Statistic] = (),
) -> DataFrame:
    """Compute the non-null count ``n`` and ``merge_exprs`` for each column that has values."""
    statistics = [
        Statistic("n", "count({0})", "bigint"),
        Statistic("sketch", sketch_sql),
        *exact,
    ]
    partials_df = column_stats(
        tables, statistics, by=spark_partition_id() % _MERGE_GROUPS
    )
    return (
        partials_df.filter(col("n") > 0)
        .groupBy(*COLUMN)
        .agg(F.sum("n").alias("n"), *merge_exprs)
    )


def _include_empty_columns(stats_df: DataFrame, tables: Tables) -> DataFrame:
    names = [(table, column) for table, df in tables.items() for column in df.columns]
    all_columns_df = create_literal_df(
        get_spark_session(tables), names, "table_name string, column_name string"
    )
    return all_columns_df.join(stats_df, COLUMN, "left").fillna(0, ["n"])


def approximate_quartiles(tables: Tables, sketch_size: int = 1000) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of every numeric column.

    The default KLL sketch has a normalized rank error below 0.3% at 99% confidence.
    """
    numeric_tables = select_columns(tables, NumericType)
    quartiles = [
        expr(
            f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), {probability}D) AS {name}"
        )
        for name, probability in QUARTILES.items()
    ]
    stats_df = _sketch_columns(
        numeric_tables,
        f"kll_sketch_agg_double(double({{0}}), {sketch_size})",
        [
            F.min("min_value").alias("min_value"),
            *quartiles,
            F.max("max_value").alias("max_value"),
        ],
        exact=[MINIMUM, MAXIMUM],
    )
    return _include_empty_columns(stats_df, numeric_tables)


def approximate_distinct(tables: Tables, precision: int = 14) -> DataFrame:
    """Compute exact non-null and approximate distinct counts for integer or string columns.

    The default HyperLogLog sketch has a standard error of 0.8%.
    """
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate")
    stats_df = _sketch_columns(
        tables, f"hll_sketch_agg({{0}}, {precision})", [estimate]
    )
    return _include_empty_columns(stats_df, tables).select(
        *COLUMN,
        col("n").alias("non_null_rows"),
        least("estimate", "n").alias("approx_distinct"),
    )


def frequent_values(
    tables: Tables, min_support: float = 0.015, max_tracked: int = 1000
) -> DataFrame:
    """Estimate counts for values making up at least ``min_support`` of each string column.

    With the default ``max_tracked``, the count error is at most 0.4% of the column. At the
    default support, every value above 2% is therefore reported, and none below 1%.
    """
    merge_sql = f"approx_top_k_combine(sketch, {max_tracked})"
    top_items = expr(
        f"approx_top_k_estimate({merge_sql}, {int(2 / min_support) + 1}) AS leaders"
    )
    sketch_sql = f"approx_top_k_accumulate({{0}}, {max_tracked})"
    return (
        _sketch_columns(select_columns(tables, StringType), sketch_sql, [top_items])
        .select(*COLUMN, inline("leaders").alias("value", "approx_count"), "n")
        .filter(isnotnull("value") & (col("approx_count") >= min_support * col("n")))
        .withColumnRenamed("n", "column_values")
    )
