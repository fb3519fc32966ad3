"""Exact data profiling for any set of tables, in long format with one row per column or value.

Each report scans each table once, except histograms, which need an extra pass for their bounds.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from hoopstar.functions.names import quoted, type_label
from hoopstar.functions.numbers import (
    coerce_integer,
    coerce_numeric,
    is_finite,
    truncate_to_integer,
)
from hoopstar.operators.frames import (
    Tables,
    columns_of_type,
    label_at,
    create_literal_df,
    get_spark_session,
    sql_string,
    union_all,
    union_with_source_label,
)
from hoopstar.operators.keys import validate_pk
from hoopstar.operators.ranking import preview, top_k_per_group
from hoopstar.operators.sequences import running_total
from hoopstar.runtime.threads import map_concurrently

COLUMN = ["table_name", "column_name"]
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Column name substrings that identify a period column.
PERIOD_MARKS = ("year", "season")


class Statistic(NamedTuple):
    """A SQL aggregate template for column ``{0}``; null unless its type matches ``applies_to``."""

    name: str
    sql: str
    result_type: str | None = None
    applies_to: type[DataType] = DataType


NULL_COUNT = Statistic("null_count", "count(*) - count({0})", "bigint")
MAX_LENGTH = Statistic("max_length", "max(length({0}))", "int", StringType)
MEAN = Statistic("mean", "avg({0})", "double", NumericType)
MINIMUM = Statistic("min_value", "min({0})", "double", NumericType)
MAXIMUM = Statistic("max_value", "max({0})", "double", NumericType)


def _kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "timestamp"
    return "text" if isinstance(data_type, StringType) else "other"


def column_stats(
    tables: Tables, statistics: Sequence[Statistic], by: Column | None = None
) -> DataFrame:
    """Return one row per column with its position, type, kind, table size and ``statistics``.

    If ``by`` is given, group each table by it and return one row per column and group.
    """

    def build_stats_struct(position: int, field: StructField, column_count: int) -> str:
        exprs = [
            f"{sql_string(field.name)} AS column_name",
            f"{position} AS position",
            f"{sql_string(type_label(field.dataType.simpleString()))} AS data_type",
            f"'{_kind(field.dataType)}' AS kind",
            "count(*) AS row_count",
            f"{column_count} AS column_count",
        ]
        for name, sql, result_type, applies_to in statistics:
            is_applicable = isinstance(field.dataType, applies_to)
            expr = sql.format(quoted(field.name)) if is_applicable else "NULL"
            typed_expr = f"CAST({expr} AS {result_type})" if result_type else expr
            exprs.append(f"{typed_expr} AS {name}")
        return f"struct({', '.join(exprs)})"

    def profile_table(df: DataFrame) -> DataFrame:
        structs = [
            build_stats_struct(i, field, len(df.columns))
            for i, field in enumerate(df.schema, 1)
        ]
        grouped = (
            df.groupBy()
            if by is None
            else df.withColumn("_group", by).groupBy("_group")
        )
        return grouped.agg(F.expr(f"array({', '.join(structs)}) AS stats")).select(
            inline("stats")
        )

    return union_with_source_label(
        {name: profile_table(df) for name, df in tables.items() if df.columns}
    )


def select_columns(
    tables: Tables, data_type: type[DataType], first: int | None = None
) -> dict[str, DataFrame]:
    """Select each table's columns of ``data_type``, keeping at most ``first`` if given."""
    return {
        name: df.selectExpr(*map(quoted, columns_of_type(df, data_type)[:first]))
        for name, df in tables.items()
    }


def value_counts(tables: Tables, value_type: str) -> DataFrame:
    """Count rows (``n``) per table, column and ``value``, using one shuffle for all columns.

    Every column gets a row for null, with ``n`` set to 0 if it has no nulls.
    """
    labels, unpivoted_dfs = [], []
    for name, df in tables.items():
        if df.columns:
            values = ", ".join(
                f"CAST({quoted(column)} AS {value_type})" for column in df.columns
            )
            exploded_df = df.selectExpr(f"posexplode(array({values}))")
            unpivoted_dfs.append(
                exploded_df.selectExpr(
                    f"pos + {len(labels)} AS index", "col AS value", "1L AS n"
                )
            )
            labels += [(name, column) for column in df.columns]
    null_placeholders_df = create_literal_df(
        get_spark_session(tables),
        [(index, None, 0) for index in range(len(labels))],
        f"index int, value {value_type}, n bigint",
    )
    return (
        union_all([*unpivoted_dfs, null_placeholders_df])
        .groupBy("index", "value")
        .agg(F.sum("n").alias("n"))
        .select(
            label_at("index", [table for table, _ in labels]).alias("table_name"),
            label_at("index", [column for _, column in labels]).alias("column_name"),
            "value",
            "n",
        )
    )


def summarize_table_shapes(stats_df: DataFrame) -> DataFrame:
    """Summarize :func:`column_stats` into each table's size and column count per data type."""
    by_type = stats_df.groupBy("table_name", "row_count", "column_count", "data_type")
    return by_type.agg(count("*").cast("int").alias("columns_of_type"))


def table_previews(tables: Tables, n: int = 3) -> DataFrame:
    """Return the first ``n`` rows of each table as JSON strings, sorted by all columns in order."""

    def preview_as_json(name: str) -> DataFrame:
        order_by = [quoted(column) for column in tables[name].columns]
        return preview(tables[name], n, order_by).select(
            to_json(struct("*")).alias("row")
        )

    return union_with_source_label(
        map_concurrently(get_spark_session(tables), tables, preview_as_json)
    )


def data_dictionary(tables: Tables) -> DataFrame:
    """List every column with its position, type, presence of nulls and maximum string length."""
    return column_stats(tables, [NULL_COUNT, MAX_LENGTH]).select(
        *COLUMN,
        "position",
        "data_type",
        (col("null_count") > 0).alias("has_nulls"),
        "max_length",
        "row_count",
        "column_count",
    )


def null_profile(tables: Tables, top: int = 10) -> DataFrame:
    """Return the ``top`` columns of each table by null count."""
    return null_profile_from_stats(column_stats(tables, [NULL_COUNT]), top)


def null_profile_from_stats(stats_df: DataFrame, top: int = 10) -> DataFrame:
    """Build :func:`null_profile` from precomputed :func:`column_stats`."""
    # Decimal arithmetic represents ties exactly, so half-even rounding is applied correctly.
    null_pct = try_divide(col("null_count").cast("decimal(20,0)") * 100, "row_count")
    order_by = [desc("null_count"), "position"]
    return top_k_per_group(stats_df, ["table_name"], order_by, top).select(
        "table_name",
        "rank",
        "column_name",
        "null_count",
        bround(null_pct, 1).cast("double").alias("null_pct"),
    )


def numeric_summary(tables: Tables, first: int | None = None) -> DataFrame:
    """Compute count, mean, stddev, min, max, exact quartiles and percent null per numeric column.

    Spark's ``percentile`` collects all distinct values of a column in one task. This instead
    counts and ranks them across the cluster, then selects only the values at the quartile ranks.
    """
    value = col("value")
    frequency = col("copies")
    preceding = col("preceding")
    counts_df = value_counts(
        select_columns(tables, NumericType, first), "double"
    ).select(
        *COLUMN,
        value,
        col("n").alias("cells"),
        when(value.isNotNull(), col("n")).otherwise(0).alias("copies"),
    )
    group_sums = {"n": frequency, "rows": col("cells"), "total": value * frequency}
    ranked_df = running_total(counts_df, COLUMN, ["value"], "copies", group_sums)

    n, row_count = col("n"), col("rows")
    mean = try_divide("total", n)

    def value_at_rank(rank: Column) -> Column:
        return F.max(when((preceding <= rank) & (rank < preceding + frequency), value))

    def quantile(probability: float) -> Column:
        position = (n - 1) * probability
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        return when(lower == upper, lower).otherwise(
            lower + (position % 1) * (upper - lower)
        )

    sum_of_squares = F.sum(frequency * F.pow(value - mean, 2))
    return (
        ranked_df.groupBy(*COLUMN, n, row_count)
        .agg(
            F.max(mean).alias("mean"),
            sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
        .withColumn("missing_pct", try_divide(100.0 * (row_count - n), row_count))
        .drop("rows")
    )


def histogram(tables: Tables, first: int | None = 4, bins: int = 20) -> DataFrame:
    """Compute equal-width histograms from min to max for each table's ``first`` numeric columns.

    The last bin includes the maximum, and a constant column uses the range value +/- 0.5. Empty
    bins are included. Infinite values fall in the outermost bins.
    """
    spark = get_spark_session(tables)
    numeric_tables = {
        name: df.select(*[_widen_column(field) for field in df.schema])
        for name, df in select_columns(tables, NumericType, first).items()
    }
    bounds = map_concurrently(
        spark, numeric_tables, lambda name: _finite_bounds(numeric_tables[name])
    )

    bin_rows, binned_tables = [], {}
    for name, df in numeric_tables.items():
        bin_numbers = []
        for column, (low, high) in bounds[name].items():
            edges = _bin_edges(low, high, bins)
            intervals = zip(map(float, edges), map(float, edges[1:]))
            bin_rows += [
                (name, column, i, *interval) for i, interval in enumerate(intervals, 1)
            ]
            bin_numbers.append(_bin_number(df.schema[column], edges))
        binned_tables[name] = df.select(*bin_numbers)

    all_bins_df = create_literal_df(
        spark,
        bin_rows,
        "table_name string, column_name string, bin int, lo double, hi double",
    )
    counts_df = value_counts(binned_tables, "int").withColumnRenamed("value", "bin")
    return all_bins_df.join(counts_df, [*COLUMN, "bin"], "left").fillna(0, ["n"])


def _widen_column(field: StructField) -> Column:
    wide_type = "bigint" if isinstance(field.dataType, IntegralType) else "double"
    return col(quoted(field.name)).cast(wide_type).alias(field.name)


def _finite_bounds(df: DataFrame) -> Mapping[str, Sequence[float]]:
    """Return each column's finite min and max, omitting columns with no finite values."""
    if not df.columns:
        return {}
    finite_cols = [
        when(is_finite(df[quoted(name)]), df[quoted(name)]) for name in df.columns
    ]
    row = df.agg(*[array(F.min(value), F.max(value)) for value in finite_cols]).first()
    return {
        name: bounds for name, bounds in zip(df.columns, row) if bounds[0] is not None
    }


def _bin_edges(low: float, high: float, bins: int) -> list[Fraction]:
    margin = Fraction(1, 2) if low == high else 0
    start = Fraction(low) - margin
    end = Fraction(high) + margin
    return [start + (end - start) * i / bins for i in range(bins + 1)]


def _bin_number(field: StructField, edges: Sequence[Fraction]) -> Column:
    """Assign each value to a bin using exact comparisons.

    Dividing by the bin width would misplace values on an edge. Instead, each edge is rounded up
    to the nearest value representable in the column's type and used as a threshold.
    """

    def threshold_literal(edge: Fraction) -> str:
        if isinstance(field.dataType, IntegralType):
            return str(math.ceil(edge))
        nearest = float(edge)
        return f"{nearest if nearest >= edge else math.nextafter(nearest, math.inf)!r}D"

    value = quoted(field.name)
    cases = [
        f"WHEN {value} < {threshold_literal(e)} THEN {i}"
        for i, e in enumerate(edges[1:-1], 1)
    ]
    last_case = f"WHEN {value} IS NOT NULL THEN {len(edges) - 1}"
    return F.expr(f"CASE {' '.join(cases)} {last_case} END").alias(field.name)


def top_values(tables: Tables, first: int | None = 2, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values in the ``first`` string columns of each table."""
    counts_df = value_counts(select_columns(tables, StringType, first), "string")
    ranked_df = top_k_per_group(
        counts_df.filter(isnotnull("value")), COLUMN, [desc("n"), "value"], k
    )
    return ranked_df.select(*COLUMN, "rank", "value", "n")


def period_counts(tables: Tables) -> DataFrame:
    """Count rows per ``period`` for every column whose name contains "year" or "season".

    Numeric values are truncated to integers; all other values are excluded.
    """

    def parse_period(field: StructField) -> Column:
        value = col(quoted(field.name))
        if isinstance(field.dataType, IntegralType):
            return value
        if isinstance(field.dataType, NumericType):
            return truncate_to_integer(value.cast("double"))
        text = value.cast("string")
        return coalesce(coerce_integer(text), truncate_to_integer(coerce_numeric(text)))

    def select_periods(df: DataFrame) -> DataFrame:
        fields = [
            f
            for f in df.schema
            if any(keyword in f.name.lower() for keyword in PERIOD_MARKS)
        ]
        return df.select(*[parse_period(field).alias(field.name) for field in fields])

    counts_df = value_counts(
        {name: select_periods(df) for name, df in tables.items()}, "bigint"
    )
    return counts_df.filter(isnotnull("value")).withColumnRenamed("value", "period")


def id_duplicates(tables: Tables) -> DataFrame:
    """Count duplicates on the composite key of all ``*_id`` columns, for tables that have any."""
    reports = [
        create_literal_df(
            get_spark_session(tables),
            [],
            "table_name string, id_columns string, duplicate_rows bigint, repeated_groups bigint",
        )
    ]
    for name, df in tables.items():
        id_cols = [column for column in df.columns if column.endswith("_id")]
        if id_cols:
            labels = {"table_name": lit(name), "id_columns": lit(",".join(id_cols))}
            reports.append(
                validate_pk(df, id_cols).withColumns(labels).select(reports[0].columns)
            )
    return union_all(reports)
