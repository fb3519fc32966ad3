"""DataFrame helpers for building reports across multiple tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

Tables = Mapping[str, DataFrame]


def get_spark_session(tables: Tables) -> SparkSession:
    """Return the SparkSession that the tables belong to."""
    if not tables:
        raise ValueError("at least one table is needed")
    return next(iter(tables.values())).sparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source_label(tables: Tables, label_col: str = "table_name") -> DataFrame:
    """Union the tables, prepending a column that names each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, such as settings or report lines.

    The rows are embedded in the query plan via Arrow; a plain list would start Python workers.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def sql_string(text: str | None) -> str:
    """Escape text as a literal for generated SQL, which keeps wide expressions fast to build."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def label_at(index: str, labels: Sequence[str | None]) -> Column:
    """Look up ``labels[index]``, so that a small integer can be shuffled instead of the label."""
    return expr(f"string(get(array({', '.join(map(sql_string, labels))}), {index}))")


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of ``data_type`` or its subtypes, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]
