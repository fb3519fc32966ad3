"""Reports on landed files: header standardization, type inference and change detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    get,
    inline,
    isnull,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from hoopstar.functions.names import canonical_name_expr, snake_case_of
from hoopstar.functions.text import clean_text
from hoopstar.operators.cleaning import TEXT_TYPES, text_type_index
from hoopstar.operators.frames import label_at
from hoopstar.sources.decoding import decode_files
from hoopstar.sources.landing import FILE_KEY, raw_versions


def _csv_versions(versions: DataFrame) -> DataFrame:
    return raw_versions(versions, ["csv"]).select(
        "file_id", "table_name", "format", "content"
    )


def standardize_headers(versions: DataFrame) -> DataFrame:
    """Map the header fields of each CSV version to canonical names and flag name collisions."""
    canonical = transform(
        "snake", lambda snake_name: canonical_name_expr(snake_name, col("table_name"))
    )
    name = col("canonical_name")
    names = col("canonical")
    return (
        decode_files(_csv_versions(versions), header_only=True)
        .withColumn("snake", transform("header", snake_case_of))
        .withColumn("canonical", canonical)
        .select("*", posexplode(names).alias("index", "canonical_name"))
        .select(
            "file_id",
            (col("index") + 1).alias("position"),
            get("header", "index").alias("raw_name"),
            get("snake", "index").alias("snake_name"),
            name,
            (size(names) - size(array_remove(names, name)) > 1).alias("clash"),
        )
    )


def infer_csv_types(versions: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per readable CSV version."""

    def build_column_struct(name: Column, index: Column) -> Column:
        values = transform("records", lambda record: get(record, index))
        return struct(
            (index + 1).alias("position"),
            name.alias("raw_name"),
            values.alias("values"),
        )

    group_cols = ["file_id", "position", "raw_name"]
    value = col("value")
    return (
        decode_files(_csv_versions(versions))
        .filter(isnull("error"))
        .select("file_id", inline(transform("header", build_column_struct)))
        .select(*group_cols, posexplode_outer("values").alias("row", "cell"))
        .withColumn("value", clean_text(col("cell")))
        .groupBy(*group_cols)
        .agg(
            F.max(text_type_index(value)).alias("widest"),
            count(value).alias("present"),
            (count("row") - count(value)).alias("missing"),
        )
        .withColumn("widest", label_at("widest", TEXT_TYPES))
        .withColumnRenamed("widest", "inferred_type")
    )


def detect_file_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two listings, marking each file ``new``, ``deleted``, ``rewritten`` or ``unchanged``.

    Rewrites are detected from file metadata only: a change in modification time or size.
    """

    def to_version_struct(listing: DataFrame, name: str) -> DataFrame:
        return listing.select(
            *FILE_KEY, struct("file_id", "modified_at", "size_bytes").alias(name)
        )

    old, new = col("old"), col("new")
    size_change = zeroifnull(new.size_bytes) - zeroifnull(old.size_bytes)
    action = (
        when(old.isNull(), "new")
        .when(new.isNull(), "deleted")
        .when((old.modified_at != new.modified_at) | (size_change != 0), "rewritten")
        .otherwise("unchanged")
    )
    return (
        to_version_struct(before, "old")
        .join(to_version_struct(after, "new"), FILE_KEY, "full")
        .select(
            *FILE_KEY,
            action.alias("action"),
            old.file_id.alias("before_file_id"),
            new.file_id.alias("after_file_id"),
            size_change.alias("size_change"),
        )
    )
