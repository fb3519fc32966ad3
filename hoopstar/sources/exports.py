"""The curated zone: one ``<table>_final.csv`` per table, for spreadsheets and reporting tools.

An export is a folder of part files, each a complete CSV with a header and byte-order mark (BOM).
The schema is stored alongside them, so loading needs no schema inference pass. The batch job also
writes each table as ``<table>_final.parquet``, which downstream jobs read instead of the export.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoopstar.functions.names import quoted
from hoopstar.operators.cleaning import clean_values, infer_types
from hoopstar.runtime import folders
from hoopstar.sources.files import (
    CSV_DIALECT,
    find_tables,
    read_csv,
    read_parquet,
    write_table,
)

FINAL_SUFFIX = "_final"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Values may contain line breaks, so part files are not splittable on read.
ROWS_PER_PART = 100_000

_SCHEMA_FILE = "_schema.json"
# Marks an export as a copy of its sibling Parquet table. Overwriting the export removes the marker.
_COPY_MARKER_FILE = "_copy_of_parquet"

# An explicit line separator disables auto-detection and preserves line endings within values.
_LOSSLESS_CSV_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    df: DataFrame, folder: str, table: str, bom: bool = True, single_part: bool = False
) -> str:
    """Write the CSV export of ``table``, overwriting any previous one, and return its path.

    Each part file holds at most ``ROWS_PER_PART`` rows. ``single_part`` writes all rows to one
    file in a single task instead, and is intended for small tables only.
    """
    path = folders.child(folder, f"{table}{FINAL_SUFFIX}.csv")
    # Spark has no UTF-8 encoding that writes a BOM, so prepend it to the first column name.
    headers = [BYTE_ORDER_MARK * bom + df.columns[0], *df.columns[1:]]
    select_exprs = [
        f"string({quoted(name)})" if data_type == "timestamp_ntz" else quoted(name)
        for name, data_type in df.dtypes
    ]
    export_df = df.selectExpr(*select_exprs).toDF(*headers)
    export_df, max_records = (
        (export_df.repartition(1), 0) if single_part else (export_df, ROWS_PER_PART)
    )
    export_df.write.option("maxRecordsPerFile", max_records).csv(
        path, "overwrite", **_LOSSLESS_CSV_OPTIONS
    )
    folders.create_file(df.sparkSession, path, _SCHEMA_FILE, df.schema.json())
    return path


def store_curated(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Write a curated table as Parquet and read it back, for :func:`export_stored`."""
    return write_table(df, folder, f"{table}{FINAL_SUFFIX}.parquet")


def export_stored(stored_df: DataFrame, folder: str, table: str) -> str:
    """Export the result of :func:`store_curated` as CSV, marked as a copy of the Parquet table."""
    path = export_csv(stored_df, folder, table)
    folders.create_file(stored_df.sparkSession, path, _COPY_MARKER_FILE, "")
    return path


def read_source_parquet(spark: SparkSession, export_path: str) -> DataFrame | None:
    """Read an export's source Parquet table, or return ``None`` if it is absent or incomplete."""
    path = export_path.removesuffix(".csv") + ".parquet"
    markers = folders.join(export_path, _COPY_MARKER_FILE), folders.join(
        path, "_SUCCESS"
    )
    is_complete = not folders.is_file(spark, export_path) and all(
        folders.exists(spark, m) for m in markers
    )
    return read_parquet(spark, path) if is_complete else None


def find_exports(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of every export in ``folder``, keyed by table name."""
    paths_by_table = find_tables(spark, folder, FINAL_SUFFIX, ["csv"])
    return {table: paths[-1] for table, paths in paths_by_table.items()}


def load_export(
    spark: SparkSession, path: str, known_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Load an export using its saved schema.

    Exports from other tools have no saved schema: ``known_types`` is applied and the remaining
    column types are inferred.
    """
    schema_file = folders.join(path, _SCHEMA_FILE)
    if folders.is_file(spark, path) or not folders.exists(spark, schema_file):
        raw_df = read_csv(spark, path)
        explicit_types = dict(known_types or {})
        inferred_types = infer_types(
            raw_df, [name for name in raw_df.columns if name not in explicit_types]
        )
        return clean_values(raw_df, explicit_types | inferred_types)
    schema = folders.read_json(spark, schema_file)
    # A sentinel nullValue distinguishes a quoted empty string from an empty (null) field.
    options = {
        **_LOSSLESS_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": "\0\uffff",
    }
    return spark.read.csv(
        folders.escape_glob(path), StructType.fromJson(schema), **options
    )


def load_final_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load every export in ``folder``, keyed by table name."""
    return {
        table: load_export(spark, path)
        for table, path in find_exports(spark, folder).items()
    }
