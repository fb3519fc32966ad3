"""File-based raw tables: ``<table>_raw.<format>``, each a single file or a folder of part files.

These readers use Spark's built-in sources and scale to tables of any size. For large numbers of
small files with schema drift, see :mod:`hoopstar.sources.landing`.
"""

import csv
import re
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    bit_xor,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    size,
    substring,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from hoopstar.functions.names import (
    RAW_SUFFIX,
    canonical_name,
    snake_case,
    standardize_header,
    table_name,
)
from hoopstar.operators.cleaning import clean_values
from hoopstar.operators.frames import Tables, get_spark_session
from hoopstar.operators.joins import as_list
from hoopstar.runtime import folders
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources.decoding import decode_files

READABLE_FORMATS = ("csv", "json", "parquet", "xlsx")
RAW_FORMATS = (*READABLE_FORMATS, "xls")

# Quotes within a field are escaped by doubling, and backslashes are literal.
CSV_DIALECT = {"header": True, "escape": '"'}

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_MIN_BYTES_PER_TASK = 256 * 1024

# Read an array as a single line by using a separator that is invalid in JSON. With ``multiLine``,
# Spark would re-read the file to recover the exact text of every number.
_JSON_ARRAY_OPTIONS = {"lineSep": "\x1e"}
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}
_SCHEME_AND_HOST = re.compile(r"\A[\w+.-]+:(//[^/]*)?")

Schema = str | StructType | None
Paths = str | Sequence[str]


def find_tables(
    spark: SparkSession,
    folder: str,
    suffix: str = RAW_SUFFIX,
    formats: Sequence[str] = RAW_FORMATS,
) -> dict[str, list[str]]:
    """Return the paths in ``folder`` ending in ``<suffix>.<format>``, grouped by table name."""
    paths_by_table: dict[str, list[str]] = {}
    for name in folders.list_names(spark, folder, f"*{suffix}.{{{','.join(formats)}}}"):
        paths_by_table.setdefault(table_name(name, suffix), []).append(
            folders.join(folder, name)
        )
    return paths_by_table


def _escape_paths(paths: Paths) -> list[str]:
    return [folders.escape_glob(path) for path in as_list(paths)]


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files Spark would read from a folder, or just ``path`` if it is a file."""
    if folders.is_file(spark, path):
        return [path]
    return [
        unquote(uri)
        for uri in spark.read.load(_escape_paths(path), "binaryFile").inputFiles()
    ]


def fingerprint(spark: SparkSession, paths: Paths) -> int:
    """Hash the path, size and modification time of all files and parts, without opening them."""
    files_df = spark.read.load(
        _escape_paths(paths), "binaryFile", recursiveFileLookup=True
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    return files_df.agg(zeroifnull(bit_xor(file_hash))).first()[0]


def read_csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read a CSV header of any length verbatim. Spark would silently rename duplicate columns."""
    with folders.open_text(spark, path) as lines:
        try:
            return tuple(next(filter(None, csv.reader(lines))))
        except (StopIteration, csv.Error) as error:
            raise ValueError(f"{path} has no header") from error


def build_string_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: Schema = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files that share a header. Without a schema, all columns are strings.

    A malformed record fails the read. Files with multiline records are not splittable, so unless
    ``multi_line`` is specified, a quick parallel scan checks for such records.
    """
    if multi_line is None:
        multi_line = _has_multiline_records(spark, paths)
    options = {**CSV_DIALECT, "multiLine": multi_line, "mode": "FAILFAST"}
    if schema is None and isinstance(paths, str) and folders.is_file(spark, paths):
        schema = build_string_schema(read_csv_header(spark, paths))
    return spark.read.csv(
        _escape_paths(paths), schema, enforceSchema=schema is not None, **options
    )


def _has_multiline_records(spark: SparkSession, paths: Paths) -> bool:
    lines_df = spark.read.text(_escape_paths(paths))
    quoted_lines_df = lines_df.filter(lines_df.value.contains('"'))
    return not quoted_lines_df.filter(
        ~lines_df.value.rlike(_CSV_RECORD_PATTERN)
    ).isEmpty()


def find_malformed_csv(
    spark: SparkSession, paths: Sequence[str], num_fields: int
) -> dict[str, str]:
    """Map each malformed CSV file to an error message, expecting ``num_fields`` per record."""
    schema = build_string_schema(
        [*(f"field_{n}" for n in range(num_fields)), "malformed"]
    )
    options = {
        **CSV_DIALECT,
        **_PERMISSIVE_OPTIONS,
        "multiLine": _has_multiline_records(spark, paths),
    }
    return _collect_malformed_files(
        spark.read.csv(_escape_paths(paths), schema, **options), paths
    )


def find_malformed_json(
    spark: SparkSession, paths: Sequence[str], arrays: bool
) -> dict[str, str]:
    """Map each malformed JSON file to an error message. All files must share one layout."""
    options = _PERMISSIVE_OPTIONS | (_JSON_ARRAY_OPTIONS if arrays else {})
    records_df = spark.read.json(
        _escape_paths(paths), build_string_schema(["field", "malformed"]), **options
    )
    return _collect_malformed_files(records_df, paths)


def _collect_malformed_files(
    records_df: DataFrame, paths: Sequence[str]
) -> dict[str, str]:
    # Spark validates only the selected fields, so the count references all to prevent pruning.
    malformed_df = (
        records_df.filter(isnotnull("malformed"))
        .groupBy("_metadata.file_path")
        .agg(
            F.count(coalesce(*records_df.columns)), F.min(substring("malformed", 1, 80))
        )
    )
    errors = {
        unquote(
            _SCHEME_AND_HOST.sub("", uri)
        ): f"malformed records: {count}; one begins {sample!r}"
        for uri, count, sample in malformed_df.collect()
    }
    return {
        path: error
        for path in paths
        if (error := errors.get(_SCHEME_AND_HOST.sub("", path)))
    }


def is_json_array(spark: SparkSession, path: str) -> bool:
    """Return whether the file's first non-whitespace character opens a JSON array.

    Trying each layout in turn would not work: when Spark reads JSON Lines as a single document,
    it silently keeps only the first object.
    """
    with folders.open_text(spark, path) as file:
        chunks = map(str.lstrip, iter(partial(file.read, 4096), ""))
        return next(filter(None, chunks), "").startswith("[")


def read_json_layout(
    spark: SparkSession, paths: Paths, arrays: bool, schema: Schema = None
) -> DataFrame:
    """Read JSON files as arrays of objects if ``arrays`` is set, otherwise as JSON Lines."""
    options = {"primitivesAsString": True, "mode": "FAILFAST"} | (
        _JSON_ARRAY_OPTIONS if arrays else {}
    )
    return spark.read.json(_escape_paths(paths), schema, **options)


def read_json(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Read a JSON file or folder, detecting each file's layout. Values default to strings."""
    is_array = map_concurrently(
        spark, list_data_files(spark, path), partial(is_json_array, spark)
    )
    layout_dfs = [
        read_json_layout(
            spark, [p for p in is_array if is_array[p] == arrays], arrays, schema
        )
        for arrays in sorted(set(is_array.values()))
    ]
    if not layout_dfs:
        raise ValueError(f"{path} has no files")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        layout_dfs,
    )


def read_parquet(spark: SparkSession, paths: Paths, schema: Schema = None) -> DataFrame:
    """Read Parquet files or folders using ``schema``, or the merged schema of all part files.

    Columns missing from a file are filled with nulls.
    """
    return spark.read.load(_escape_paths(paths), "parquet", schema, mergeSchema=True)


def read_xlsx(
    spark: SparkSession, path: str, schema: Schema = None, table: str = ""
) -> DataFrame:
    """Read the first sheet of each workbook at ``path``, decoding in parallel on the executors.

    Columns are matched by their standardized names for ``table``, regardless of spelling or order.
    Without a schema, the result has the union of all workbooks' columns, as strings. A corrupt
    workbook or a duplicate column name fails the read.
    """
    binary_df = spark.read.load(_escape_paths(path), "binaryFile")
    workbooks_df = binary_df.select(lit("xlsx").alias("format"), "content")
    duplicate_error = when(
        size(array_distinct("names")) < size("names"), "a column name is repeated"
    )
    error = coalesce("error", duplicate_error)

    def decode_and_explode(array_column: str, header_only: bool) -> DataFrame:
        parts_df = decode_files(workbooks_df, header_only)
        standardized_df = parts_df.withColumn(
            "names", standardize_header(col("header"), lit(table))
        )
        validated = when(error.isNull(), col(array_column)).otherwise(
            raise_error(error)
        )
        return standardized_df.select(
            "names", posexplode(validated).alias("at", "item")
        )

    if schema is None:
        positions_df = (
            decode_and_explode("names", header_only=True)
            .groupBy("item")
            .agg(avg("at").alias("at"))
        )
        types = {
            name: "string" for name, _ in positions_df.orderBy("at", "item").collect()
        }
    else:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        types = {field.name: field.dataType.simpleString() for field in fields}
    if not types:
        raise ValueError(f"{path} has no header")

    def extract_cell(name: str) -> Column:
        position = array_position("names", canonical_name(snake_case(name), table))
        return get("item", position.cast("int") - 1).alias(name)

    df = decode_and_explode("records", header_only=False).select(
        *map(extract_cell, types)
    )
    return df if schema is None else clean_values(df, types)


def read_table(spark: SparkSession, paths: Sequence[str], table: str = "") -> DataFrame:
    """Read a table located by :func:`find_tables`, choosing the reader by file extension."""
    if len(paths) != 1:
        raise ValueError(
            f"a table needs exactly one file, found: {', '.join(paths) or 'none'}"
        )
    readers = {"csv": read_csv, "json": read_json, "parquet": read_parquet}
    readers["xlsx"] = partial(read_xlsx, table=table)
    extension = paths[0].rpartition(".")[2].lower()
    if extension not in readers:
        raise ValueError(f"cannot read .{extension} files")
    return readers[extension](spark, paths[0])


def repartition_if_few_splits(df: DataFrame, path: str) -> DataFrame:
    """Repartition data read from ``path`` if it has too few input splits to use the cores.

    Large inputs already have enough splits and tiny ones do not justify a shuffle, so both are
    returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = df.select().rdd.getNumPartitions()
    if 2 * num_splits >= num_cores:
        return df
    num_partitions = min(
        num_cores, folders.get_size_bytes(spark, path) // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_partitions > num_splits else df


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to ``folder/name``, overwriting existing data, and read it back."""
    path = folders.child(folder, name)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return read_parquet(df.sparkSession, path, df.schema)


def write_tables(tables: Tables, folder: str) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with :func:`write_table`."""
    return map_concurrently(
        get_spark_session(tables), tables, lambda t: write_table(tables[t], folder, t)
    )
