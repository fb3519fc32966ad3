"""Ingest landing folders: many small raw files in mixed formats, overwritten at any time.

All operations use a DataFrame of file versions, so the listing and file contents stay distributed.
Versions are selected by their metadata, and only the selected ones are decoded.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_replace,
    size,
    substring_index,
    timestamp_add,
    transform,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)

from hoopstar.functions.dates import timestamp_ntz_lit
from hoopstar.functions.names import RAW_SUFFIX, standardize_header, table_name_of
from hoopstar.operators.cleaning import (
    DATE_MARKERS,
    ID_MARKERS,
    clean_values,
    convert,
    drop_empty_rows,
    infer_types_from_names,
)
from hoopstar.operators.frames import create_literal_df
from hoopstar.operators.joins import broadcast_lookup_join
from hoopstar.operators.merge import latest_per_key
from hoopstar.runtime import folders
from hoopstar.runtime.scratch import materialize, staged
from hoopstar.sources.decoding import decode_files
from hoopstar.sources.files import RAW_FORMATS, READABLE_FORMATS, read_parquet

# The file log has a row for every version of every file. Null content marks a deletion.
FILE_LOG_NAME = "landing_files.parquet"
FILE_LOG_SCHEMA = "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary"

FILE_KEY = ["folder", "file_name"]
TARGET_KEY = ["folder", "table_name"]
VERSION_ORDER = ["modified_at", "file_id"]
LOADED = "loaded"

# IDs are small, and broadcasting them avoids shuffling file contents.
MAX_BROADCAST_IDS = 5_000_000

_EPOCH = datetime(1970, 1, 1)


def read_file_log(
    spark: SparkSession, path: str, since: datetime | None = None
) -> DataFrame:
    """Read a file log, optionally only versions modified ``since``, and add ``size_bytes``."""
    versions = read_parquet(spark, path, FILE_LOG_SCHEMA)
    if since is not None:
        versions = versions.filter(col("modified_at") >= timestamp_ntz_lit(since))
    return versions.withColumn("size_bytes", octet_length("content").cast("bigint"))


def scan_folders(
    spark: SparkSession, pattern: str, since: datetime | None = None
) -> DataFrame:
    """Scan a folder or glob into the schema of :func:`read_file_log`, with UTC timestamps.

    Content is read only if it is selected, and never from files modified before ``since``.
    Empty files are included; hidden files are not.
    """
    non_empty_df = spark.read.load(
        pattern, "binaryFile", pathGlobFilter=f"*{RAW_SUFFIX}.*"
    )
    files_df = non_empty_df.unionByName(
        _find_empty_files(non_empty_df), allowMissingColumns=True
    )
    if since is not None:
        files_df = files_df.filter(col("modificationTime") >= since.replace(tzinfo=UTC))
    epoch_micros = unix_micros("modificationTime")
    return files_df.select(
        xxhash64("path", "modificationTime", "length").alias("file_id"),
        regexp_replace("path", "/[^/]*$", "").alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        timestamp_add("microsecond", epoch_micros, timestamp_ntz_lit(_EPOCH)).alias(
            "modified_at"
        ),
        "content",
        col("length").alias("size_bytes"),
    )


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which a ``binaryFile`` scan lists but emits no rows for."""
    spark = scan_df.sparkSession
    paths = [(unquote(uri).replace(":///", ":/", 1),) for uri in scan_df.inputFiles()]
    skipped = (
        create_literal_df(spark, paths, "path string")
        .join(scan_df, "path", "anti")
        .collect()
    )
    empty_paths = [
        path for (path,) in skipped if folders.get_size_bytes(spark, path) == 0
    ]
    rows = [(path, folders.modified_at(spark, path), 0, b"") for path in empty_paths]
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return create_literal_df(spark, rows, schema)


def read_landing(
    spark: SparkSession, landing_dir: str, since: datetime | None = None
) -> DataFrame:
    """Read the file log in ``landing_dir`` if it exists; otherwise scan that folder or glob."""
    log_path = folders.join(landing_dir, FILE_LOG_NAME)
    if folders.exists(spark, log_path):
        return read_file_log(spark, log_path, since)
    return scan_folders(spark, landing_dir, since)


def raw_versions(
    versions: DataFrame, formats: Sequence[str] = RAW_FORMATS
) -> DataFrame:
    """Filter to versions of top-level raw files and add ``table_name`` and ``format``."""
    name = col("file_name")
    is_raw = name.rlike(rf"\A[^/]*{RAW_SUFFIX}\.(?:{'|'.join(formats)})\z")
    return versions.filter(is_raw).withColumns(
        {"table_name": table_name_of(name), "format": substring_index(name, ".", -1)}
    )


def discover_files(versions: DataFrame) -> DataFrame:
    """Return metadata for the latest version of each raw file, excluding deleted files."""
    metadata_df = raw_versions(versions).select(
        *FILE_KEY, "table_name", "format", "file_id", "modified_at", "size_bytes"
    )
    return latest_per_key(metadata_df, FILE_KEY, VERSION_ORDER).filter(
        isnotnull("size_bytes")
    )


def filter_versions_by_id(versions: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the raw versions whose ``file_id`` is in ``selected_df``, excluding deletions.

    Up to ``MAX_BROADCAST_IDS`` IDs are broadcast, so file contents are filtered without a shuffle.
    Contents are shuffled only above that threshold.
    """
    ids_df = materialize(selected_df.select("file_id"))
    ids_df = broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df
    return (
        raw_versions(versions)
        .filter(isnotnull("content"))
        .join(ids_df, "file_id", "semi")
    )


def load_files(files_df: DataFrame) -> DataFrame:
    """Decode files into parts with standardized ``columns``, ``status`` and non-empty ``records``.

    The status is ``unsupported``, ``unreadable``, ``column_clash`` or ``loaded``.
    """
    columns = standardize_header(col("header"), col("table_name"))
    is_time = transform("header", lambda name: array_contains("time_columns", name))
    status = (
        when(~col("format").isin(*READABLE_FORMATS), "unsupported")
        .when(isnotnull("error"), "unreadable")
        .when(size(array_distinct("columns")) < size("columns"), "column_clash")
        .otherwise(LOADED)
    )
    records = F.filter("records", lambda cells: exists(cells, isnotnull))
    return (
        decode_files(files_df)
        .withColumn("columns", columns)
        .withColumns({"status": status, "records": records, "is_time": is_time})
        .withColumn("record_count", size("records"))
        .drop("header", "time_columns")
    )


@contextmanager
def current_files(versions: DataFrame) -> Iterator[DataFrame]:
    """Run :func:`load_files` on the current files and stage the result for reuse across actions.

    Versions are selected by name, timestamp and ID alone, so only one scan reads file contents.
    """
    metadata_df = raw_versions(versions).select(*FILE_KEY, *VERSION_ORDER)
    latest_df = filter_versions_by_id(
        versions, latest_per_key(metadata_df, FILE_KEY, VERSION_ORDER)
    )
    with staged(load_files(latest_df)) as parts_df:
        yield mark_name_clashes(parts_df, TARGET_KEY)


def mark_name_clashes(files_df: DataFrame, target_key: Sequence[str]) -> DataFrame:
    """Set the status to ``name_clash`` for all files that share a ``target_key``.

    All of them are flagged because the intended source file is ambiguous.
    """
    has_multiple_files = (F.min("file_id") < F.max("file_id")).alias("clash")
    clashes_df = files_df.groupBy(*target_key).agg(has_multiple_files).filter("clash")
    status = when(col("clash"), "name_clash").otherwise(col("status"))
    return (
        broadcast_lookup_join(files_df, clashes_df, target_key)
        .withColumn("status", status)
        .drop("clash")
    )


def load_report(parts_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per file with its status, error and, if loaded, row and column counts."""
    is_loaded = col("status") == LOADED
    return parts_df.groupBy(
        "file_id", *FILE_KEY, "table_name", "status", "error", *extra_columns
    ).agg(
        F.sum(when(is_loaded, col("record_count"))).alias("row_count"),
        F.max(when(is_loaded, size("columns"))).alias("column_count"),
    )


def _infer_cell_type(name: Column, is_time: Column) -> Column:
    return (
        when(name.rlike("|".join(ID_MARKERS)), "bigint")
        .when(name.rlike("|".join(DATE_MARKERS)) & ~is_time, "timestamp_ntz")
        .otherwise("string")
    )


def _clean_cell(cell: Column, data_type: Column) -> Column:
    cleaned = when(data_type == "string", convert(cell, "string", "string"))
    for target_type in ("bigint", "timestamp_ntz"):
        cleaned = cleaned.when(
            data_type == target_type,
            convert(cell, "string", target_type).cast("string"),
        )
    return cleaned


def explode_records(parts_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per loaded record, as a map from column name to cleaned string value.

    A map accommodates schema drift between files. Strings are trimmed, IDs are normalized to
    integers and dates to ISO timestamps, and invalid values become null. Native timestamp columns
    are not re-parsed and keep their fractional seconds.
    """
    metadata_columns = ["file_id", *FILE_KEY, "table_name", *extra_columns]
    exploded_df = (
        parts_df.filter(col("status") == LOADED)
        .withColumn("types", zip_with("columns", "is_time", _infer_cell_type))
        .select(
            *metadata_columns, "columns", "types", explode("records").alias("cells")
        )
    )
    cells = zip_with("cells", "types", _clean_cell)
    return exploded_df.select(
        *metadata_columns, map_from_arrays("columns", cells).alias("record")
    )


def flatten_records(
    records_df: DataFrame, names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Flatten the ``record`` map into the columns ``names``, placed after the ``keep`` columns.

    Missing keys become null. ID and date columns are cast to their types; the rest stay strings.
    """
    types = infer_types_from_names(names)
    cells = [
        try_element_at("record", lit(n)).try_cast(types.get(n, "string")) for n in names
    ]
    return records_df.select(
        *keep, *[cell.alias(name) for cell, name in zip(cells, names)]
    )


def decode_for_layout(files_df: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Decode files for :func:`to_typed_rows`.

    JSON values must match the layout's types, and CSV files must match its field count.
    """
    json_types = {"string": str, "int": int, "bigint": int}
    expected_types = {
        name: json_types[dtype] for name, dtype in layout.items() if dtype in json_types
    }
    field_count_mismatch = (col("format") == "csv") & (size("header") != len(layout))
    error = coalesce(
        "error",
        when(field_count_mismatch, f"the file does not have {len(layout)} fields"),
    )
    return decode_files(files_df, json_types=expected_types).withColumn("error", error)


def to_typed_rows(
    parts_df: DataFrame, layout: Mapping[str, str], by_position: bool
) -> DataFrame:
    """Convert decoded records to typed rows with a leading ``file_id``. Strings are unchanged.

    Columns are matched by name or, for formats with unreliable headers, ``by_position``, in which
    case empty cells become null. Records that are empty in every layout column are dropped.
    """
    valid_df = parts_df.filter(isnull("error"))
    exploded_df = valid_df.select(
        "file_id", "header", explode("records").alias("cells")
    )
    if by_position:
        cells = [nullif(get("cells", i), lit("")) for i in range(len(layout))]
    else:
        cells = [
            get("cells", array_position("header", n).cast("int") - 1) for n in layout
        ]
    raw_df = exploded_df.select(
        "file_id", *[cell.alias(name) for cell, name in zip(cells, layout)]
    )
    string_columns = [
        name for name, data_type in layout.items() if data_type == "string"
    ]
    return clean_values(
        drop_empty_rows(raw_df, list(layout)), layout, skip=string_columns
    )
