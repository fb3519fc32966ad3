"""Ingest a batch of files into one curated table, using each file's own header or layout.

Files are grouped by layout and read with Spark's native readers, regardless of size. A single
validation pass finds all text files with malformed records. If the rest of a group still fails
to load, it is bisected recursively to isolate the bad files.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopstar.operators.frames import create_literal_df, union_all
from hoopstar.runtime.errors import TABLE_FAILURES, describe, is_bad_input
from hoopstar.runtime.scratch import staged
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources import files

ARRIVING_FORMATS = ("csv", "json", "parquet")

# Conforms a DataFrame to the common schema, given its source file format.
TransformFn = Callable[[DataFrame, str], DataFrame]

_EXTENSION = re.compile(rf".*\.({'|'.join(ARRIVING_FORMATS)})(?:/|$)", re.DOTALL)


class IngestResult(NamedTuple):
    """Rows from valid files with their ``format``, and each bad ``file`` with its ``reason``."""

    rows: DataFrame | None
    bad_files: DataFrame | None


class _FileLayout(NamedTuple):
    format: str
    header: tuple[str, ...] = ()


@contextmanager
def read_arrivals(
    spark: SparkSession,
    paths: Sequence[str],
    shape: TransformFn,
    thorough: bool = True,
) -> Iterator[IngestResult]:
    """Read files and yield an :class:`IngestResult` that is valid within the ``with`` block.

    ``shape`` conforms each file group to a common schema. A partially corrupt file is rejected
    entirely. Each result field is ``None`` if no files fall into it. Text formats are parsed once
    and staged in scratch space. Parquet is read in place, and only its footers are validated up
    front unless ``thorough`` is true.
    """
    errors_by_path: dict[str, str] = {}

    def try_detect_layout(path: str) -> _FileLayout | None:
        try:
            return _detect_file_layout(spark, path)
        except ValueError as error:
            errors_by_path[path] = describe(error)
            return None

    def read_or_bisect(kind: _FileLayout, group: list[str]) -> list[DataFrame]:
        try:
            df = shape(_scan(spark, kind, group), kind.format)
            df = df.withColumn("format", lit(kind.format))
            if kind.format != "parquet":
                return [stack.enter_context(staged(df))]
            if thorough:
                df.write.save(format="noop", mode="overwrite")
            return [df]
        except TABLE_FAILURES as error:
            if mid := len(group) // 2:
                return read_or_bisect(kind, group[:mid]) + read_or_bisect(
                    kind, group[mid:]
                )
            if not is_bad_input(error):
                raise
            errors_by_path[group[0]] = describe(error)
            return []

    def read_well_formed(kind: _FileLayout) -> list[DataFrame]:
        malformed = _find_malformed_files(spark, kind, paths_by_layout[kind])
        errors_by_path.update(malformed)
        remaining_paths = [
            path for path in paths_by_layout[kind] if path not in malformed
        ]
        return read_or_bisect(kind, remaining_paths) if remaining_paths else []

    paths_by_layout = defaultdict(list)
    for path, kind in map_concurrently(spark, paths, try_detect_layout).items():
        if kind:
            paths_by_layout[kind].append(path)
    with ExitStack() as stack:
        dfs = sum(
            map_concurrently(spark, paths_by_layout, read_well_formed).values(), []
        )
        bad_files = create_literal_df(
            spark, errors_by_path.items(), "file string, reason string"
        )
        yield IngestResult(
            union_all(dfs) if dfs else None, bad_files if errors_by_path else None
        )


def _detect_file_layout(spark: SparkSession, path: str) -> _FileLayout:
    match _EXTENSION.match(path)[1]:
        case "csv":
            return _FileLayout("csv", files.read_csv_header(spark, path))
        case "json":
            return _FileLayout(
                "json_array" if files.is_json_array(spark, path) else "json_lines"
            )
    return _FileLayout("parquet")


def _find_malformed_files(
    spark: SparkSession, kind: _FileLayout, paths: list[str]
) -> dict[str, str]:
    """Return the error for each malformed text file, keyed by path.

    The result is empty if any file cannot be opened; bisecting the group isolates that file later.
    """
    if kind.format == "parquet":
        return {}
    try:
        if kind.format == "csv":
            return files.find_malformed_csv(spark, paths, len(kind.header))
        return files.find_malformed_json(
            spark, paths, arrays=kind.format == "json_array"
        )
    except TABLE_FAILURES as error:
        if not is_bad_input(error):
            raise
        return {}


def _scan(spark: SparkSession, kind: _FileLayout, paths: list[str]) -> DataFrame:
    match kind.format:
        case "csv":
            return files.read_csv(spark, paths, files.build_string_schema(kind.header))
        case "parquet":
            return files.read_parquet(spark, paths)
    return files.read_json_layout(spark, paths, arrays=kind.format == "json_array")
