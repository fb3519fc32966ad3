"""Input table discovery and loading for jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopstar import league
from hoopstar.operators.cleaning import DEFAULT_PARSE_OPTIONS, ParseOptions
from hoopstar.plans.curation import (
    curate,
    declared_types,
    apply_declared_layout,
    infer_undeclared_types,
)
from hoopstar.runtime import folders
from hoopstar.runtime.scratch import materialize
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources.exports import find_exports, load_export, read_source_parquet
from hoopstar.sources.files import (
    find_tables,
    fingerprint,
    read_parquet,
    read_table,
    repartition_if_few_splits,
)


def _is_parquet(paths: Sequence[str]) -> bool:
    return all(path.endswith(".parquet") for path in paths)


def _read_raw(spark: SparkSession, table: str, paths: Sequence[str]) -> DataFrame:
    return apply_declared_layout(read_table(spark, paths, table), table)


def curate_file(
    spark: SparkSession,
    table: str,
    paths: Sequence[str],
    parse_options: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> DataFrame:
    """Read and curate a raw table in any format. Intended for jobs that use all of its columns."""
    raw_df = _read_raw(spark, table, paths)
    inferred_types = (
        {}
        if _is_parquet(paths)
        else infer_undeclared_types(raw_df, table, parse_options)
    )
    return curate(
        repartition_if_few_splits(raw_df, paths[0]),
        table,
        more_types=inferred_types,
        spelling=parse_options,
    )


def load_auxiliary_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read and clean ``<table>.parquet`` (revisions or legacy ids) stored next to the raw files."""
    raw_df = read_parquet(
        spark, folders.join(folder, f"{table}.parquet"), league.get_schema_ddl(table)
    )
    return curate(raw_df, table, keep_empty_rows=True)


class InputFolder:
    """Reads a folder's tables by name, using ``_final`` exports or else curating the raw files.

    This lets every job run either after the batch job or directly on the raw zone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._exports = find_exports(spark, folder)
        self._raw_files = find_tables(spark, folder)
        self._opened: dict[str, DataFrame] = {}
        self.names = sorted({*self._exports, *self._raw_files})

    def curated(self, table: str) -> DataFrame:
        """Return a curated table."""
        return self._read(table, keep_empty_rows=False)

    def cleaned(self, table: str) -> DataFrame:
        """Return a curated table that may still have all-null rows, which allows column pruning."""
        return self._read(table, keep_empty_rows=True)

    def all_curated(self, tables: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Load curated tables concurrently, defaulting to all tables in the folder."""
        return map_concurrently(self._spark, tables or self.names, self.curated)

    def fingerprint(self, tables: Sequence[str]) -> int:
        """Return a fingerprint of the tables' files for change detection."""
        exports = [self._exports[table] for table in tables if table in self._exports]
        raw_files = [
            path for table in tables for path in self._raw_files.get(table, [])
        ]
        return fingerprint(self._spark, exports + raw_files)

    def _read(self, table: str, keep_empty_rows: bool) -> DataFrame:
        if table not in self.names:
            raise FileNotFoundError(f"{self._folder} has no file for the table {table}")
        is_raw_parquet = table not in self._exports and _is_parquet(
            self._raw_files[table]
        )
        if table not in self._opened:
            self._opened[table] = (
                self._scan(table) if is_raw_parquet else self._parse(table)
            )
        df = self._opened[table]
        return curate(df, table, keep_empty_rows) if is_raw_parquet else df

    def _scan(self, table: str) -> DataFrame:
        return _read_raw(self._spark, table, self._raw_files[table])

    def _parse(self, table: str) -> DataFrame:
        """Load a table, materializing text formats as scratch Parquet so they are parsed once."""
        if table not in self._exports:
            return materialize(curate_file(self._spark, table, self._raw_files[table]))
        if (
            source_df := read_source_parquet(self._spark, self._exports[table])
        ) is not None:
            return source_df
        return materialize(
            load_export(self._spark, self._exports[table], declared_types(table))
        )
