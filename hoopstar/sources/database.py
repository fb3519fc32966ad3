"""Load tables into a SQL database over JDBC."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import IntegralType

from hoopstar.functions.names import quoted
from hoopstar.operators.frames import columns_of_type
from hoopstar.runtime.errors import TABLE_FAILURES
from hoopstar.runtime.scratch import is_local, create_scratch_folder, staged

URL_SETTING = "spark.hoopstar.database.url"

_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_MAX_LOAD_ATTEMPTS = 2
_ROWS_PER_CONNECTION = 50_000


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings. ``options``, including user and password, are passed to Spark.

    ``max_columns`` is the database's limit on columns per table.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    max_columns: int = 1_000


def jdbc_replace(
    df: DataFrame, database: DatabaseConfig, table: str, add_columns: bool = False
) -> DataFrame:
    """Overwrite a database table with ``df`` and return a DataFrame that reads it back.

    An existing table is truncated and keeps its schema; columns are matched by name. If it is
    missing columns, this raises without modifying it, or recreates it when ``add_columns`` is set.
    Rows are staged first, so an upstream failure also leaves the table unchanged. A task retried
    after its commit inserts duplicates, so the load is repeated if the row count does not match.
    """
    missing_columns = _find_missing_columns(df, database, table)
    if missing_columns and not add_columns:
        raise ValueError(f"{table} lacks the columns {', '.join(missing_columns)}")

    with staged(df) as staged_df:
        expected_count = staged_df.count()
        predicates = _build_partition_predicates(staged_df, database)
        for _ in range(_MAX_LOAD_ATTEMPTS):
            _write(
                staged_df,
                expected_count,
                database,
                table,
                mode="overwrite",
                truncate=not missing_columns,
            )
            loaded_df = _read(df.sparkSession, database, table, predicates)
            actual_count = loaded_df.count()
            if actual_count == expected_count:
                return loaded_df
    raise ValueError(
        f"{table} holds {actual_count} rows after {expected_count} were loaded"
    )


def jdbc_replace_groups(
    df: DataFrame,
    database: DatabaseConfig,
    table: str,
    key: str,
    key_values: Sequence[int],
) -> bool:
    """Replace the rows whose ``key`` is in ``key_values`` with ``df``, leaving the rest unchanged.

    Returns ``False`` if the table or a column is missing, or if the row count does not match
    after the write. The caller must then reload the whole table.
    """
    spark = df.sparkSession
    if _find_missing_columns(df, database, table) != []:
        return False
    predicate = f"{_quote_identifier(spark, database, key)} IN ({', '.join(f'{n:d}' for n in key_values)})"
    with staged(df) as staged_df:
        expected_count = staged_df.count()
        _execute(spark, database, f"DELETE FROM {table} WHERE {predicate}")
        _write(staged_df, expected_count, database, table, mode="append")
    return _read(spark, database, table, [predicate]).count() == expected_count


def _write(
    df: DataFrame,
    row_count: int,
    database: DatabaseConfig,
    table: str,
    **write_options: object,
) -> None:
    num_partitions = min(database.connections, 1 + row_count // _ROWS_PER_CONNECTION)
    options = {
        "batchsize": 10_000,
        **database.options,
        "url": database.url,
        "dbtable": table,
    }
    df.repartition(num_partitions).write.save(format="jdbc", **options, **write_options)


def _read(
    spark: SparkSession,
    database: DatabaseConfig,
    table: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a table, or only the rows matching ``predicates``, with one connection per predicate."""
    options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **database.options}
    return spark.read.jdbc(
        database.url, table, predicates=predicates, properties=options
    )


def _build_partition_predicates(
    df: DataFrame, database: DatabaseConfig
) -> list[str] | None:
    """Build range predicates that partition ``df`` evenly across connections, despite outliers.

    The boundaries are the quantiles of the integer column with the most distinct quantiles.
    """
    int_columns = columns_of_type(df, IntegralType)
    percentiles = [n / database.connections for n in range(1, database.connections)]
    if not (int_columns and percentiles):
        return None
    quantiles = df.agg(
        *[percentile_approx(quoted(n), percentiles, 100) for n in int_columns]
    ).first()
    candidates = {
        name: sorted(set(values or [])) for name, values in zip(int_columns, quantiles)
    }
    name, bounds = max(candidates.items(), key=lambda candidate: len(candidate[1]))
    if not bounds:
        return None
    column = _quote_identifier(df.sparkSession, database, name)
    between = [
        f"{column} > {low} AND {column} <= {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} <= {bounds[0]} OR {column} IS NULL",
        *between,
        f"{column} > {bounds[-1]}",
    ]


def _quote_identifier(spark: SparkSession, database: DatabaseConfig, name: str) -> str:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(name)


def _execute(spark: SparkSession, database: DatabaseConfig, statement: str) -> None:
    java = spark._jvm.java
    properties = java.util.Properties()
    properties.putAll(dict(database.options))
    with closing(
        java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.createStatement().executeUpdate(statement)


def _find_missing_columns(
    df: DataFrame, database: DatabaseConfig, table: str
) -> list[str] | None:
    """Return the columns of ``df`` missing from the table, or ``None`` if it cannot be read.

    In the latter case, a subsequent load either creates the table or fails with the root cause.
    """
    if not _TABLE_NAME.fullmatch(table):
        raise ValueError(f"{table!r} is not a plain table name")
    try:
        existing_columns = {
            name.lower() for name in _read(df.sparkSession, database, table).columns
        }
    except TABLE_FAILURES:
        return None
    return [name for name in df.columns if name.lower() not in existing_columns]


@contextmanager
def session_database(spark: SparkSession) -> Iterator[DatabaseConfig | None]:
    """Yield the database configured by ``URL_SETTING``.

    If it is unset, yield an embedded database in local mode and ``None`` otherwise.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield DatabaseConfig(url)
    else:
        with embedded_database(spark) if is_local(spark) else nullcontext() as database:
            yield database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[DatabaseConfig]:
    """Yield a new, empty Derby database in scratch space for local experiments and tests.

    It runs inside the driver JVM, so it needs no server. This also restricts it to local mode,
    because executors in other processes cannot open it.
    """
    folder = urlparse(create_scratch_folder(spark, "database"))
    if folder.scheme not in ("", "file"):
        raise ValueError(f"an embedded database cannot be kept on {folder.scheme}")
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", f"{folder.path}/derby.log")
    url = f"jdbc:derby:{folder.path}/data"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield DatabaseConfig(url)
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")
