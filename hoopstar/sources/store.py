"""Parquet tables that a job commits together atomically.

A Parquet folder cannot be overwritten while it is being read, and a job that fails between two
writes leaves its tables inconsistent. So every write goes to a new folder, and a small JSON
manifest, written last, records each table's folders and the job's progress. After a failure the
previous manifest is still valid, and the job resumes from it.

Upserts are merge-on-read: only changed rows are written, and readers apply them with an anti join.
A table is rewritten after ``MAX_CHANGES`` merges, and small folders are compacted after as many
appends. A store supports one writer at a time. Nothing is ever deleted, so a reader keeps the
snapshot that it opened.
"""

import bisect
import itertools
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, isnull, lit
from pyspark.sql.types import StructType

from hoopstar.operators.frames import Tables, create_literal_df
from hoopstar.operators.joins import Columns, as_list
from hoopstar.operators.keys import require_unique, validate_pk
from hoopstar.operators.merge import latest_per_key, merge_groups, merge_upsert
from hoopstar.runtime import folders
from hoopstar.runtime.threads import map_concurrently

MAX_CHANGES = 16

_MANIFESTS = "_manifests"


class Part(NamedTuple):
    """The schema and paths of written rows, and their validated unique key, if any."""

    schema: dict
    paths: list[str]
    unique_by: Sequence[str] = ()

    def without(self, *columns: str) -> "Part":
        """Return a part over the same files with ``columns`` dropped from its schema."""
        fields = [
            field for field in self.schema["fields"] if field["name"] not in columns
        ]
        return self._replace(schema={**self.schema, "fields": fields})


class _ManifestEntry(NamedTuple):
    """A manifest entry. The rows in ``changes`` replace earlier rows that have the same key."""

    schema: dict
    paths: list[str]
    changes: Sequence[str] = ()
    key: Sequence[str] = ()
    one_row_per_key: bool = False


class StoreSnapshot:
    """A point-in-time view of a store's tables. Iterating yields the table names."""

    def __init__(
        self, spark: SparkSession, root: str, tables: dict, sequence: Iterator[int]
    ):
        self.spark = spark
        self.root = root
        self._tables: dict[str, _ManifestEntry] = tables
        self._sequence = sequence

    def __iter__(self) -> Iterator[str]:
        return iter(list(self._tables))

    def read(self, name: str) -> DataFrame:
        """Read a table with its changes applied."""
        schema, paths, changes, key, one_row_per_key = self._tables[name]
        df = self._scan(schema, paths)
        if changes and one_row_per_key:
            latest_df = latest_per_key(self._scan(schema, changes), key, "_sequence")
            df = merge_upsert(df, latest_df, key)
        elif changes:
            merged_df = merge_groups(df, self._scan(schema, changes), key, "_sequence")
            df = merged_df.filter(isnull("_placeholder"))
        return df.drop("_sequence", "_placeholder")

    def read_part(self, part: Part) -> DataFrame:
        """Read the rows of a single write."""
        return self._scan(part.schema, part.paths).drop("_sequence", "_placeholder")

    def write_ahead(
        self,
        name: str,
        rows: DataFrame,
        by: str,
        batch_ids: Sequence[int],
        key: Columns = (),
    ) -> dict[int, Part]:
        """Stage rows for several tables or transactions in one job, and return a part per batch.

        The partition column ``by`` assigns each row to one of ``batch_ids`` and is dropped from
        the parts. Batches for the same table must be committed in ``batch_ids`` order. Pass a
        merge ``key`` to validate it for all batches at once.
        """
        map_args = [
            lit(n) for batch_id in batch_ids for n in (batch_id, next(self._sequence))
        ]
        sequence = create_map(*map_args)[col(by)].cast("long")
        path = self._write(name, rows.withColumn("_sequence", sequence), [by])
        staged_part = Part(rows.schema.jsonValue(), [path])
        if (
            key
            and validate_pk(self.read_part(staged_part), [by, *as_list(key)])
            .first()
            .passed
        ):
            staged_part = staged_part._replace(unique_by=as_list(key))
        written_partitions = folders.list_names(
            self.spark, folders.join(self.root, path)
        )

        def get_part(partition: str) -> Part:
            paths = [f"{path}/{partition}"] if partition in written_partitions else []
            return staged_part.without(by)._replace(paths=paths)

        return {batch_id: get_part(f"{by}={batch_id}") for batch_id in batch_ids}

    def _scan(self, schema: dict, paths: Sequence[str]) -> DataFrame:
        read_schema = (
            StructType.fromJson(schema)
            .add("_sequence", "long")
            .add("_placeholder", "boolean")
        )
        if not paths:
            return create_literal_df(self.spark, [], read_schema)
        root = folders.escape_glob(self.root)
        return self.spark.read.schema(read_schema).parquet(
            *[folders.join(root, p) for p in paths]
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        path = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(folders.join(self.root, path), partitionBy=partition_by)
        return path


class Transaction(StoreSnapshot):
    """Writes that commit atomically. Different tables may be written from different threads.

    :meth:`replace`, :meth:`append` and :meth:`merge` take a DataFrame or an already written part,
    and return the part. :meth:`read` sees the transaction's uncommitted writes.
    """

    def replace(self, name: str, rows: DataFrame | Part) -> Part:
        """Overwrite the table with ``rows``."""
        part = self._as_part(name, rows)
        self._tables[name] = _ManifestEntry(part.schema, part.paths)
        return part

    def replace_all(self, tables: Tables) -> dict[str, DataFrame]:
        """:meth:`replace` several tables concurrently, and read them back."""
        map_concurrently(
            self.spark, tables, lambda name: self.replace(name, tables[name])
        )
        return {name: self.read(name) for name in tables}

    def append(self, name: str, rows: DataFrame | Part) -> Part:
        """Append rows to a table, creating it if it does not exist."""
        part = self._as_part(name, rows)
        table = self._table_for(name, part, [], one_row_per_key=False)
        paths = [*table.paths, *part.paths]
        if len(paths) > MAX_CHANGES:
            # Limit write amplification: compact a folder once the later ones add up to its size.
            sizes = [
                folders.get_size_bytes(self.spark, folders.join(self.root, path))
                for path in paths
            ]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
            )
            paths[start:] = [self._write(name, self._scan(table.schema, paths[start:]))]
        self._tables[name] = table._replace(paths=paths)
        return part

    def merge(self, name: str, rows: DataFrame | Part, key: Columns) -> Part:
        """Upsert rows by ``key``. Raises on duplicate or null keys."""
        part = self._as_part(name, rows)
        if part.unique_by != as_list(key):
            require_unique(self.read_part(part), key)
        self._add_change(name, part, as_list(key), one_row_per_key=True)
        return part

    def replace_groups(
        self, name: str, rows: DataFrame, key: Columns, groups: DataFrame | None = None
    ) -> None:
        """Replace all rows for each key in ``rows``, and delete keys found only in ``groups``."""
        if groups is not None and name in self:
            tombstones_df = groups.select(
                *as_list(key), lit(True).alias("_placeholder")
            )
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        part = self._as_part(name, rows).without("_placeholder")
        self._add_change(name, part, as_list(key), one_row_per_key=False)

    def _as_part(self, name: str, rows: DataFrame | Part) -> Part:
        if isinstance(rows, Part):
            return rows
        sequenced_df = rows.selectExpr("*", f"{next(self._sequence)}L AS _sequence")
        return Part(rows.schema.jsonValue(), [self._write(name, sequenced_df)])

    def _add_change(
        self, name: str, part: Part, key: list[str], one_row_per_key: bool
    ) -> None:
        if name not in self:
            self.replace(name, part)
            return
        table = self._table_for(name, part, key, one_row_per_key)
        self._tables[name] = table._replace(changes=[*table.changes, *part.paths])
        if len(self._tables[name].changes) >= MAX_CHANGES:
            self.replace(name, self.read(name))

    def _table_for(
        self, name: str, part: Part, key: list[str], one_row_per_key: bool
    ) -> _ManifestEntry:
        table = self._tables.get(name, _ManifestEntry(part.schema, []))
        existing_types, incoming_types = (
            {
                field.name: field.dataType.simpleString()
                for field in StructType.fromJson(schema)
            }
            for schema in (table.schema, part.schema)
        )
        if incoming_types != existing_types:
            raise ValueError(
                f"{name} has the columns {existing_types}, not {incoming_types}"
            )
        if table.changes and (table.key, table.one_row_per_key) != (
            key,
            one_row_per_key,
        ):
            raise ValueError(
                f"{name} is kept up to date in another way or by another key"
            )
        return table._replace(key=key, one_row_per_key=one_row_per_key)


class TableStore(StoreSnapshot):
    """The latest committed version of the tables in the folder ``root``.

    ``progress`` is the JSON value recorded by the last transaction, or ``None``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._manifests = folders.join(root, _MANIFESTS)
        manifest = {"version": 0, "progress": None, "sequence": 0, "tables": {}}
        if latest := _latest_version(spark, self._manifests):
            manifest = folders.read_json(
                spark, folders.join(self._manifests, _manifest_file_name(latest))
            )
        tables = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        super().__init__(
            spark, str(root), tables, itertools.count(manifest["sequence"])
        )
        self.version = manifest["version"]
        self.progress = manifest["progress"]

    @contextmanager
    def transaction(self, progress: object = None) -> Iterator[Transaction]:
        """Commit the block's writes, and ``progress`` if given, unless the block raises."""
        tx = Transaction(self.spark, self.root, dict(self._tables), self._sequence)
        yield tx
        version = self.version + 1
        progress = self.progress if progress is None else progress
        manifest = {
            "version": version,
            "progress": progress,
            "sequence": next(self._sequence),
            "tables": {name: table._asdict() for name, table in tx._tables.items()},
        }
        folders.create_file(
            self.spark,
            self._manifests,
            _manifest_file_name(version),
            json.dumps(manifest),
        )
        self.version, self.progress, self._tables = version, progress, tx._tables

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self:
            self.read(name).createOrReplaceTempView(name)

    def compact(self) -> None:
        """Rewrite every table as one folder."""
        with self.transaction() as tx:
            tx.replace_all({name: self.read(name) for name in self})

    def superseded_folders(self) -> list[str]:
        """List the folders that this version does not reference, for a retention job to remove."""
        tables = self._tables.values()
        in_use = {
            path.split("/")[1]
            for table in tables
            for path in (*table.paths, *table.changes)
        }
        return [
            folders.join(self.root, name, folder)
            for name in self
            for folder in folders.list_names(self.spark, folders.join(self.root, name))
            if folder not in in_use
        ]


def _manifest_file_name(version: int) -> str:
    return f"{version:012}.json"


def _latest_version(spark: SparkSession, manifests: str) -> int:
    """Find the latest version by exponential search, without listing all manifests.

    This relies on versions being consecutive, starting at 1.
    """

    def is_missing(version: int) -> bool:
        return not folders.exists(
            spark, folders.join(manifests, _manifest_file_name(version))
        )

    upper_bound = next(2**power for power in itertools.count() if is_missing(2**power))
    return (
        bisect.bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
        )
        - 1
    )
