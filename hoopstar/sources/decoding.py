"""Decode file contents from a binary column into records of string cells.

Spark's readers take paths, require one schema for all files and cannot reject an individual file,
and ``from_json`` accepts trailing garbage. This step therefore runs Python on the executors, in
Arrow batches. Column naming, cleaning, casting and counting are left to Spark expressions.
"""

import csv
import io
import json
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hoopstar.sources import workbook

# Pickle the decoders by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(workbook)

RECORDS_PER_PART = 2_000
_BYTES_PER_BATCH = 16 * 2**20

_CELLS_TYPE = pa.list_(pa.string())
_DECODED_SCHEMA = pa.schema(
    {
        "header": _CELLS_TYPE,
        "time_columns": _CELLS_TYPE,
        "records": pa.list_(_CELLS_TYPE),
        "error": pa.string(),
    }
)

# A carriage return without a following newline is data. Mask it during CSV parsing with a
# surrogate code point, which cannot occur in valid UTF-8.
_LONE_RETURN = re.compile("\r(?!\n)")
_MASKED_RETURN = "\ud800"


def decode_files(
    files_df: DataFrame,
    header_only: bool = False,
    json_types: Mapping[str, type] | None = None,
) -> DataFrame:
    """Replace each file's ``content`` with its decoded ``header``, ``records`` and ``error``.

    ``format`` selects the decoder, and all other columns are preserved. A large file is split into
    multiple rows (parts), each with a chunk of its records. A file with any parse error yields one
    row with the error, no records, and its header if readable. JSON values that do not match their
    key's type in ``json_types`` become null. ``time_columns`` lists the native timestamp columns,
    whose values keep full precision and are converted to UTC if timezone-aware.
    """
    decoders = {
        "csv": _decode_csv_rows,
        "json": partial(_decode_json_rows, types=dict(json_types or {})),
        "parquet": _decode_parquet_table,
        "xlsx": workbook.first_sheet_rows,
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending, pending_bytes = [], 0
            for row_index, (file_format, content) in enumerate(
                zip(batch["format"], batch["content"])
            ):
                decoder = decoders.get(file_format.as_py(), _raise_unsupported_format)
                for *header_info, records, error in _decode(
                    decoder, content.as_py(), header_only
                ):
                    pending.append((row_index, *header_info, records, error))
                    pending_bytes += records.nbytes
                    if pending_bytes >= _BYTES_PER_BATCH:
                        yield _to_record_batch(batch, pending)
                        pending, pending_bytes = [], 0
            if pending:
                yield _to_record_batch(batch, pending)

    fields = [*files_df.drop("content").schema, *from_arrow_schema(_DECODED_SCHEMA)]
    return files_df.mapInArrow(decode_batches, StructType(fields))


def _decode(
    decoder: Callable[[bytes], Iterator[list] | pa.Table],
    content: bytes | None,
    header_only: bool,
) -> list[tuple[list | None, list, pa.Array, str | None]]:
    """Decode one file into parts eagerly, so a malformed file never yields partial records."""
    header, time_columns, empty_records = None, [], pa.array([], _CELLS_TYPE)
    try:
        if not content:
            raise ValueError("the file is empty")
        rows = decoder(content)
        if isinstance(rows, pa.Table):
            header = rows.column_names
            time_columns = [
                field.name for field in rows.schema if pa.types.is_timestamp(field.type)
            ]
            parts = map(_columns_to_records, rows.to_batches(RECORDS_PER_PART))
        else:
            if decoder is not _decode_csv_rows:
                rows = ([_as_text(value) for value in row] for row in rows)
            header = next(rows)
            chunks = iter(lambda: list(islice(rows, RECORDS_PER_PART)), [])
            parts = (pa.array(records, _CELLS_TYPE) for records in chunks)
        parts = [] if header_only else list(parts)
        return [
            (header, time_columns, records, None)
            for records in parts or [empty_records]
        ]
    except MemoryError:
        raise
    except Exception as error:
        return [
            (
                header,
                time_columns,
                empty_records,
                ascii(f"{type(error).__name__}: {error}")[1:-1],
            )
        ]


def _to_record_batch(input_batch: pa.RecordBatch, parts: list[tuple]) -> pa.RecordBatch:
    row_indices, headers, time_columns, records, errors = zip(*parts)
    offsets = [0, *accumulate(map(len, records))]
    columns = [
        pa.array(headers, _CELLS_TYPE),
        pa.array(time_columns, _CELLS_TYPE),
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(records)),
        pa.array(errors, pa.string()),
    ]
    metadata = input_batch.drop_columns("content").take(list(row_indices))
    return pa.record_batch(
        [*metadata.columns, *columns], [*metadata.column_names, *_DECODED_SCHEMA.names]
    )


def _raise_unsupported_format(content: bytes) -> Iterator[list]:
    raise ValueError("this format cannot be read")


def _decode_csv_rows(content: bytes) -> Iterator[list]:
    csv.field_size_limit(2**31 - 1)
    # Invalid UTF-8 anywhere in the file fails here, so no header is returned either.
    text, masked_count = _LONE_RETURN.subn(_MASKED_RETURN, content.decode("utf-8-sig"))
    rows = filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
    if masked_count:
        rows = ([field.replace(_MASKED_RETURN, "\r") for field in row] for row in rows)
    header = next(rows, None)
    if header is None:
        raise ValueError("there is no header")
    yield header
    for record_number, row in enumerate(rows, 1):
        if len(row) != len(header):
            raise ValueError(
                f"record {record_number} has {len(row)} fields, the header {len(header)}"
            )
        yield [field or None for field in row]


def _decode_json_rows(content: bytes, types: Mapping[str, type]) -> Iterator[list]:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def matches_type(value: object, expected_type: type) -> bool:
        return type(value) is expected_type and (
            expected_type is not int or -(2**63) <= value < 2**63
        )

    parse = json.JSONDecoder(parse_float=Decimal, parse_constant=reject_constant).decode
    text = content.decode("utf-8-sig")
    if text.lstrip().startswith("["):
        records = parse(text)
    else:
        records = [parse(line) for line in text.split("\n") if line.strip()]
    if not all(isinstance(record, dict) for record in records):
        raise ValueError("a record is not an object")
    keys = list(dict.fromkeys(key for record in records for key in record))
    yield keys
    for record in records:
        record.update(
            {
                key: None
                for key, dtype in types.items()
                if not matches_type(record.get(key), dtype)
            }
        )
        yield [record.get(key) for key in keys]


def _decode_parquet_table(content: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)


def _columns_to_records(columns: pa.RecordBatch) -> pa.Array:
    """Transpose typed columns into records of string cells, staying in Arrow."""
    num_rows, num_columns = columns.shape
    cells = pa.concat_arrays([_column_as_text(column) for column in columns.columns])
    row_major_indices = (
        np.arange(num_rows * num_columns)
        .reshape(num_columns, num_rows)
        .ravel(order="F")
    )
    offsets = np.arange(0, num_rows * num_columns + 1, num_columns, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, cells.take(row_major_indices))


def _column_as_text(column: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(column.type):
        full_precision = column.cast(pa.timestamp(column.type.unit)).cast(pa.string())
        return pc.replace_substring_regex(full_precision, r"\.0+$", "")
    try:
        return column.cast(pa.string())
    except (pa.ArrowNotImplementedError, pa.ArrowInvalid):
        # Arrow cannot cast nested values or non-UTF-8 bytes to string.
        return pa.array(map(_as_text, column.to_pylist()), pa.string())


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        # JSON can contain unpaired surrogates, which UTF-8 cannot encode.
        return value if value.isascii() else value.encode(errors="replace").decode()
    if isinstance(value, bytes):
        return value.decode(errors="backslashreplace")
    return (
        json.dumps(value, default=str)
        if isinstance(value, (bool, list, dict))
        else str(value)
    )
