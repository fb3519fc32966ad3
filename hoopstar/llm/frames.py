"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopstar.llm.arrays import changes, lengths_to_offsets

# Process text in slices of about this size to limit memory use per task.
SLICE_BYTES = 1 << 20

_MAX_PARTITIONS = 2**31 - 1
_HASH_BUCKETS = 1 << 53


def slice_by_size(sizes: pa.Array, limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        changes(lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit)
    )
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a text column on row boundaries into slices of about ``slice_bytes``."""
    return slice_by_size(pc.binary_length(texts), slice_bytes)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_text_results(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    ddl: str,
    *extra_cols: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of text and add its output columns, without a shuffle.

    Only ``text`` and ``extra_cols`` leave the JVM, and they are passed in that order. Null text
    becomes an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def batch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for rows in slice_texts(inputs[0], slice_bytes):
                columns = batch_fn(*(column[rows] for column in inputs))
                yield pa.record_batch(list(columns), schema=schema).to_struct_array()

    struct_col = unique_column_name(docs, "results")
    udf_result = batch_udf(struct(sanitized_text().alias("text"), *extra_cols))
    # Wrap the UDF in explode() so that filtering on a result column does not evaluate it twice.
    computed = docs.select("*", explode(array(udf_result)).alias(struct_col))
    return computed.drop(*schema.names).select("*", f"{struct_col}.*").drop(struct_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregated join input so that AQE can split the other side's skewed partitions.

    Spark only splits a skewed join if both sides are shuffled for it, and it does not reshuffle an
    aggregate already partitioned by the join key. Coalescing discards that partitioning metadata.
    """
    return aggregated.coalesce(_MAX_PARTITIONS)


def uniform_hash(key: str) -> Column:
    """Hash the ``key`` column to a deterministic, uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(key), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(df: DataFrame, key: str, row_count: int, limit: int) -> pa.Table:
    """Collect a deterministic, consistently ordered sample of at most ``limit`` rows.

    ``row_count`` is the size of ``df``. A map-side filter on the hash of ``key`` keeps only about
    ``2 * limit`` rows, so little data leaves the tasks.
    """
    key_hash = uniform_hash(key)
    candidates = df.where(key_hash * row_count <= 2 * limit)
    sample = candidates.orderBy(key_hash, *df.columns).limit(limit).toArrow()
    return (
        sample
        if len(sample)
        else df.orderBy(key_hash, *df.columns).limit(limit).toArrow()
    )
