"""Build each document's set of word shingles, ordered by document frequency in the corpus.

Counting with one row per shingle would shuffle many times the corpus size. Instead, documents are
hash-partitioned into batches, and each batch emits one packed array of partial counts per shingle
hash range. Only totals above one are joined back, and even a very frequent shingle takes just one
entry per batch.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from hoopstar.llm import arrays
from hoopstar.llm.frames import sanitized_text, slice_texts, with_text_results
from hoopstar.llm.words import CASELESS_WORDS, Words
from hoopstar.operators.joins import broadcast_lookup_join
from hoopstar.runtime.scratch import materialize

BATCH_BYTES = 4 << 20

_BATCHES_PER_RANGE = 3
_LONG, _INTS = pa.int64(), pa.list_(pa.int32())
_COUNTS = pa.schema({"batch": _LONG, "range": _LONG, "keys": _INTS, "counts": _INTS})
_SETS = pa.schema(
    {
        "doc_id": _LONG,
        "stand_in": pa.bool_(),
        "n_shingles": _LONG,
        "fingerprint": pa.binary(),
        "n_shared": _LONG,
        "shared": pa.list_(_LONG),
    }
)


def build_ordered_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit set ``fingerprint`` and ``shared`` per row.

    ``shared`` lists the 64-bit hashes of the ``n_shared`` shingles that also occur in other rows,
    rarest first. It is empty if they make up less than ``percent`` of the set, since no other set
    can then reach the similarity threshold.

    Exact duplicates (same id and text) can be numerous enough to overflow a batch. These skewed
    rows are not shuffled and get only their shingle count. One extra representative row, flagged
    ``stand_in``, holds their set.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    texts = docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).withColumns({"row_key": xxhash64("doc_id", "text"), "stand_in": lit(False)})
    key_bytes = F.sum(octet_length("text") + 64)
    key_stats = texts.groupBy("row_key").agg(
        key_bytes.alias("weight"),
        ((count("*") > 1) & (key_bytes > BATCH_BYTES)).alias("crowded"),
    )
    total_bytes, has_skew = key_stats.agg(F.sum("weight"), bool_or("crowded")).first()
    if not has_skew:
        return _build_sets_by_batch(texts, total_bytes or 0, width, percent)

    skewed_keys = materialize(key_stats.where("crowded").select("row_key"))
    regular_df, skewed_df = (
        broadcast_lookup_join(texts, skewed_keys, "row_key", how)
        for how in ("anti", "semi")
    )
    representatives = materialize(
        skewed_df.distinct().withColumn("stand_in", lit(True))
    )
    sets = _build_sets_by_batch(
        regular_df.unionByName(representatives), total_bytes, width, percent
    )
    skewed_counts = with_text_results(
        skewed_df, lambda t: [compute_shingle_sets(t, width)[1]], "n_shingles long"
    )
    return sets.unionByName(
        skewed_counts.drop("row_key", "text"), allowMissingColumns=True
    )


def _dealt(texts: DataFrame, batches: int) -> DataFrame:
    columns = ["doc_id", "stand_in", "text"]
    return texts.select(pmod("row_key", lit(batches)), *columns).toDF("batch", *columns)


def _build_sets_by_batch(
    texts: DataFrame, size: int, width: int, percent: int
) -> DataFrame:
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_batches = max(math.ceil(size / BATCH_BYTES), 2 * parallelism)
    n_ranges = math.ceil(n_batches / _BATCHES_PER_RANGE)
    totals = (
        _dealt(texts, n_batches)
        .groupBy("batch")
        .applyInArrow(
            lambda batch: _count_batch_shingles(batch, width, n_ranges),
            from_arrow_schema(_COUNTS),
        )
        .groupBy("range")
        .applyInArrow(_merge_partial_counts, from_arrow_schema(_COUNTS))
    )
    cogrouped = (
        _dealt(texts, n_batches).groupBy("batch").cogroup(totals.groupBy("batch"))
    )
    return cogrouped.applyInArrow(
        lambda batch, counts: _order_sets(batch, counts, width, percent, n_ranges),
        from_arrow_schema(_SETS),
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    hashes, sizes = [], []
    for row_slice in slice_texts(texts):
        words = Words(texts[row_slice], CASELESS_WORDS)
        lengths = np.minimum(words.counts, width)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        text_indices = arrays.row_indices(counts)
        shingles = words.run_hashes(
            arrays.concat_ranges(words.offsets[:-1], counts), lengths[text_indices]
        )
        is_first = ~pd.Index(shingles + text_indices.view(np.uint64)).duplicated()
        hashes.append(shingles[is_first])
        sizes.append(np.bincount(text_indices[is_first], minlength=len(counts)))
    return np.concatenate(hashes), np.concatenate(sizes)


def _make_count_keys(shingles: np.ndarray, n_ranges: int) -> np.ndarray:
    """Build each shingle's aggregation key from its range id and the low 32 bits of its hash.

    Key collisions overestimate shingle frequencies. All batches still use the same global order,
    which is all that exact results require.
    """
    return ((shingles >> 32) % n_ranges << 32 | shingles & 0xFFFFFFFF).view(np.int64)


def _build_count_rows(
    batch: Sequence,
    range_ids: Sequence,
    keys: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
) -> pa.Table:
    """Build one row per batch and range, splitting ``keys`` and ``counts`` by ``lengths``."""
    counts = np.minimum(counts, np.iinfo(np.int32).max)
    lists = [
        arrays.to_lists(values.astype(np.int32), lengths) for values in (keys, counts)
    ]
    return pa.table([batch, range_ids, *lists], schema=_COUNTS).filter(lengths > 0)


def _count_batch_shingles(batch: pa.Table, width: int, n_ranges: int) -> pa.Table:
    shingles, _ = compute_shingle_sets(batch["text"].combine_chunks(), width)
    keys, counts = np.unique(_make_count_keys(shingles, n_ranges), return_counts=True)
    range_ids, lengths = np.unique(keys >> 32, return_counts=True)
    return _build_count_rows(
        pa.repeat(batch["batch"][0], len(lengths)), range_ids, keys, counts, lengths
    )


def _merge_partial_counts(reports: pa.Table) -> pa.Table:
    """Sum one range's partial counts and return the totals above one for each batch's keys."""
    keys, lengths = arrays.from_lists(reports["keys"])
    keys = keys.to_numpy()
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, arrays.from_lists(reports["counts"])[0].to_numpy())[
        codes
    ]
    is_shared = totals > 1
    lengths = np.add.reduceat(
        is_shared, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
    )
    return _build_count_rows(
        reports["batch"], reports["range"], keys[is_shared], totals[is_shared], lengths
    )


def _order_sets(
    batch: pa.Table, totals: pa.Table, width: int, percent: int, n_ranges: int
) -> pa.Table:
    shingles, sizes = compute_shingle_sets(batch["text"].combine_chunks(), width)
    text_indices = arrays.row_indices(sizes)
    keys, lengths = arrays.from_lists(totals["keys"])
    keys = np.repeat(totals["range"].to_numpy(), lengths) << 32 | keys.to_numpy().view(
        np.uint32
    )
    key_indices = pd.Index(keys).get_indexer(_make_count_keys(shingles, n_ranges))
    n_shared = np.bincount(text_indices[key_indices >= 0], minlength=len(sizes))
    n_shared[100 * n_shared < percent * sizes] = 0
    shared_indices = np.flatnonzero((key_indices >= 0) & (n_shared > 0)[text_indices])
    frequency = arrays.from_lists(totals["counts"])[0].to_numpy()[
        key_indices[shared_indices]
    ]
    shared_indices = shared_indices[
        np.lexsort((shingles[shared_indices], frequency, text_indices[shared_indices]))
    ]
    hash_sums = np.zeros((2, len(sizes)), np.uint64)
    np.add.at(hash_sums[0], text_indices, shingles)
    np.add.at(hash_sums[1], text_indices, arrays.mix64(shingles))
    fingerprints = arrays.to_binary(hash_sums.T.copy(), 16 * np.arange(len(sizes) + 1))
    shared = arrays.to_lists(shingles[shared_indices].view(np.int64), n_shared)
    columns = [
        batch["doc_id"],
        batch["stand_in"],
        sizes,
        fingerprints,
        n_shared,
        shared,
    ]
    return pa.table(columns, schema=_SETS)
