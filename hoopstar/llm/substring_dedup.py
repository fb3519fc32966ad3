"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content.
A window's *anchor* is its minimizer: the minimum hash of the shorter word n-grams inside it.
Identical windows share an anchor, and adjacent windows usually do, so a document splits into
*passages* of consecutive windows with one anchor. Only that anchor's shard can contain a match.

1. Fingerprint the passages and drop those whose anchor occurs in only one document.
2. Deduplicate the passages, so the text of each is extracted only once.
3. Index each shard's passages and query the index for the documents that contain them.
4. Join the spans that match an earlier document back to the documents and remove those words.
"""

from collections.abc import Callable, Iterator
from functools import partial, update_wrapper

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from hoopstar.llm import arrays
from hoopstar.llm.fm_index import FMIndex
from hoopstar.llm.frames import (
    sanitized_text,
    allow_skew_join,
    slice_texts,
    unique_column_name,
    with_text_results,
)
from hoopstar.llm.words import EXACT_WORDS, SPANS_TYPE, Words, WordSpans
from hoopstar.runtime.scratch import materialize, staged
from hoopstar.runtime.session import releasing_shuffles

Batches = Iterator[pa.RecordBatch]

_ROW = ["doc_id", "text_key"]
_PASSAGE = ["anchor", "fingerprint"]
_LONG = pa.int64()
_OCCURRENCE_SCHEMA = pa.schema(
    {"doc_id": _LONG, "text_key": pa.int32()}
    | dict.fromkeys([*_PASSAGE, "start", "end"], _LONG)
)
_DOC_RANGE_FIELDS = dict.fromkeys([*_PASSAGE, "first_doc", "last_doc"], _LONG)
_PASSAGE_TEXT_SCHEMA = pa.schema(
    _DOC_RANGE_FIELDS | {"words": _LONG, "text": pa.binary()}
)
_MATCH_SCHEMA = pa.schema(
    _DOC_RANGE_FIELDS | {"match_start": _LONG, "match_end": _LONG}
)
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_words: int = 200_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization.
    Duplicates are detected in the original text, before any removal, and repeats within a single
    document are kept. Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets,
    end exclusive) and ``kept_text``, which preserves the formatting of the remaining text.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows with the
    same id are not deduplicated against each other. Rows with a null id are left unchanged and
    excluded from matching. ``shard_words`` limits memory per task and does not affect the result.
    """
    doc_key, text_key, spans = (
        unique_column_name(docs, n) for n in ("doc_key", "text_key", "spans")
    )
    doc_id = col("doc_id").cast("long")
    # Non-nullable join keys let all joins with the documents reuse one shuffle of their text.
    keyed_docs = docs.withColumns(
        {doc_key: coalesce(doc_id, lit(0)), text_key: F.hash(doc_id, "text")}
    )

    def join_spans(span_df: DataFrame, how: str) -> DataFrame:
        """Collect ``span_df`` into one array per document and join it to the documents."""
        span_set = collect_set(struct(*span_df.drop(*_ROW).columns))
        spans_by_doc = (
            span_df.groupBy(*_ROW).agg(span_set).toDF(doc_key, text_key, spans)
        )
        return keyed_docs.join(
            allow_skew_join(spans_by_doc).hint("shuffle_hash"), [doc_key, text_key], how
        )

    def get_texts_with_spans(span_df: DataFrame) -> DataFrame:
        joined = join_spans(span_df, "inner").select(
            "doc_id", text_key, sanitized_text(), spans
        )
        return joined.toDF(*_ROW, "text", "spans")

    texts = keyed_docs.where(doc_id.isNotNull()).select(
        doc_id, text_key, sanitized_text()
    )
    with releasing_shuffles(docs.sparkSession):
        with staged(
            _map_in_arrow(
                texts.toDF(*_ROW, "text"), _OCCURRENCE_SCHEMA, _extract_passages, window
            )
        ) as all_occurrences:
            occurrences = materialize(_filter_shared_anchors(all_occurrences))
        skewed_anchors = materialize(_find_skewed_anchors(occurrences, shard_words))
    if not skewed_anchors.isEmpty():
        skewed_texts = get_texts_with_spans(
            occurrences.join(skewed_anchors, "anchor", "semi").drop(*_PASSAGE)
        )
        windows = _filter_shared_anchors(
            _map_in_arrow(
                skewed_texts, _OCCURRENCE_SCHEMA, _extract_single_windows, window
            )
        )
        occurrences = occurrences.join(skewed_anchors, "anchor", "anti").unionByName(
            windows
        )
    shards = _map_in_arrow(
        get_texts_with_spans(_deduplicate_passages(occurrences)),
        _PASSAGE_TEXT_SCHEMA,
        _extract_passage_texts,
    ).repartition("anchor")
    matches = _map_in_arrow(
        shards.sortWithinPartitions("anchor"),
        _MATCH_SCHEMA,
        _search_passages,
        window,
        shard_words,
    )
    docs_with_spans = join_spans(_get_duplicate_spans(occurrences, matches), "left")
    deduplicated = with_text_results(
        docs_with_spans, _remove_spans, _RESULT_SCHEMA, spans
    ).drop(doc_key, text_key, spans)
    return deduplicated.withColumn("kept_text", coalesce("kept_text", "text"))


def _map_in_arrow(
    df: DataFrame, schema: pa.Schema, func: Callable, *args: int
) -> DataFrame:
    bound_func = update_wrapper(partial(func, *args), func)
    return df.mapInArrow(bound_func, from_arrow_schema(schema))


def _filter_shared_anchors(occurrences: DataFrame) -> DataFrame:
    anchors = occurrences.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    return occurrences.join(
        allow_skew_join(anchors.where("shared")).hint("shuffle_hash"), "anchor", "semi"
    )


def _find_skewed_anchors(occurrences: DataFrame, shard_words: int) -> DataFrame:
    """Find anchors whose distinct passages overflow a shard, e.g. boilerplate in many contexts.

    The caller splits these passages into single windows keyed by their own hash to remove the skew.
    """
    passages = occurrences.select(
        *_PASSAGE, (col("end") - col("start")).alias("words")
    ).distinct()
    anchor_sizes = passages.groupBy("anchor").agg(F.sum("words").alias("words"))
    return anchor_sizes.where(col("words") > shard_words).select("anchor")


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each passage, with its lowest and highest document ids."""
    first_occurrence = F.min(struct(*_ROW, "start", "end")).alias("place")
    passages = occurrences.groupBy(*_PASSAGE).agg(
        first_occurrence, F.max("doc_id").alias("last_doc")
    )
    return passages.selectExpr(
        "place.*", *_PASSAGE, "place.doc_id AS first_doc", "last_doc"
    )


def _get_duplicate_spans(occurrences: DataFrame, matches: DataFrame) -> DataFrame:
    """Convert passage-relative matches to spans in each document within the match's id range."""
    matched = occurrences.join(matches, _PASSAGE).where(
        "doc_id BETWEEN first_doc AND last_doc"
    )
    return matched.selectExpr(
        *_ROW, "start + match_start AS start", "start + match_end AS end"
    )


def _iter_tokenized_slices(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Deduplicate the rows of each batch, then yield its slices with their tokenized words."""
    for batch in batches:
        batch = batch.filter(~batch.select(_ROW).to_pandas().duplicated().to_numpy())
        for row_slice in slice_texts(batch["text"]):
            yield batch[row_slice], Words(batch["text"][row_slice], EXACT_WORDS)


def _build_occurrence_batch(
    docs: pa.RecordBatch,
    words: Words,
    anchors: np.ndarray,
    first_word: np.ndarray,
    length: np.ndarray,
) -> pa.RecordBatch:
    text_idx = words.text_of[first_word]
    start = first_word - words.offsets[text_idx]
    hashes = [
        values.view(np.int64)
        for values in (anchors, words.run_hashes(first_word, length))
    ]
    columns = [
        *docs.select(_ROW).take(text_idx).columns,
        *hashes,
        start,
        start + length,
    ]
    return pa.record_batch(columns, schema=_OCCURRENCE_SCHEMA)


def _extract_passages(window: int, batches: Batches) -> Batches:
    ngram_size = max(1, window // 3)
    ngrams_per_window = window - ngram_size + 1
    for docs, words in _iter_tokenized_slices(batches):
        min_hashes = words.run_hashes(
            np.arange(len(words.starts) - ngram_size + 1), ngram_size
        )
        covered = 1
        while step := min(covered, ngrams_per_window - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        windows = words.run_starts(window)
        run_starts = np.flatnonzero(
            arrays.changes(min_hashes[windows], words.text_of[windows])
        )
        # Only periodic text can share one anchor across more than ngrams_per_window windows in a row.
        run_offsets = arrays.concat_ranges(
            0, arrays.run_lengths(run_starts, len(windows))
        )
        passage_starts = np.flatnonzero(run_offsets % ngrams_per_window == 0)
        length = arrays.run_lengths(passage_starts, len(windows)) + window - 1
        yield _build_occurrence_batch(
            docs,
            words,
            min_hashes[windows[passage_starts]],
            windows[passage_starts],
            length,
        )


def _extract_single_windows(window: int, batches: Batches) -> Batches:
    for docs, words in _iter_tokenized_slices(batches):
        start, end = words.positions_of(docs["spans"])
        first_word = arrays.concat_ranges(start, end - start - window + 1)
        length = np.full(len(first_word), window)
        yield _build_occurrence_batch(
            docs, words, words.run_hashes(first_word, length), first_word, length
        )


def _extract_passage_texts(batches: Batches) -> Batches:
    for docs, words in _iter_tokenized_slices(batches):
        spans = docs["spans"].flatten()
        start, end = words.positions_of(docs["spans"])
        columns = [
            *map(spans.field, _DOC_RANGE_FIELDS),
            end - start,
            words.run_texts(start, end - start),
        ]
        yield pa.record_batch(columns, schema=_PASSAGE_TEXT_SCHEMA)


def _search_passages(window: int, shard_words: int, batches: Batches) -> Batches:
    """Split anchor-sorted passages into shards at anchor boundaries and search each shard."""
    buffer = _PASSAGE_TEXT_SCHEMA.empty_table()
    for batch in batches:
        buffer = pa.concat_tables([buffer, pa.table(batch).cast(_PASSAGE_TEXT_SCHEMA)])
        anchor_starts = np.flatnonzero(arrays.changes(buffer["anchor"].to_numpy()))
        word_offsets = arrays.lengths_to_offsets(buffer["words"].to_numpy())[
            anchor_starts
        ]
        boundaries = anchor_starts[arrays.changes(word_offsets // shard_words)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield _search_shard(buffer[start:end], window)
        buffer = buffer[boundaries.max(initial=0) :]
    if len(buffer):
        yield _search_shard(buffer, window)


def _search_shard(shard: pa.Table, window: int) -> pa.RecordBatch:
    """Query each passage once for its first document and once for all later documents."""
    words = Words(shard["text"].combine_chunks(), EXACT_WORDS)
    symbols = pd.factorize(words.hashes)[0] + 1
    anchor, fingerprint, first_doc, last_doc = (
        shard[name].to_numpy() for name in _DOC_RANGE_FIELDS
    )
    index = FMIndex(symbols, words.counts, first_doc)

    duplicate_idx = np.flatnonzero(last_doc > first_doc)
    passage_idx = np.append(np.arange(len(shard)), duplicate_idx)
    query_first_doc = np.append(first_doc, first_doc[duplicate_idx] + 1)
    query_last_doc = np.append(first_doc, last_doc[duplicate_idx])
    lengths = words.counts[passage_idx]
    query_symbols = symbols[arrays.concat_ranges(words.offsets[passage_idx], lengths)]
    match_lengths = index.matching_statistics(
        query_symbols, lengths, query_first_doc, window
    )

    positions = arrays.concat_ranges(0, lengths)
    is_continuation = (positions > 0) & (np.roll(match_lengths, 1) > match_lengths)
    maximal_idx = np.flatnonzero((match_lengths >= window) & ~is_continuation)
    query_idx = arrays.row_indices(lengths)[maximal_idx]
    key_columns = [
        anchor[passage_idx],
        fingerprint[passage_idx],
        query_first_doc,
        query_last_doc,
    ]
    interval = [
        positions[maximal_idx],
        positions[maximal_idx] + match_lengths[maximal_idx],
    ]
    return pa.record_batch(
        [*(column[query_idx] for column in key_columns), *interval],
        schema=_MATCH_SCHEMA,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = Words(texts, EXACT_WORDS)
    removed = WordSpans(words, *words.positions_of(spans))
    return [words.counts, removed.covered(), removed.to_arrow(), removed.cut_out()]
