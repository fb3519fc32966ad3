"""Detect and remove benchmark passages from training text using a generalised suffix automaton.

The automaton is built from the benchmark items and sent to the executors. The corpus is matched
map-side, so it is never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from hoopstar.llm import arrays
from hoopstar.llm.automaton import ROOT, SuffixAutomaton
from hoopstar.llm.frames import sanitized_text, with_text_results
from hoopstar.llm.words import ALPHANUMERIC_WORDS, SPANS_TYPE, Words, WordSpans
from hoopstar.runtime.scratch import IterationCheckpointer

_NONE = -1
_LANE_WORDS = 64
_RESULT_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    coverage_percent: int = 5,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag n-gram overlap between documents and a benchmark with ``item_id`` and ``text`` columns.

    Text is split on non-alphanumeric ASCII characters, ASCII letters are lowercased, and words are
    compared by 64-bit hash. A *window* is an n-gram of ``window`` words from an item, or the whole
    item if it is shorter. Each document word inside a matching window is a *hit*. Added columns:

    * ``n_words``, ``n_hit``, and ``hit_spans`` (zero-based, end-exclusive word offsets);
    * ``item_ids``: the sorted, distinct ids of items with a matching window, as strings;
    * ``clean_text``: the text with hit spans removed;
    * ``contaminated``: whether hits exist and cover at least ``coverage_percent`` of the words.

    Null and empty texts have no words and are left unchanged; long texts are never truncated. An
    item without words matches nothing, one with a null id produces hits but is not listed, and
    items that share an id are reported once. An empty benchmark flags no documents.

    The benchmark's size is computed first. If it exceeds ``automaton_bytes``, it is hashed into
    partitions of about that size. Each needs one pass over the corpus; the result is the same.
    """
    annotated = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    checkpointer = IterationCheckpointer()
    for pass_idx, items in enumerate(_partition_benchmark(benchmark, automaton_bytes)):
        mark_batch = partial(_mark_contamination, WindowMatcher(items, window))
        previous = (
            checkpointer.store(annotated.drop("clean_text")) if pass_idx else annotated
        )
        annotated = with_text_results(
            previous, mark_batch, _RESULT_SCHEMA, "hit_spans", "item_ids"
        )
    n_hit, n_words = col("n_hit"), col("n_words")
    return annotated.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (n_hit > 0) & (100 * n_hit >= coverage_percent * n_words),
        }
    )


def _partition_benchmark(
    benchmark: DataFrame, partition_bytes: int
) -> Iterator[pa.Table]:
    item_id = col("item_id").cast("string")
    items = benchmark.select(
        item_id.alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_partitions = max(1, math.ceil((total_bytes or 0) / partition_bytes))
    for i in range(n_partitions):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == i
        ).toArrow()


class WindowMatcher:
    """An array-backed suffix automaton of benchmark items, with windows indexed by state."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC_WORDS)
        symbols, vocabulary = pd.factorize(words.hashes)
        sequences = [part.tolist() for part in np.split(symbols, words.offsets[1:-1])]
        automaton = SuffixAutomaton(sequences)
        source, symbol, self.targets = automaton.edges()
        self.window = window
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = pd.Index(vocabulary)
        self.moves = pd.Index(source.astype(np.int64) * len(vocabulary) + symbol)
        self.link = np.array(automaton.link, np.int32)
        self.longest = np.array(automaton.longest, np.int32)
        self._mark_windows(automaton, sequences)

    def _mark_windows(
        self, automaton: SuffixAutomaton, sequences: Sequence[list[int]]
    ) -> None:
        """Index distinct windows by state and length, linking each to its longest suffix window."""
        window_items = set()
        for item, sequence in enumerate(sequences):
            state = ROOT
            length = min(self.window, len(sequence))
            for prefix_len, symbol in enumerate(sequence, 1):
                state = automaton.moves[state][symbol]
                while automaton.longest[automaton.link[state]] >= length:
                    state = automaton.link[state]
                if prefix_len >= length:
                    window_items.add((state * (self.window + 1) + length, item))
        keys, self.items = np.array(sorted(window_items), np.int64).reshape(-1, 2).T
        self.keys, self.first_item, self.item_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        self.states, self.lengths = np.divmod(self.keys, self.window + 1)
        window_by_state = dict(zip(self.states.tolist(), range(len(self.keys))))
        self.inherited = np.full(len(self.link), _NONE, np.int32)
        for state in np.argsort(self.longest)[1:].tolist():
            parent = automaton.link[state]
            self.inherited[state] = window_by_state.get(parent, self.inherited[parent])
        self.shorter = self._longest_window(self.states, self.lengths - 1)

    def _longest_window(self, state: np.ndarray, match_len: np.ndarray) -> np.ndarray:
        """Return the longest window that is a suffix of a ``match_len``-word match in ``state``."""
        key = state * (self.window + 1) + np.minimum(match_len, self.window)
        idx = np.searchsorted(self.keys, key, side="right") - 1
        return np.where(
            (idx >= 0) & (self.states[idx] == state), idx, self.inherited[state]
        )

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word positions where a window ends, and the longest window ending at each."""
        symbols = self.vocabulary.get_indexer(words.hashes)
        min_length = self.lengths.min(initial=self.window)
        position, stop = self._lanes(symbols >= 0, words.text_of, min_length)
        state = np.full(len(position), ROOT)
        match_len = np.zeros(len(position), np.int64)
        matches = [np.empty((3, 0), np.int64)]
        while len(position):
            self._advance(state, match_len, symbols[position])
            eligible = np.flatnonzero(match_len >= min_length)
            matches.append(
                np.stack([position[eligible], state[eligible], match_len[eligible]])
            )
            active = position + 1 < stop
            position = position[active] + 1
            stop = stop[active]
            state = state[active]
            match_len = match_len[active]
        position, state, match_len = np.hstack(matches)
        windows = self._longest_window(state, match_len)
        return position[windows != _NONE], windows[windows != _NONE]

    def _lanes(
        self, in_vocabulary: np.ndarray, doc_idx: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word ranges (lanes) that can be matched in parallel, each from the root state.

        Out-of-vocabulary words reset the automaton, so they are safe split points. Long runs of
        in-vocabulary words are split into overlapping lanes so that every window fits within one.
        """
        starts = np.flatnonzero(arrays.changes(in_vocabulary, doc_idx))
        lengths = arrays.run_lengths(starts, len(in_vocabulary))
        can_match = in_vocabulary[starts] & (lengths >= min_length)
        starts = starts[can_match]
        lengths = lengths[can_match]
        n_lanes = (lengths - min_length) // _LANE_WORDS + 1
        lane_starts = np.repeat(starts, n_lanes) + _LANE_WORDS * arrays.concat_ranges(
            0, n_lanes
        )
        run_ends = np.repeat(starts + lengths, n_lanes)
        return lane_starts, np.minimum(
            lane_starts + _LANE_WORDS + self.window - 1, run_ends
        )

    def _advance(
        self, state: np.ndarray, match_len: np.ndarray, symbol: np.ndarray
    ) -> None:
        """Consume one in-vocabulary word per lane, following suffix links until it matches."""
        pending = np.arange(len(state))
        while len(pending):
            edge = self.moves.get_indexer(
                state[pending] * len(self.vocabulary) + symbol[pending]
            )
            advanced = pending[edge >= 0]
            pending = pending[edge < 0]
            state[advanced] = self.targets[edge[edge >= 0]]
            match_len[advanced] += 1
            state[pending] = self.link[state[pending]]
            match_len[pending] = self.longest[state[pending]]

    def items_of(
        self, rows: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (document row, item) pairs for matched windows and their suffixes."""
        pairs = [np.empty(0, np.int64)]
        while len(windows):
            rows, windows = np.divmod(
                np.unique(rows * len(self.keys) + windows), len(self.keys)
            )
            counts = self.item_counts[windows]
            items = self.items[arrays.concat_ranges(self.first_item[windows], counts)]
            pairs.append(np.repeat(rows, counts) * len(self.item_ids) + items)
            windows = self.shorter[windows]
            rows = rows[windows != _NONE]
            windows = windows[windows != _NONE]
        rows, items = np.divmod(np.unique(np.concatenate(pairs)), len(self.item_ids))
        return rows, self.item_ids.take(items)


def _mark_contamination(
    matcher: WindowMatcher, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> list:
    """Match a batch of texts and merge the results with spans and item ids from earlier passes."""
    words = Words(texts, ALPHANUMERIC_WORDS)
    last, windows = matcher.find(words)
    starts, ends = words.positions_of(spans)
    hits = WordSpans(
        words,
        np.append(starts, last + 1 - matcher.lengths[windows]),
        np.append(ends, last + 1),
    )
    rows, new_ids = matcher.items_of(words.text_of[last], windows)
    existing_ids, existing_counts = arrays.from_lists(item_ids)
    rows = np.append(arrays.row_indices(existing_counts), rows)
    ids = pa.concat_arrays([existing_ids, new_ids.cast(existing_ids.type)]).take(
        np.argsort(rows)
    )
    id_lists = arrays.to_lists(ids, np.bincount(rows, minlength=len(texts)))
    return [words.counts, hits.covered(), hits.to_arrow(), id_lists, hits.cut_out()]
