"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training text,
using a suffix automaton of the training text. The phrase count times the encoding cost per phrase
estimates the cross entropy, and the language with the lowest estimate is predicted.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    left,
    length,
    lit,
    map_from_arrays,
    row_number,
)

from hoopstar.llm import arrays
from hoopstar.llm.automaton import ROOT, SuffixAutomaton
from hoopstar.llm.frames import sanitized_text, uniform_hash, with_text_results

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Parsing is vectorised over text segments, each with a warm-up. Neither size affects the result.
_SEGMENT_BYTES, _RUN_UP_BYTES = 256, 96
_LETTER_PATTERN = r"\p{L}"
_BLANK, _PADDING = ord(" "), 0
_LETTERS_ONLY = bytes(c if c > 127 or chr(c).isalpha() else _BLANK for c in range(256))


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased UTF-8 bytes and their offsets, with one space after each run of letters.

    All non-ASCII characters are treated as letters.
    """
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.binary()), b"", b" "
    )
    data, offsets = arrays.from_strings(terminated)
    data = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    is_extra_space = data == _BLANK
    is_extra_space[1:] &= data[:-1] == _BLANK
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class CrossParser:
    """Counts the phrases needed to parse texts into substrings of one training text."""

    def __init__(self, training_bytes: np.ndarray):
        alphabet, symbols = np.unique(training_bytes, return_inverse=True)
        automaton = SuffixAutomaton([symbols.tolist()])
        self.edges = automaton.edges()
        self.states = len(automaton.link)
        self.width = len(alphabet) + 2
        self.column_of = np.full(256, self.width - 2, np.uint8)
        self.column_of[alphabet] = np.arange(len(alphabet))
        self.column_of[_PADDING] = self.width - 1
        # A phrase is encoded as a position in the training text, or as a literal for an unseen byte.
        self.phrase_nats = np.log(len(training_bytes) + 256)

    def _table(self) -> np.ndarray:
        """Build a flat transition table that gives the next row offset in one lookup per byte.

        When a match cannot be extended, the transition goes to a copy of the state where that byte
        starts a new match. These restart states come last, so a high offset marks a new phrase.
        """
        source, symbol, target = self.edges
        idle_state = self.states
        restart_base = self.states + 1
        table = np.empty((restart_base + self.width, self.width), np.int32)
        table[:] = (
            np.append(restart_base + np.arange(self.width - 1), idle_state) * self.width
        )
        table[source, symbol] = target * self.width
        table[restart_base + symbol[source == ROOT]] = table[target[source == ROOT]]
        return table.ravel()

    def count_phrases(
        self, segments: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each column of a padded byte matrix.

        A column flagged in ``is_continuation`` starts in the previous column's end state. Greedy
        parses from different starts converge quickly, so a short warm-up predicts that state for
        all columns at once. The few mispredicted columns are then reparsed sequentially.
        """
        table = self._table()
        idle_offset = self.states * self.width
        translated = segments.tobytes().translate(self.column_of.tobytes())
        symbols = np.frombuffer(translated, np.uint8).reshape(segments.shape)

        def parse(
            lookup: Callable, row_offset: np.ndarray | int, input_symbols: Iterable
        ) -> tuple:
            n_phrases = 0
            for symbol in input_symbols:
                row_offset = lookup(row_offset + symbol)
                n_phrases += row_offset > idle_offset
            return row_offset, n_phrases

        idle_states = np.full(len(is_continuation), idle_offset, np.int32)
        predicted_states, _ = parse(table.take, idle_states, symbols[-_RUN_UP_BYTES:])
        start_states = np.where(
            is_continuation, np.roll(predicted_states, 1), idle_states
        )
        end_states, counts = parse(table.take, start_states, symbols)
        for i in np.flatnonzero(is_continuation).tolist():
            if start_states[i] != end_states[i - 1]:
                end_states[i], counts[i] = parse(
                    table.item, int(end_states[i - 1]), symbols[:, i].tolist()
                )
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one parser per language, in alphabetical order."""

    parsers: dict[str, CrossParser]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``lang_score``, its likelihood normalised over all languages.

        Uses only the text, without truncation, and requires no shuffle. Ties are broken
        alphabetically. Null texts and texts without letters get ``und`` with score 0, as do all
        texts if the model has no languages.
        """
        result_schema = "lang_pred string, lang_score double"
        return with_text_results(docs, self.predict, result_schema, slice_bytes=4 << 20)

    def phrase_counts(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts, with a row per language and a column per text."""
        data, offsets = normalise(texts)
        text_lengths = np.diff(offsets)
        segment_counts = -(-text_lengths // _SEGMENT_BYTES)
        text_indices = arrays.row_indices(segment_counts)
        remaining_bytes = text_lengths[
            text_indices
        ] - _SEGMENT_BYTES * arrays.concat_ranges(0, segment_counts)
        segments = np.full((len(text_indices), _SEGMENT_BYTES), _PADDING, np.uint8)
        segments[np.arange(_SEGMENT_BYTES) < remaining_bytes[:, None]] = data
        segments, is_continuation = np.ascontiguousarray(segments.T), ~arrays.changes(
            text_indices
        )
        counts_by_language = [
            parser.count_phrases(segments, is_continuation)
            for parser in self.parsers.values()
        ]
        return np.array(
            [
                np.bincount(text_indices, counts, len(texts))
                for counts in counts_by_language
            ]
        )

    def predict(self, texts: pa.Array) -> list:
        """Return the predicted language and score of each text as two columns."""
        if not self.parsers:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        phrase_costs = np.array(
            [[parser.phrase_nats] for parser in self.parsers.values()]
        )
        nats = self.phrase_counts(texts) * phrase_costs
        predictions = pa.array(list(self.parsers)).take(nats.argmin(axis=0))
        scores = 1 / np.exp(nats.min(axis=0) - nats).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]


def train_languages(
    labelled_docs: DataFrame, sample_docs: int = 256, sample_chars: int = 65_536
) -> LanguageModel:
    """Build an automaton for each ``lang`` from a bounded sample of its documents.

    Each sample has at most ``sample_docs`` documents and ``sample_chars`` characters. Short
    documents are preferred so that more of them fit. Rows with a null language or no letters are
    ignored, and texts are deduplicated. Every language with any text is included in the model.
    Sampled lines that are classified as another language are dropped.
    """
    valid_docs = (
        labelled_docs.select(
            col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
        )
        .filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
        .withColumn("draw", uniform_hash("text"))
    )
    text_length = length("text")
    # Downsample each language to a few times its sample size before shuffling any text.
    threshold_agg = greatest(
        4 * sample_docs / approx_count_distinct("draw"), F.min("draw")
    )
    thresholds = dict(
        valid_docs.groupBy("lang").agg(threshold_agg).take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, too many to be languages"
        )
    if not thresholds:
        return LanguageModel({})

    threshold = map_from_arrays(lit(list(thresholds)), lit(list(thresholds.values())))[
        col("lang")
    ]
    priority_window = Window.partitionBy("lang").orderBy(
        text_length > sample_chars / 32, "draw", "text"
    )
    sample = (
        valid_docs.filter(col("draw") <= threshold)
        .distinct()
        .withColumn("sample_no", row_number().over(priority_window))
        .filter(col("sample_no") <= sample_docs)
    )
    preceding_chars = (
        F.sum(text_length).over(Window.partitionBy("lang").orderBy("sample_no"))
        - text_length
    )
    truncated_sample = (
        sample.withColumn("room", sample_chars - preceding_chars)
        .filter("room > 0")
        .select(
            "lang", "sample_no", left("text", col("room").cast("int")).alias("text")
        )
        .toArrow()
        .sort_by("sample_no")
    )
    samples = {
        language: truncated_sample.filter(pc.field("lang") == language)[
            "text"
        ].combine_chunks()
        for language in sorted(set(truncated_sample["lang"].to_pylist()))
    }
    return _build_model(_drop_foreign_lines(samples))


def _build_model(samples: dict[str, pa.Array]) -> LanguageModel:
    non_empty = {language: texts for language, texts in samples.items() if len(texts)}
    return LanguageModel(
        {
            language: CrossParser(normalise(texts)[0])
            for language, texts in non_empty.items()
        }
    )


def _drop_foreign_lines(samples: dict[str, pa.Array]) -> dict[str, pa.Array]:
    """Keep the lines whose label matches the prediction under two-fold cross-validation.

    Quotations and boilerplate would otherwise let one language encode another's text cheaply. A
    sample that would lose most of its text is too small to classify reliably and is left unfiltered.
    """
    folds = [
        {language: texts[i::2] for language, texts in samples.items()} for i in (0, 1)
    ]
    models = [_build_model(fold) for fold in reversed(folds)]
    cleaned = {}
    for language, texts in samples.items():
        matching_lines = []
        for fold, model in zip(folds, models):
            if len(lines := pc.split_pattern(fold[language], "\n").flatten()):
                matching_lines += lines.filter(
                    pc.equal(model.predict(lines)[0], language)
                ).to_pylist()
        retains_majority = (
            2 * sum(map(len, matching_lines)) > pc.sum(pc.utf8_length(texts)).as_py()
        )
        cleaned[language] = pa.array(matching_lines) if retains_majority else texts
    return cleaned
