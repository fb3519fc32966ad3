"""Vectorized word tokenization and hashing over the UTF-8 bytes of a slice of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopstar.llm import arrays

SPANS_TYPE = "array<struct<start: long, end: long>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordRule:
    """Tokenizer settings: the ASCII word separators and whether to ignore ASCII case."""

    separators: bytes
    ignore_case: bool


WHITE_SPACE = b" \t\n\v\f\r"
EXACT_WORDS = WordRule(WHITE_SPACE, ignore_case=False)
CASELESS_WORDS = WordRule(WHITE_SPACE, ignore_case=True)
ALPHANUMERIC_WORDS = WordRule(
    bytes(c for c in range(128) if not chr(c).isalnum()), ignore_case=True
)


class Words:
    """A tokenized slice of texts, with words indexed from 0 across the whole slice.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at
    ``offsets[t]``. In ``data``, each text is followed by a single space.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        self.rule = rule
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.data, self.text_starts = arrays.from_strings(padded)
        word_mask = self.data.translate(
            bytes(c not in rule.separators for c in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return arrays.row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, deterministic across slices and processes."""
        data = (self.data.lower() if self.rule.ignore_case else self.data) + bytes(8)
        uint64_view = np.ndarray(len(self.data), "<u8", data, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            value = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return arrays.mix64(arrays.mix64(value) + remaining_bytes.view(np.uint64))

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        tail_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + 8 * arrays.concat_ranges(1, tail_counts),
            self.ends[word_idx],
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        powers = np.cumprod(np.full(len(self.starts), _HASH_BASE, np.uint64))
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(
            np.full(len(self.starts), _HASH_BASE_INVERSE, np.uint64)
        )

    def run_hashes(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each n-gram of ``length`` words starting at ``first``."""
        prefix_sums, inverse_powers = self._polynomial
        return arrays.mix64(
            (prefix_sums[first + length] - prefix_sums[first]) * inverse_powers[first]
        )

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def run_texts(self, first: np.ndarray, length: np.ndarray) -> pa.Array:
        """Return the bytes of each n-gram, including the separators between its words."""
        bounds = zip(
            self.starts[first].tolist(), self.ends[first + length - 1].tolist()
        )
        return pa.array([self.data[start:end] for start, end in bounds], pa.binary())

    def positions_of(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text :data:`SPANS_TYPE` spans to slice-wide start and end word indices."""
        flat_spans, counts = arrays.from_lists(spans)
        text_offsets = np.repeat(self.offsets[:-1], counts)
        return (
            text_offsets + flat_spans.field("start").to_numpy(),
            text_offsets + flat_spans.field("end").to_numpy(),
        )


class WordSpans:
    """The union of half-open word intervals ``[first, end)``."""

    def __init__(self, words: Words, first: np.ndarray, end: np.ndarray):
        self.words = words
        # Shift each text by its index so that spans in adjacent texts are not merged.
        shift = words.text_of[first]
        first, end = arrays.merge_intervals(first + shift, end + shift)
        shifted_offsets = words.offsets + np.arange(len(words.offsets))
        self.text = np.searchsorted(shifted_offsets, first, side="right") - 1
        self.first, self.end = first - self.text, end - self.text

    def covered(self) -> np.ndarray:
        """Count the words covered by spans in each text."""
        totals = np.bincount(self.text, self.end - self.first, len(self.words.counts))
        return totals.astype(np.int64)

    def to_arrow(self) -> pa.Array:
        """Return each text's spans as :data:`SPANS_TYPE`, with text-relative word offsets."""
        text_offsets = self.words.offsets[self.text]
        spans = pa.StructArray.from_arrays(
            [self.first - text_offsets, self.end - text_offsets], ["start", "end"]
        )
        return arrays.to_lists(
            spans, np.bincount(self.text, minlength=len(self.words.counts))
        )

    def cut_out(self) -> list[bytes | None]:
        """Return each text without its spans and their trailing separators; None if it has no spans."""
        words = self.words
        text_ends = words.text_starts[1:] - 1
        next_word_starts = np.append(words.starts, len(words.data))[self.end]
        byte_starts = words.starts[self.first]
        byte_ends = np.minimum(next_word_starts, text_ends[self.text])
        cleaned_texts: list[bytes | None] = [None] * len(words.counts)
        group_starts = np.flatnonzero(arrays.changes(self.text))
        for first_span, count in zip(
            group_starts, arrays.run_lengths(group_starts, len(self.text))
        ):
            text_idx = self.text[first_span]
            span_slice = slice(first_span, first_span + count)
            retained_ranges = zip(
                [words.text_starts[text_idx], *byte_ends[span_slice]],
                [*byte_starts[span_slice], text_ends[text_idx]],
            )
            cleaned_texts[text_idx] = b"".join(
                words.data[start:end] for start, end in retained_ranges
            )
        return cleaned_texts
