r"""Pre-tokenization for byte-level tokenizers: split text into words before applying merges.

The words are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The matches cover the text without gaps, so only their start offsets are needed. These are found
with vectorised operations, without allocating a Python object per word.
"""

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopstar.llm import arrays

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE_PATTERN = r"[\t-\r\x85\pZ]"


def split_words(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat binary array, and the word count of each text.

    Each special token is kept as one word, and the text on either side is split independently.
    """
    data, offsets = arrays.from_strings(texts)
    raw_bytes = np.frombuffer(data, np.uint8)
    char_to_byte = np.append(np.flatnonzero(raw_bytes & 0xC0 != 0x80), len(raw_bytes))
    special_spans = np.searchsorted(
        char_to_byte, list(_find_special_token_spans(data, offsets, special_tokens))
    )
    hard_boundaries = np.zeros(len(char_to_byte), bool)
    hard_boundaries[np.searchsorted(char_to_byte, offsets)] = hard_boundaries[
        special_spans
    ] = True
    is_word_start = _find_word_boundaries(
        np.frombuffer(data.decode().encode("utf-32-le"), "<u4"), hard_boundaries
    )
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = char_to_byte[is_word_start]
    return arrays.to_binary(raw_bytes, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )


def _find_special_token_spans(
    data: bytes, offsets: np.ndarray, special_tokens: Collection[str]
) -> Iterator[tuple[int, int]]:
    present_tokens = [
        token.encode() for token in special_tokens if token.encode() in data
    ]
    if present_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
        )
        for start, end in zip(offsets, offsets[1:]):
            yield from (match.span() for match in pattern.finditer(data, start, end))


def _find_word_boundaries(
    code_points: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, plus the end position. No word crosses ``hard_boundaries``."""
    char_classes = _classify_characters(code_points)
    is_word_start = hard_boundaries.copy()
    is_word_start[:-1] |= arrays.changes(char_classes)
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1])
    is_word_start[last_spaces] = True
    is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            positions = positions[~hard_boundaries[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_word_start[positions + 1], is_word_start[positions + len(contraction)] = (
            False,
            True,
        )
    return is_word_start


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return each character's Unicode class, classifying each distinct code point only once."""
    unique_code_points = np.append(
        np.arange(128), np.unique(code_points[code_points >= 128])
    )
    characters = pa.array(map(chr, unique_code_points))
    class_masks = [
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, _WHITE_SPACE_PATTERN),
    ]
    class_lookup = np.empty(unique_code_points[-1] + 1, np.uint8)
    class_lookup[unique_code_points] = np.select(
        list(map(np.asarray, class_masks)), [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    return class_lookup.take(code_points)
