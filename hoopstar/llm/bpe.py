"""Byte-level BPE encoding and decoding over contiguous rank arrays.

Each distinct word in a batch is stored as a row of tokens, with a parallel row holding the merge
rank of each adjacent pair. Each step merges the lowest-ranked pair in a row and recomputes the two
neighbouring ranks. Steps are vectorised across all rows of the same width.
"""

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hoopstar.llm import arrays
from hoopstar.llm.frames import SLICE_BYTES, slice_by_size, with_text_results
from hoopstar.llm.pretokenize import split_words

# Scanning ranks is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 256


def _build_byte_alphabet() -> dict[str, int]:
    """Map each character used in a vocabulary file to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(unprintable)
    }


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, stored as flat arrays."""

    def __init__(self, spec: dict):
        _require_byte_level(spec)
        ids = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: bytes(alphabet[character] for character in token)
            for token, token_id in ids.items()
            if token not in self.special
        } | {token_id: token.encode() for token, token_id in self.special.items()}
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array(
            [ids[c] for c in sorted(alphabet, key=alphabet.get)], np.int32
        )
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self.pairs = pd.Index(
            [ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64
        )
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizer.json``. Tables ship with the job, so executors don't need the file."""
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens in the text map to their own ids."""
        words, counts = split_words(texts, self.special)
        distinct = words.dictionary_encode()
        encoded = self._encode_words(distinct.dictionary)
        ids, lengths = arrays.from_lists(encoded.take(distinct.indices))
        return arrays.to_lists(
            ids,
            np.diff(
                arrays.lengths_to_offsets(lengths)[arrays.lengths_to_offsets(counts)]
            ),
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids, lengths = arrays.from_lists(ids)
        flat_ids = flat_ids.fill_null(-1).to_numpy()
        valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        data, offsets = arrays.from_strings(
            self.spellings.take(valid_ids).fill_null(b"")
        )
        bounds = offsets[arrays.lengths_to_offsets(lengths)].tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.from_strings(words)
        ids = self.byte_ids[np.frombuffer(data, np.uint8)]
        starts, widths = offsets[:-1], np.diff(offsets)
        for token, token_id in self.special.items():
            if (word := words.index(token.encode()).as_py()) >= 0:
                ids[starts[word]], widths[word] = token_id, 1
        short_widths = np.where(widths <= SHORT_WORD_BYTES, widths, 0)
        for finished_words, tokens in self._merge_short_words(
            ids, starts, short_widths
        ):
            ids[starts[finished_words, None] + np.arange(tokens.shape[1])] = tokens
            widths[finished_words] = tokens.shape[1]
        for word in np.flatnonzero(short_widths == 0):
            tokens = self._merge_long_word(
                ids[offsets[word] : offsets[word + 1]].tolist()
            )
            ids[starts[word] : starts[word] + len(tokens)], widths[word] = tokens, len(
                tokens
            )
        return arrays.to_lists(ids[arrays.concat_ranges(starts, widths)], widths)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair. Pairs with no merge rule rank last."""
        ranks = self.pairs.get_indexer(
            (left.astype(np.int64) * self.size + right).ravel()
        )
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_short_words(
        self, flat_ids: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and final token ids, widest first. Each merge narrows a row by one."""
        max_width = widths.max(initial=0)
        words = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max(max_width - 1, 0)), np.uint32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(widths == width)
            new_ids = flat_ids[starts[new_words, None] + np.arange(width)]
            words = np.append(words, new_words)
            ids = np.vstack([ids, new_ids])
            if width == 1:
                yield words, ids
                return
            ranks = np.vstack([ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])])
            boundary = ranks.argmin(axis=1)
            active = ranks[np.arange(len(words)), boundary] < len(self.merged)
            yield words[~active], ids[~active]
            words = words[active]
            ids, ranks = self._delete_boundary(
                ids[active], ranks[active], boundary[active]
            )

    def _delete_boundary(
        self, ids: np.ndarray, ranks: np.ndarray, boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(ids))
        is_before = np.arange(ranks.shape[1]) < boundary[:, None]
        ids = np.where(is_before, ids[:, :-1], ids[:, 1:])
        ids[rows, boundary] = self.merged[ranks[rows, boundary]]
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for neighbour in (boundary - 1, boundary):
            row = np.flatnonzero((neighbour >= 0) & (neighbour < ranks.shape[1]))
            col = neighbour[row]
            ranks[row, col] = self._ranks(ids[row, col], ids[row, col + 1])
        return ids, ranks

    def _merge_long_word(self, ids: list[int | None]) -> list[int]:
        """Apply merges in the same order as for short words, using a heap and a linked list."""
        end = len(ids)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or next_pos[pos] == end:
                return None
            pair_key = ids[pos] * self.size + ids[next_pos[pos]]
            return self.pairs.get_loc(pair_key) if pair_key in self.pairs else None

        heap = sorted(
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right] = int(self.merged[rank]), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [token_id for token_id in ids if token_id is not None]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without a shuffle.

    No special tokens, padding or truncation are applied. Null and empty texts give an empty array.
    """
    return with_text_results(
        docs, lambda texts: [vocabulary.encode(texts)], "token_ids array<int>"
    )


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column.

    A null array decodes to an empty string, null and unknown ids are skipped, and incomplete UTF-8
    sequences are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for rows in slice_by_size(ids.value_lengths(), SLICE_BYTES):
                yield pa.array(vocabulary.decode(ids[rows]), pa.string())

    return encoded_docs.withColumn("decoded_text", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` so that each task uses a single Python worker."""

    def encode_and_decode(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return with_text_results(
        docs, encode_and_decode, "token_ids array<int>, decoded_text string"
    )
