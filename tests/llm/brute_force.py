"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import itertools
import re
import string

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def ngrams(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = spaced_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    return frozenset(ngrams(words, min(width, len(words))) if words else ())


def find_jaccard_pairs(
    docs: list[tuple], width: int = 5, threshold_pct: int = 80
) -> dict[tuple, float]:
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in docs if doc_id is not None
    ]
    pairs = {}
    for (a, left), (b, right) in itertools.combinations(shingle_sets, 2):
        if not left.isdisjoint(right) and 100 * len(
            left & right
        ) >= threshold_pct * len(left | right):
            pairs[min(a, b), max(a, b)] = len(left & right) / len(left | right)
    return pairs


def find_connected_components(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(
    docs: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    component_ids = find_connected_components(
        find_jaccard_pairs(docs, width, threshold_pct)
    )
    return [
        (doc_id, len(shingles(text, width)), component_ids.get(doc_id, doc_id))
        for doc_id, text in docs
    ]


def find_benchmark_matches(
    docs: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return each document's ID, words, matched word positions and matched benchmark item IDs."""
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        if words := bare_words(text):
            for ngram in ngrams(words, min(window, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in docs:
        words = bare_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (doc_id, words, hit_positions, sorted(map(str, matched_ids - {None})))
        )
    return results


def deduplicate_passages(docs: list[tuple], window: int = 50) -> list[tuple]:
    """Return each document's ID, words, and words outside any window shared with a lower ID."""
    min_id_by_ngram: dict[tuple, int] = {}
    for doc_id, text in docs:
        for ngram in ngrams(spaced_words(text), window) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    results = []
    for doc_id, text in docs:
        words, duplicate_positions = spaced_words(text), set()
        for start, ngram in enumerate(ngrams(words, window)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                duplicate_positions.update(range(start, start + window))
        results.append(
            (
                doc_id,
                words,
                [w for pos, w in enumerate(words) if pos not in duplicate_positions],
            )
        )
    return results
