"""Synthetic text generators and edge-case texts for tests."""

import random

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "1234 !?",
    "nul\0 no\N{NO-BREAK SPACE}break \N{KELVIN SIGN} İ 数据 \N{GRINNING FACE}",
    "x" * 30_000,
    "again " * 3_000,
)


def words(rng: random.Random, count: int, vocab_size: int = 1_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1), 5)
    return edited


def generate_near_duplicates(
    seed: int, num_groups: int, max_copies: int, max_words: int, max_edits: int
) -> list[str]:
    """Return shuffled texts: up to ``max_copies`` edited copies of each of ``num_groups`` originals."""
    rng, texts = random.Random(seed), []
    for _ in range(num_groups):
        original = words(rng, rng.randint(1, max_words))
        copies = (
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(rng.randint(1, max_copies))
        )
        texts += map(" ".join, copies)
    rng.shuffle(texts)
    return texts
