"""Detect and redact credentials using regex patterns and the names they are assigned to."""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hoopstar.llm.assignments import parse_assignments
from hoopstar.llm.frames import with_text_results

# Patterns that are reported regardless of context. The capture group is the part to redact.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{12,})"),
    "hex": re.compile(r"([0-9a-f]{32,})"),
}
LITERAL = "literal"
MIN_VALUE_LENGTH = 8

# How strongly a word, or pair of adjacent words, in an identifier indicates a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        ["password", "passwd", "passphrase", "secret", "apikey", "privatekey"], 1.0
    ),
    **dict.fromkeys(["token", "credential", "credentials", "pwd"], 0.9),
    **dict.fromkeys(["accesskey", "encryptionkey", "masterkey", "signingkey"], 0.9),
    **dict.fromkeys(["auth", "authorization", "bearer", "pass"], 0.7),
}
# An identifier ending in one of these holds metadata about a secret, not the secret itself.
DESCRIPTIVE_WORDS = frozenset(
    "count dir env field file header id label length name path prompt size type uri url".split()
)

_KINDS = [*SECRET_PATTERNS, LITERAL]
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CHARACTER_CLASSES = [re.compile(c) for c in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.]")]
_PLACEHOLDER_PATTERN = re.compile(
    r"(.)\1*|<.*>|\{\{.*\}\}|%\(?\w+\)?s?|none|null|true|false|todo|change_?me|your[_ -].*",
    re.IGNORECASE,
)
_RESULT_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, value_start: long, "
    "target: string, score: double>>, redacted_text string"
)


class Secret(NamedTuple):
    """A detected secret. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    value_start: int
    target: str | None = None
    score: float = 1.0


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, mask: str = "<SECRET>"
) -> DataFrame:
    """Add each text's ``secrets``, and ``redacted_text`` with their values replaced by ``mask``.

    Matches of :data:`SECRET_PATTERNS` are reported regardless of ``min_score``. Each text is also
    parsed into assignments, constants are propagated between variables, and every literal is
    scored by the most sensitive variable it reaches and by the length and character diversity of
    that variable's value. Literals scoring at least ``min_score`` are reported with the kind
    ``literal`` and that variable as ``target``.

    Findings may overlap, and are sorted by start offset and then by kind in the order above. Null
    and empty texts have no findings and are left unchanged. Texts of any length are scanned in
    full, in linear time and without a shuffle.
    """
    scanned = with_text_results(docs, partial(_scan, min_score, mask), _RESULT_SCHEMA)
    return scanned.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _scan(min_score: float, mask: str, texts: pa.Array) -> list[list]:
    findings, redacted = [], []
    for text in texts.to_pylist():
        has_operator = "=" in text or ":" in text
        secrets = list(_find_pattern_secrets(text, has_operator))
        if has_operator:
            secrets += _find_assigned_secrets(text, min_score)
        secrets.sort(key=lambda secret: (secret.start, _KINDS.index(secret.kind)))
        findings.append(secrets)
        redacted.append(_redact(text, secrets, mask) if secrets else None)
    return [findings, redacted]


def _find_pattern_secrets(text: str, has_operator: bool) -> Iterator[Secret]:
    for kind, pattern in SECRET_PATTERNS.items():
        if has_operator or kind != "assign":
            for match in pattern.finditer(text):
                if len(match[1]) >= MIN_VALUE_LENGTH:
                    yield Secret(kind, *match.span(), match.start(1))


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Secret]:
    """Propagate value lengths and character classes forward, then target scores backward."""
    assignments = parse_assignments(text)
    lengths, char_classes, scored_targets = [], [], []
    for assignment in assignments:
        assignment.literals = [
            span
            for span in assignment.literals
            if not _PLACEHOLDER_PATTERN.fullmatch(text, *span)
        ]
        literal_text = "".join(text[start:end] for start, end in assignment.literals)
        matched_classes = {
            pattern for pattern in _CHARACTER_CLASSES if pattern.search(literal_text)
        }
        length = len(literal_text) + sum(lengths[dep] for dep in assignment.uses)
        lengths.append(min(length, MIN_VALUE_LENGTH))
        char_classes.append(
            matched_classes.union(*(char_classes[dep] for dep in assignment.uses))
        )
        value_score = (
            lengths[-1]
            / MIN_VALUE_LENGTH
            * min(1.0, 0.1 + 0.35 * len(char_classes[-1]))
        )
        scored_targets.append(
            (score_name_sensitivity(assignment.target) * value_score, assignment.target)
        )
    for index, assignment in reversed(list(enumerate(assignments))):
        score, target = scored_targets[index]
        for dep in assignment.uses:
            scored_targets[dep] = max(scored_targets[dep], scored_targets[index])
        if score >= min_score:
            for start, end in assignment.literals:
                yield Secret(LITERAL, start, end, start, target, score)


def score_name_sensitivity(name: str) -> float:
    """Score how likely a variable or key with this name is to hold a secret, from 0 to 1."""
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    bigrams = [first + second for first, second in zip(words, words[1:])]
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in words + bigrams)


def _redact(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
