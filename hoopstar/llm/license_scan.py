"""Licence detection in pure Spark SQL, using a positional index of each phrase's rarest words.

The index is as small as the templates and is embedded in the query plan, so the scan is a single
projection with no shuffle or Python worker.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    flatten,
    floor,
    inline,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from hoopstar.llm.frames import sanitized_text
from hoopstar.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_phrase(phrase: str) -> tuple[str, ...]:
    """Split a template phrase into words, using the same rules as for documents."""
    return tuple(re.findall(WORD_PATTERN, phrase.translate(_LOWERCASE_TABLE)))


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Annotate each document with the licences detected in its text.

    Text is split on non-alphanumeric ASCII characters, with A-Z lowercased, and its rare licence
    words are looked up in the index. A phrase is a candidate when the postings of its two rarest
    words imply the same start position, and is then verified word by word. A template matches if
    all its mandatory phrases occur. Added columns:

    * ``n_words``: the word count;
    * ``phrases``: every occurrence, sorted by ``start`` (zero-based word offset) and ``phrase``;
    * ``licenses``: the sorted, distinct labels of the matching templates;
    * ``license_score``: the highest IDF-weighted phrase coverage of a matching template, or 0.

    Null or empty texts have no words and no licences. Texts are never truncated.
    """
    index = PhraseIndex(templates)
    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )

    def build_result(words: Column, matches: Column) -> Column:
        phrase_ids = array_distinct(matches["number"])
        phrases = transform(
            matches,
            lambda m: struct(m["start"].alias("start"), index.text(m).alias("phrase")),
        )
        return _bind_once(
            _bind_once(phrase_ids, index.applying_templates),
            lambda matched_templates: struct(
                size(words).cast("long").alias("n_words"),
                sort_array(phrases).alias("phrases"),
                sort_array(array_distinct(matched_templates["label"])).alias(
                    "licenses"
                ),
                coalesce(array_max(matched_templates["score"]), lit(0.0)).alias(
                    "license_score"
                ),
            ),
        )

    scan_results = transform(
        array(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)),
        lambda words: _bind_once(
            index.places(words), lambda matches: build_result(words, matches)
        ),
    )
    base_docs = docs.drop("n_words", "phrases", "licenses", "license_score")
    return base_docs.select("*", inline(scan_results))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


class PhraseIndex:
    """Positional index of template phrases, keyed by each phrase's two highest-IDF words.

    A word's IDF decreases with the number of licences that use it. Ties go to the longer word,
    which is also likely to be rarer in ordinary text.
    """

    def __init__(self, templates: Sequence[Template]):
        self.templates = templates
        labelled_phrases = {
            (template.label, tokenize_phrase(phrase))
            for template in templates
            for phrase in template.mandatory + template.supporting
        }
        self.phrases = sorted({phrase for _, phrase in labelled_phrases})
        if not (
            templates and all(self.phrases) and all(t.mandatory for t in templates)
        ):
            raise ValueError(
                "every template needs a mandatory phrase, and every phrase a word"
            )
        labelled_words = {
            (label, word) for label, phrase in labelled_phrases for word in phrase
        }
        license_counts = Counter(word for _, word in labelled_words)
        n_licenses = len({template.label for template in templates})
        self.idf = {
            word: math.log(1 + n_licenses / count)
            for word, count in license_counts.items()
        }
        self.rarest = defaultdict(list)
        self.second_rarest = defaultdict(list)
        for phrase_id, phrase in enumerate(self.phrases):
            ranked = sorted(
                enumerate(phrase), key=lambda item: (-self.idf[item[1]], -len(item[1]))
            )
            for postings, (offset, word) in zip(
                (self.rarest, self.second_rarest), ranked * 2
            ):
                postings[word].append((phrase_id, offset))

    def places(self, words: Column) -> Column:
        """Find phrase matches in ``words``, as structs of ``start`` and ``number`` (phrase id)."""
        indexed_words = sorted({*self.rarest, *self.second_rarest})
        hit_positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(indexed_words), pos))
        )
        candidates = _bind_once(
            hit_positions,
            lambda positions: array_intersect(
                self._alignments(self.rarest, words, positions),
                self._alignments(self.second_rarest, words, positions),
            ),
        )
        n_phrases = len(self.phrases)
        decoded = transform(
            F.filter(candidates, lambda code: code >= 0),
            lambda code: struct(
                floor(code / n_phrases).alias("start"),
                (code % n_phrases).cast("int").alias("number"),
            ),
        )

        def is_exact_match(candidate: Column) -> Column:
            phrase = self._words(candidate)
            return (
                F.slice(words, candidate["start"].cast("int") + 1, size(phrase))
                == phrase
            )

        return F.filter(decoded, is_exact_match)

    def _alignments(
        self, postings: dict[str, list], words: Column, positions: Column
    ) -> Column:
        """Encode each posting's phrase id and implied start as one integer, for intersection."""
        n_phrases = len(self.phrases)
        shifts = map_from_arrays(
            lit(list(postings)),
            lit(
                [
                    [phrase_id - offset * n_phrases for phrase_id, offset in p]
                    for p in postings.values()
                ]
            ),
        )
        alignments = transform(
            positions,
            lambda pos: transform(
                try_element_at(shifts, words[pos]),
                lambda shift: pos.cast("long") * n_phrases + shift,
            ),
        )
        return flatten(array_compact(alignments))

    def _words(self, match: Column) -> Column:
        return split(self.text(match), " ")

    def text(self, match: Column) -> Column:
        """Return the matched phrase as a space-separated string."""
        return lit([" ".join(phrase) for phrase in self.phrases])[match["number"]]

    def applying_templates(self, phrase_ids: Column) -> Column:
        """Return ``label`` and ``score`` for each template whose mandatory phrases all matched."""

        def has_phrase(phrase: str) -> Column:
            return array_contains(
                phrase_ids, self.phrases.index(tokenize_phrase(phrase))
            )

        def score_template(template: Template) -> Column:
            weights = {
                phrase: sum(self.idf[word] for word in tokenize_phrase(phrase))
                for phrase in template.mandatory + template.supporting
            }
            missing_weight = sum(
                (~has_phrase(p)).cast("int") * weights[p] for p in template.supporting
            )
            score = lit(1.0) - missing_weight / sum(weights.values())
            has_all_mandatory = array_min(array(*map(has_phrase, template.mandatory)))
            label = lit(template.label)
            return when(
                has_all_mandatory, struct(label.alias("label"), score.alias("score"))
            )

        return array_compact(array(*map(score_template, self.templates)))
