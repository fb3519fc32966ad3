import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopstar.llm.automaton import ROOT, SuffixAutomaton
from hoopstar.llm.frames import slice_texts
from hoopstar.llm.words import ALPHANUMERIC_WORDS, EXACT_WORDS, Words, WordSpans
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb é\0,\n\x1c", max_size=60), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    ("rule", "split"),
    [
        (EXACT_WORDS, brute_force.spaced_words),
        (ALPHANUMERIC_WORDS, brute_force.bare_words),
    ],
)
@settings(deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(rule, split, texts):
    words = Words(pa.array(["before", *texts], pa.string())[1:], rule)
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    for length in (1, 3):
        expected = [
            ngram for text in texts for ngram in brute_force.ngrams(split(text), length)
        ]
        hashes = words.run_hashes(words.run_starts(length), length).tolist()
        assert (
            len(set(zip(expected, hashes, strict=True)))
            == len({*expected})
            == len({*hashes})
        )


def test_hashes_long_words_without_truncation():
    long_words = ["a" * pos + "b" + "a" * (999 - pos) for pos in range(1_000)]
    assert (
        len(set(Words(pa.array([" ".join(long_words)]), EXACT_WORDS).hashes)) == 1_000
    )


def test_spans_merge_within_a_text_but_not_across_texts():
    words = Words(pa.array(["a b\nc d", "e f  g", "h"]), EXACT_WORDS)
    spans = WordSpans(words, np.array([4, 2, 3]), np.array([5, 3, 4]))
    assert spans.to_arrow().to_pylist() == [
        [{"start": 2, "end": 4}],
        [{"start": 0, "end": 1}],
        [],
    ]
    assert spans.cut_out() == [b"a b\n", b"f  g", None]


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", None, "b" * 50, "", "cc", "d"])
    assert [t for row_slice in slice_texts(texts, 5) for t in texts[row_slice]] == list(
        texts
    )
    assert slice_texts(texts[:0]) == []


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=4))
def test_suffix_automaton_recognizes_exactly_the_substrings(sequences):
    transitions = SuffixAutomaton(sequences).moves

    def collect_paths(state: int, path: tuple) -> set[tuple]:
        return {path}.union(
            *(
                collect_paths(target, (*path, symbol))
                for symbol, target in transitions[state].items()
            )
        )

    substrings = {
        ngram
        for s in sequences
        for n in range(13)
        for ngram in brute_force.ngrams(s, n)
    }
    assert collect_paths(ROOT, ()) == substrings | {()}
    assert len(transitions) <= 2 * sum(map(len, sequences)) + 1
