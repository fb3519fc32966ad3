import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopstar.llm import queries
from hoopstar.llm.fm_index import FMIndex, WaveletTree
from hoopstar.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force, made_up
from tests.support.compare import assert_rows

PASSAGE_STRATEGY = st.tuples(
    st.integers(-2, 3), st.lists(st.integers(1, 3), min_size=1, max_size=25)
)


def test_wavelet_tree_counts_smaller_symbols_and_prior_occurrences():
    rng = np.random.default_rng(0)
    text = rng.integers(0, 37, 256)
    symbols = rng.integers(0, 37, 257)
    positions = np.arange(257)
    expected = [
        (text < s).sum() + (text[:pos] == s).sum() for s, pos in zip(symbols, positions)
    ]
    assert WaveletTree(text).sorted_position(symbols, positions).tolist() == expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(PASSAGE_STRATEGY, min_size=1, max_size=6))
def test_matching_statistics_match_brute_force(passages):
    doc_ids = np.array([doc_id for doc_id, _ in passages])
    lengths = np.array([len(symbols) for _, symbols in passages])
    flat_symbols = np.concatenate([symbols for _, symbols in passages])
    expected = []
    for query_doc_id, symbols in passages:
        prior_text = b"\0".join(
            bytes(other) for doc_id, other in passages if doc_id < query_doc_id
        )
        for pos in range(len(symbols)):
            ends = range(pos, len(symbols) + 1)
            expected.append(
                max(end - pos for end in ends if bytes(symbols[pos:end]) in prior_text)
            )
    index = FMIndex(flat_symbols, lengths, doc_ids)
    assert (
        index.matching_statistics(flat_symbols, lengths, doc_ids).tolist() == expected
    )


@pytest.mark.parametrize(("window", "shard_words"), [(50, 200_000), (12, 300), (1, 50)])
def test_deduplication_matches_brute_force(table, as_on_a_cluster, window, shard_words):
    rng = random.Random(window)
    shared = made_up.words(rng, 70)
    padded = [
        made_up.words(rng, 30, 3) + shared + made_up.words(rng, 30, 3)
        for _ in range(60)
    ]
    texts = [
        *made_up.generate_near_duplicates(4, 15, 5, 300, 4),
        *map(" ".join, padded),
        *made_up.EDGE_CASE_TEXTS * 2,
    ]
    docs = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    docs += [
        docs[0],
        (None, texts[1]),
        (0, texts[1]),
        (docs[2][0], texts[3]),
        (None, None),
    ]
    result = remove_repeated_passages(
        table("doc_id long, text string", *docs), window, shard_words
    )
    expected = brute_force.deduplicate_passages(docs, window)
    assert_rows(
        [
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                brute_force.spaced_words(row.kept_text),
            )
            for row in result.collect()
        ],
        [
            (doc_id, len(words), len(words) - len(retained), retained)
            for doc_id, words, retained in expected
        ],
    )


def test_removes_passages_at_fifty_word_threshold_and_preserves_whitespace(documents):
    words = [f"w{n}" for n in range(50)]
    passage = " ".join(words)
    texts = [f"{passage} {passage}", "a\n" + "\t".join(words) + "\nb  c"]
    texts += [passage[3:], passage.upper()]
    result = (
        remove_repeated_passages(documents(*texts, None)).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in result] == [texts[0], "a\nb  c", *texts[2:], None]
    assert [list(map(tuple, row.removed_spans)) for row in result] == [
        [],
        [(1, 51)],
        [],
        [],
        [],
    ]


def test_many_duplicate_rows_get_identical_results(table):
    text = " ".join(f"w{n}" for n in range(400))
    docs = table("doc_id long, text string", (1, text), *[(2, text)] * 5_000)
    result = remove_repeated_passages(docs).groupBy("doc_id", "n_removed").count()
    assert_rows(result, [(1, 0, 1), (2, 400, 5_000)])


def test_repeated_passages_query_matches_brute_force(spark, medium_dir, stored):
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(retained),
            brute_force.sha256(" ".join(retained)),
        )
        for doc_id, words, retained in brute_force.deduplicate_passages(
            stored("documents", "doc_id", "text")
        )
    ]
    assert_rows(queries.repeated_passages(spark, medium_dir), expected)
