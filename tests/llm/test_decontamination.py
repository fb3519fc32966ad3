import random

import pytest

from hoopstar.llm import queries
from hoopstar.llm.decontamination import decontaminate
from tests.llm import brute_force, made_up
from tests.support.compare import assert_rows

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(13, 1 << 20), (5, 1 << 20), (5, 1_200)]
)
def test_hits_match_brute_force(table, documents, window, automaton_bytes):
    rng = random.Random(window)
    lengths = [3, 4, 4, 6, 12, 13, 14, 30, 200, 400]
    items = [
        (n * 7, " ".join(made_up.words(rng, size, 4))) for n, size in enumerate(lengths)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (None, "one"),
        (7, "again again"),
        (100, items[3][1]),
        items[0],
    ]
    items += [(101, items[3][1][3:]), (102, items[3][1][6:])]
    texts = [" ".join(made_up.words(rng, rng.randint(0, 300), 5)) for _ in range(60)]
    texts += [f"w9 {text.upper()}, w1" for _, text in items[:10]] + list(
        made_up.EDGE_CASE_TEXTS
    )
    result_df = decontaminate(
        documents(*texts), table(ITEM_SCHEMA, *items), window, 5, automaton_bytes
    )
    expected = brute_force.find_benchmark_matches(list(enumerate(texts)), items, window)
    for row, (_, words, hits, item_ids) in zip(
        result_df.orderBy("doc_id").collect(), expected, strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hits),
            item_ids,
        )
        assert {pos for span in row.hit_spans for pos in range(*span)} == hits
        clean_words = [word for pos, word in enumerate(words) if pos not in hits]
        assert brute_force.bare_words(row.clean_text) == clean_words
        assert hits or row.clean_text == row.text


def test_flags_contamination_at_five_percent_overlap(table, documents):
    docs_df = documents("leak " + "x " * 19, "leak " + "x " * 20, "x", None)
    result_df = decontaminate(docs_df, table(ITEM_SCHEMA, (1, "Leak!"))).select(
        "doc_id", "contaminated"
    )
    assert_rows(result_df, [(0, True), (1, False), (2, False), (3, False)])


def test_windows_do_not_cross_item_or_document_boundaries(table, documents):
    result_df = decontaminate(
        documents("a b", "c d e"), table(ITEM_SCHEMA, (1, "a b c"), (2, "d e f")), 3
    )
    assert_rows(result_df.select("n_hit"), [(0,), (0,)])


def test_empty_benchmark_leaves_text_unchanged(table, documents):
    result_df = decontaminate(documents("a b", None), table(ITEM_SCHEMA))
    assert_rows(result_df.select("n_hit", "clean_text"), [(0, "a b"), (0, None)])


def test_query_matches_brute_force(spark, medium_dir, stored):
    matches = brute_force.find_benchmark_matches(
        stored("documents", "doc_id", "text"), stored("benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, words, hits, item_ids in matches:
        item_summary = len(item_ids), brute_force.sha256(",".join(item_ids))
        expected.append(
            (
                doc_id,
                len(words),
                len(hits),
                *item_summary,
                20 * len(hits) >= len(words) > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, medium_dir), expected)
