import itertools
import random

import numpy as np
import pytest

from hoopstar.llm import jaccard_join, queries, shingles
from hoopstar.llm.components import connected_components
from hoopstar.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from hoopstar.llm.signature_tree import SignatureTree
from tests.llm import brute_force, made_up
from tests.support.compare import assert_rows

SCHEMA = "doc_id long, text string"


def build_signature_tree(token_sets: list[set[int]]) -> SignatureTree:
    sizes = np.array([len(tokens) for tokens in token_sets])
    return SignatureTree(
        np.array([t for tokens in token_sets for t in tokens]), sizes, sizes
    )


@pytest.mark.parametrize(
    ("count", "percent"), [(1, 80), (2, 80), (37, 50), (300, 80), (300, 100)]
)
def test_signature_tree_pairs_match_brute_force(count, percent):
    rng = random.Random(count)
    bases = [
        rng.sample(range(10**6), rng.randint(1, 30)) for _ in range(count // 3 + 1)
    ]
    token_sets = [
        {t for t in rng.choice(bases) if rng.random() < 0.95} | {0}
        for _ in range(count)
    ]
    expected = {
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(token_sets), 2)
        if 100 * len(a & b) >= percent * len(a | b)
    }
    all_edges, spanning_edges = (
        [
            edge[:2]
            for edge in build_signature_tree(token_sets).links(
                percent, np.arange(count), spanning
            )
        ]
        for spanning in (False, True)
    )
    assert sorted(all_edges) == sorted(expected)
    assert brute_force.find_connected_components(
        spanning_edges
    ) == brute_force.find_connected_components(expected)


def test_signature_tree_compares_near_duplicates_once_and_prunes_unrelated_sets(
    monkeypatch,
):
    token_sets = [
        set(range(n % 2 * 100, n % 2 * 100 + 100)) - {n % 200} for n in range(500)
    ]
    tree = build_signature_tree(token_sets)
    comparisons = []
    original_overlap = tree._overlap
    monkeypatch.setattr(
        tree,
        "_overlap",
        lambda *pair: comparisons.append(pair) or original_overlap(*pair),
    )
    assert (
        len(list(tree.links(80, np.arange(500), spanning=True)))
        == len(comparisons)
        == 498
    )


def test_connected_components_handles_long_chain_star_and_degenerate_edges(table):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 450))]
    components_df = connected_components(
        table("a long, b long", *edges, *edges[:3], (7, 7), (9, None))
    )
    assert_rows(
        components_df,
        [
            p
            for p in brute_force.find_connected_components(edges).items()
            if p[0] != p[1]
        ],
    )


def test_groups_match_brute_force_with_edge_cases_and_small_blocks(
    table, as_on_a_cluster
):
    texts = [
        *made_up.generate_near_duplicates(1, 25, 6, 80, 3),
        *made_up.generate_near_duplicates(5, 2, 150, 120, 5),
    ]
    docs = list(
        enumerate([*made_up.EDGE_CASE_TEXTS, *made_up.EDGE_CASE_TEXTS, *texts], -20)
    )
    docs += [docs[30], (None, texts[0]), (None, None), (docs[40][0], texts[1])]
    groups_df = find_near_duplicate_groups(table(SCHEMA, *docs), block_shingles=9_000)
    assert_rows(groups_df, brute_force.near_duplicate_groups(docs))


def test_threshold_is_inclusive_and_grouping_is_transitive(documents):
    words = [f"w{n}" for n in range(40)]
    texts = [
        " ".join(words[: num_shingles + 4]) for num_shingles in (16, 20, 25, 32, 12)
    ]
    groups_df = find_near_duplicate_groups(documents(*texts))
    assert_rows(groups_df, [(0, 16, 0), (1, 20, 0), (2, 25, 0), (3, 32, 3), (4, 12, 4)])


def test_finds_all_similar_pairs_of_distinct_sets(table):
    docs = list(enumerate(made_up.generate_near_duplicates(2, 8, 40, 40, 4)))
    result = find_similar_pairs(
        table(SCHEMA, *docs), width=2, percent=65, block_shingles=9_000
    )
    canonical_ids = {
        brute_force.shingles(text, 2): doc_id for doc_id, text in reversed(docs)
    }
    expected_pairs = brute_force.find_jaccard_pairs(
        [docs[doc_id] for doc_id in canonical_ids.values()], 2, 65
    )
    assert_rows(
        result.pairs,
        [(*pair, similarity) for pair, similarity in expected_pairs.items()],
    )
    id_mapping = [
        (doc_id, canonical_ids[brute_force.shingles(text, 2)])
        for doc_id, text in docs
        if text
    ]
    assert_rows(
        result.copies,
        [
            (doc_id, canonical_id)
            for doc_id, canonical_id in id_mapping
            if doc_id != canonical_id
        ],
    )


def test_finds_all_pairs_of_small_sets_near_threshold(table):
    rng, texts = random.Random(6), set()
    for cluster in range(40):
        shared_words = [f"{cluster}-{n}" for n in range(rng.randint(3, 30))]
        for variant in range(30):
            unique_words = [
                f"{cluster}-{variant}-{n}" for n in range(rng.choice([0, 0, 1, 2, 3]))
            ]
            texts.add(
                " ".join(
                    [word for word in shared_words if rng.random() < 0.85]
                    + unique_words
                )
            )
    docs = list(enumerate(sorted(texts)))
    expected_pairs = brute_force.find_jaccard_pairs(docs, width=1)
    assert list(expected_pairs.values()).count(0.8) > 100
    assert_rows(
        find_similar_pairs(table(SCHEMA, *docs), width=1).pairs.drop("similarity"),
        expected_pairs,
    )
    groups_df = find_near_duplicate_groups(
        table(SCHEMA, *docs), width=1, block_shingles=6_000
    )
    assert_rows(groups_df, brute_force.near_duplicate_groups(docs, width=1))


def test_block_sizes_stay_bounded_with_skewed_cluster_and_boilerplate(
    documents, monkeypatch
):
    rng, block_sizes = random.Random(3), []
    original = made_up.words(rng, 300)
    footer = made_up.words(rng, 60)
    near_duplicates = [
        made_up.apply_random_edits(rng, original, 2) for _ in range(1_500)
    ]
    unrelated = [made_up.words(rng, 30) + footer for _ in range(1_500)]
    original_join_blocks = jaccard_join._join_blocks

    def record_block_sizes(distinct, percent, blocks, spanning):
        block_sizes.extend(
            row["count"] for row in blocks.groupBy("leader", "block").count().collect()
        )
        return original_join_blocks(distinct, percent, blocks, spanning)

    monkeypatch.setattr(jaccard_join, "_join_blocks", record_block_sizes)
    docs_df = documents(*map(" ".join, near_duplicates + unrelated))
    groups_df = find_near_duplicate_groups(docs_df, block_shingles=130_000)
    assert_rows(
        groups_df.drop("n_shingles"), [(n, 0 if n < 1_500 else n) for n in range(3_000)]
    )
    assert max(block_sizes) < 250 and sum(block_sizes) < 5 * 1_500


def test_heavily_duplicated_rows_do_not_skew_batches(table, monkeypatch):
    text = " ".join(made_up.words(random.Random(4), 60))
    batch_sizes = []
    docs = [(7, text), (None, None), (None, text), (8, "no partner")] * 600
    docs += [
        (7, "other words"),
        (2, f"{text} more"),
        (9, text),
        (10, "Other words"),
    ] * 2
    assign_batches = shingles._dealt

    def record_batch_sizes(texts, batches):
        batched_df = assign_batches(texts, batches)
        batch_sizes.extend(
            row["count"] for row in batched_df.groupBy("batch").count().collect()
        )
        return batched_df

    monkeypatch.setattr(shingles, "_dealt", record_batch_sizes)
    monkeypatch.setattr(shingles, "BATCH_BYTES", 30_000)
    distinct_docs = list(dict.fromkeys(docs))
    expected_by_row = dict(
        zip(distinct_docs, brute_force.near_duplicate_groups(distinct_docs))
    )
    assert_rows(
        find_near_duplicate_groups(table(SCHEMA, *docs)),
        [expected_by_row[row] for row in docs],
    )
    assert max(batch_sizes) <= 12


def test_drop_near_duplicates_keeps_one_full_row_per_group(table):
    rows = [
        (5, "a b c", "copy"),
        (3, "A  b c", "first"),
        (7, "twice", "same"),
        (7, "twice", "same"),
        (8, None, None),
        (9, "", None),
        (None, "a b c", "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        table("doc_id long, text string, goes string", *rows)
    )
    assert_rows(deduplicated_df, [rows[1], rows[2], *rows[4:]])


def test_empty_input_returns_no_groups(documents):
    groups_df = find_near_duplicate_groups(documents())
    assert (groups_df.columns, groups_df.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_query_matches_brute_force(spark, medium_dir, stored):
    expected = brute_force.near_duplicate_groups(stored("documents", "doc_id", "text"))
    assert_rows(queries.near_duplicates(spark, medium_dir), expected)
