import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hoopstar.llm import queries
from hoopstar.llm.quality import fit_pairwise_weights, train_ranker, with_features
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return queries.read_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def ranker(spark, corpus, medium_dir):
    return queries.train_quality_ranker(spark, corpus, medium_dir)


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    first, second = rng.normal(size=(2, 50_000, 3))
    prefers_first = (rng.logistic(size=50_000) < (first - second) @ true_weights)[
        :, None
    ]
    weights = fit_pairwise_weights(
        np.where(prefers_first, first, second), np.where(prefers_first, second, first)
    )
    assert weights == pytest.approx(true_weights, abs=0.06)


def test_classifies_held_out_documents_of_both_classes(spark, medium_dir, stored):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = stored("labels", "doc_id", "quality")
    for target_class in (0, 1):
        is_correct = [
            rows[i].predicted == q
            for i, q in labels
            if q == target_class and rows[i].held_out
        ]
        assert np.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_affect_training(
    spark, corpus, ranker, medium_dir, tmp_path
):
    flipped_quality = when(queries.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = queries.read_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        queries.train_quality_ranker(spark, corpus.repartition(5), str(tmp_path))
        == ranker
    )


def test_sets_threshold_from_corpus_quantile(corpus, ranker):
    strict_ranker = ranker.rejecting(0.4, with_features(corpus))
    assert strict_ranker.score(corpus).filter("NOT accepted").count() == pytest.approx(
        400, abs=5
    )


def test_scores_full_text(documents, ranker, stored):
    high_quality_ids = {
        doc_id for doc_id, quality in stored("labels", "doc_id", "quality") if quality
    }
    clean_text = " ".join(
        [
            text
            for i, text in stored("documents", "doc_id", "text")
            if i in high_quality_ids
        ][:20]
    )
    # The trailing spam is synthetic test data.
    scored_df = ranker.score(
        documents(clean_text, clean_text + " BUY!! NOW!!" * 50_000)
    )
    assert_rows(scored_df.select("doc_id", "accepted"), [(0, True), (1, False)])


def test_edge_case_scores_are_in_range_and_blank_texts_score_zero(documents, ranker):
    for row in ranker.score(documents(*EDGE_CASE_TEXTS)).collect():
        assert 0 <= row.quality_score <= 1
        assert (row.text or "").split() or (row.quality_score, row.accepted) == (
            0,
            False,
        )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (0, 1), (1, None), (None, 0), (2, 0)], [(0, 1), (1, 0), (1, 1)]],
)
def test_accepts_all_non_blank_texts_without_preference_pairs(table, documents, labels):
    docs_df = documents("some words", "### ###", None)
    scored_df = train_ranker(docs_df, table(LABEL_SCHEMA, *labels)).score(docs_df)
    assert_rows(
        scored_df.select("doc_id", "accepted"), [(0, True), (1, True), (2, False)]
    )


def test_accepts_documents_at_threshold(table, documents):
    docs_df = documents("the same", "the same")
    assert (
        train_ranker(docs_df, table(LABEL_SCHEMA, (0, 0), (1, 1)))
        .score(docs_df)
        .first()
        .accepted
    )
