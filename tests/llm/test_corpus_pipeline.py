"""Corpus pipeline tests. The credential in this file is fake test data."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from hoopstar.llm import queries
from hoopstar.runtime.scratch import materialize
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outputs(spark, medium_dir):
    """Return the pipeline input and each stage's output as rows keyed by document ID."""
    stage_dfs = [queries.read_table(spark, medium_dir, "documents")]
    for stage in STAGES.values():
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [{row.doc_id: row for row in df.collect()} for df in stage_dfs]


def get_doc_texts(docs: dict) -> list[tuple]:
    return [(doc_id, row.text) for doc_id, row in docs.items()]


def test_quality_filter_keeps_only_high_quality_documents(outputs, stored):
    labels = stored("labels", "doc_id", "quality")
    assert (
        sum((doc_id in outputs[1]) != quality for doc_id, quality in labels)
        <= len(labels) / 100
    )
    assert outputs[1].items() <= outputs[0].items()


def test_deduplication_keeps_lowest_id_per_group(outputs):
    canonical_ids = {
        group_id
        for *_, group_id in brute_force.near_duplicate_groups(get_doc_texts(outputs[1]))
    }
    assert (
        outputs[2]
        == {doc_id: outputs[1][doc_id] for doc_id in canonical_ids}
        != outputs[1]
    )


def test_decontamination_removes_benchmark_passages_and_preserves_clean_documents(
    outputs, stored
):
    before = outputs[2]
    after = outputs[3]
    items = stored("benchmark", "item_id", "text")
    for doc_id, words, hits, _ in brute_force.find_benchmark_matches(
        get_doc_texts(before), items
    ):
        assert (doc_id in after) == (20 * len(hits) < len(words))
        assert hits or after[doc_id] == before[doc_id]
    assert not any(
        hits
        for _, _, hits, _ in brute_force.find_benchmark_matches(
            get_doc_texts(after), items
        )
    )


def test_masks_secrets_and_updates_char_counts(outputs):
    before, after = outputs[3], outputs[4]
    changed_ids = {doc_id for doc_id in before if after[doc_id] != before[doc_id]}
    assert (
        changed_ids
        == {i for i, row in before.items() if 'token = "' in row.text}
        != set()
    )
    assert all('token = "<SECRET>"' in after[doc_id].text for doc_id in changed_ids)
    assert all(row.n_chars == len(row.text) for row in after.values())


def test_run_returns_tokens_for_retained_documents(
    spark, medium_dir, outputs, vocabulary
):
    rows = corpus_pipeline.run(spark, medium_dir).collect()
    assert_rows(rows, outputs[5].values())
    decoded = vocabulary.decode(pa.array([row.token_ids for row in rows]))
    assert_rows(zip([row.doc_id for row in rows], decoded), get_doc_texts(outputs[4]))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, table, small_dir, name
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 9_000),
        (None, "no id"),
        *[(9_999, "token=made-up-1")] * 2,
    ]
    extra_columns = [
        "document",
        "accepted",
        "features",
        "n_words",
        "secrets",
        "component_id",
        "row",
        "a.b",
    ]
    docs_df = table("doc_id long, text string", *rows).withColumns(
        dict.fromkeys(extra_columns, lit("own"))
    )
    result_df = STAGES[name](spark, docs_df, small_dir)
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes
    assert {row[column] for row in result_df.collect() for column in extra_columns} == {
        "own"
    }
    assert STAGES[name](spark, docs_df.limit(0), small_dir).collect() == []
