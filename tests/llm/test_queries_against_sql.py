"""Compare the exact corpus queries with their reference SQL on regular and edge-case rows."""

import pytest

from hoopstar.llm import queries, sql
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows, run_statement
from tests.support.plans import assert_scalable, before_every_write


@pytest.fixture(scope="module")
def data_dir(documents, table, stored, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for (text,) in stored("documents", "text")),
        *EDGE_CASE_TEXTS,
    ]
    items = [
        *stored("benchmark", "item_id", "text"),
        (900, "One"),
        (1_000, "one"),
        (901, None),
    ]
    documents(*texts).write.parquet(f"{corpus_dir}/documents.parquet")
    table("item_id long, text string", *items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_overlap", "repeated_passages"]
)
def test_query_matches_sql_without_cross_join(spark, data_dir, name):
    with before_every_write(assert_scalable):
        result = getattr(queries, name)(spark, data_dir)
    assert_scalable(result)
    schema, expected = run_statement(data_dir, getattr(sql, name.upper()))
    assert result.dtypes == schema
    assert_rows(result, expected)
