"""Contract tests shared by all operators that add columns to a documents DataFrame."""

import pytest
from pyspark.sql.functions import lit

from hoopstar.llm import bpe
from hoopstar.llm.decontamination import decontaminate
from hoopstar.llm.language_id import train_languages
from hoopstar.llm.license_scan import scan_licenses
from hoopstar.llm.quality import train_ranker
from hoopstar.llm.secret_scan import scan_secrets
from hoopstar.llm.substring_dedup import remove_repeated_passages
from tests.support.compare import assert_rows

OPERATORS = [
    "secrets",
    "benchmark",
    "licenses",
    "quality",
    "language",
    "tokens",
    "passages",
]
INTERNAL_COLUMN_NAMES = [
    "results",
    "spans",
    "doc_key",
    "text_key",
    "anchor",
    "start",
    "quality",
    "a.b",
]


@pytest.fixture(params=OPERATORS)
def operator(request, table, vocabulary):
    labels_df = table("doc_id long, quality int, text int", (0, 1, 0), (1, 0, 0))
    return {
        "secrets": scan_secrets,
        "benchmark": lambda df: decontaminate(
            df, table("item_id int, text string", (1, "cc"))
        ),
        "licenses": scan_licenses,
        "quality": lambda df: train_ranker(df, labels_df).score(df),
        "language": lambda df: train_languages(df.selectExpr("*", "'x' lang")).identify(
            df
        ),
        "tokens": lambda df: bpe.round_trip(df, vocabulary),
        "passages": lambda df: remove_repeated_passages(df, window=3),
    }[request.param]


def test_overwrites_output_columns_and_preserves_other_columns_and_duplicates(
    documents, operator
):
    docs_df = documents("cc by nc", "CC!! cc by nc", None)
    baseline_df = operator(docs_df)
    added_columns = [
        name for name in baseline_df.columns if name not in docs_df.columns
    ]
    extra_columns = [*INTERNAL_COLUMN_NAMES, *map(str.upper, added_columns)]
    result_df = operator(
        docs_df.union(docs_df).withColumns(dict.fromkeys(extra_columns, lit("own")))
    )
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *INTERNAL_COLUMN_NAMES]
    )
    aligned_df = result_df.select(
        *[f"`{name}`" for name in baseline_df.columns + INTERNAL_COLUMN_NAMES]
    )
    assert_rows(
        aligned_df,
        [(*row, *["own"] * len(INTERNAL_COLUMN_NAMES)) for row in baseline_df.collect()]
        * 2,
    )


def test_empty_input_returns_empty_result(documents, operator):
    assert operator(documents()).collect() == []


def test_invalid_utf8_does_not_fail_job(spark, operator):
    # Synthetic, deliberately malformed UTF-8.
    docs_df = spark.sql("SELECT 0L AS doc_id, string(X'61FF20C3') AS text")
    assert len(operator(docs_df).collect()) == 1
