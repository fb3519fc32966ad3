"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output, and the data directory, which
contains ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves its
input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from hoopstar.llm import bpe
from hoopstar.llm.decontamination import decontaminate
from hoopstar.llm.jaccard_join import drop_near_duplicates
from hoopstar.llm.queries import (
    load_default_vocabulary,
    train_quality_ranker,
    read_table,
)
from hoopstar.llm.secret_scan import scan_secrets
from hoopstar.runtime.scratch import IterationCheckpointer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker, which includes all those with no words."""
    scored = train_quality_ranker(spark, docs, sf_dir).score(_wrap_documents(docs))
    return scored.filter("accepted").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    flagged = decontaminate(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(flagged.filter("NOT contaminated"), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets. No rows are dropped, and documents without secrets are unchanged."""
    return _unwrap_with_text(scan_secrets(_wrap_documents(docs)), "redacted_text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = bpe.encode(docs, load_default_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in ``document`` so result columns cannot overwrite it."""
    return docs.select("text", struct("*").alias("document"))


def _unwrap_with_text(df: DataFrame, text_col: str) -> DataFrame:
    """Flatten ``document`` with the text from ``text_col``, updating ``n_chars`` if it changed."""
    document = col("document")
    is_unchanged = col(text_col).eqNullSafe(col("text"))
    overrides = {
        "text": col(text_col),
        "n_chars": when(is_unchanged, document["n_chars"]).otherwise(length(text_col)),
    }
    names = df.schema["document"].dataType.names
    return df.select(
        *[overrides.get(name, document[name]).alias(name) for name in names]
    )
