"""Queries that run each corpus operator over a full table and return flat result columns.

The data directory holds ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings`` as
Parquet. Texts and lists are reported as SHA-256 digests, so that runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from hoopstar.llm import bpe, url_filter
from hoopstar.llm.decontamination import decontaminate
from hoopstar.llm.jaccard_join import find_near_duplicate_groups
from hoopstar.llm.language_id import train_languages
from hoopstar.llm.license_scan import scan_licenses
from hoopstar.llm.neighbours import find_nearest_neighbours
from hoopstar.llm.quality import QualityRanker, train_ranker
from hoopstar.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from hoopstar.llm.substring_dedup import remove_repeated_passages
from hoopstar.llm.url_filter import ALLOW, BLOCK, ListedRule
from hoopstar.runtime import folders

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)
# Short licence notices whose positions are reported, mapped to their labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Return a predicate on ``doc_id`` for the 25% holdout set, which no model is trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_ranker(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityRanker:
    """Train a ranker on ``docs`` and the ``labels`` table, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return train_ranker(docs.filter(~held_out()), labels.filter(~held_out()))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(folder, TOKENIZER_FILE))


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, and their spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return _join_with_commas(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(_join_with_commas("item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and its :data:`BASE_NOTICES` match positions."""
    label_map = map_from_arrays(
        lit(list(BASE_NOTICES)), lit(list(BASE_NOTICES.values()))
    )
    notices = F.filter("phrases", lambda match: match["phrase"].isin(*BASE_NOTICES))
    base_labels = array_distinct(
        transform(notices, lambda match: label_map[match["phrase"]])
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(notices).alias("n_base"),
        array_min(notices["start"]).alias("first_word"),
        array_max(notices["start"]).alias("last_word"),
        _join_with_commas(sort_array(base_labels)).alias("base_labels"),
        _join_with_commas("licenses").alias("labels"),
        col("license_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, using :data:`URL_RULES` matches as labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_rules(url_filter.apply_listed_rules(pages, URL_RULES))
    return url_filter.filter_urls(pages, URL_RULES, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_quality_ranker(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        col("quality_score").alias("score"),
        col("accepted").cast("int").alias("predicted"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_languages(docs.filter(~held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_vocabulary()
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(_join_with_commas(col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each ``vec_id`` divisible by 20, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_text = coalesce("kept_text", lit(""))
    normalised_text = trim(
        regexp_replace(deduplicated_text, r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )
