import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, when

from hoopstar.llm import queries
from hoopstar.llm.language_id import (
    CrossParser,
    LanguageModel,
    normalise,
    train_languages,
)
from tests.support.compare import assert_rows

LABELLED_SCHEMA = "doc_id long, lang string, text string"


def count_greedy_phrases(text: bytes, training_text: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in training_text:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


def test_phrase_counts_match_brute_force():
    rng = random.Random(0)
    source = "".join(rng.choices("abé, ", k=3_000)) + "c" * 37
    training_data, _ = normalise(pa.array([source]))
    random_texts = [
        "".join(rng.choices("aAbéÉz .", k=k)) for k in (0, 1, 255, 300, 3_000)
    ]
    long_phrase_texts = [
        source,
        source[700:] * 3,
        *("c" * k for k in (255, 256, 511, 5_000)),
    ]
    texts = pa.array(long_phrase_texts + random_texts)
    data, offsets = normalise(texts)
    parts = np.split(data, offsets[1:-1])
    expected = [
        count_greedy_phrases(part.tobytes(), training_data.tobytes()) for part in parts
    ]
    assert LanguageModel({"x": CrossParser(training_data)}).phrase_counts(
        texts
    ).tolist() == [expected]


def test_normalisation_is_independent_of_batch_position():
    data, offsets = normalise(pa.array([" 1 Ab,  c"] * 2))
    assert [part.tobytes() for part in np.split(data, offsets[1:-1])] == [b"ab c "] * 2


def test_classifies_held_out_texts_without_label_leakage(
    spark, medium_dir, stored, tmp_path
):
    masked_lang = when(queries.held_out(), "xx").otherwise(col("lang"))
    docs_df = queries.read_table(spark, medium_dir, "documents").withColumn(
        "lang", masked_lang
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.predicted_languages(spark, str(tmp_path)).collect()
    true_labels = dict(stored("documents", "doc_id", "lang"))
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_handles_edge_cases_and_ties_and_scores_full_text(table, documents):
    latin = "the cat sat on the mat"
    greek = "η γάτα κάθισε στο χαλί"
    rows = [(1, "en", latin), (1, "en", latin), (2, "zz", latin), (None, "el", greek)]
    rows += [(3, None, "qq"), (4, "no", None), (5, "no", "1")]
    model = train_languages(table(LABELLED_SCHEMA, *rows))
    assert list(model.parsers) == ["el", "en", "zz"]
    texts = [
        None,
        "",
        "12 — !?",
        "THE CAT SAT",
        f"{latin} " * 2_000 + f"{greek} " * 20_000,
    ]
    assert_rows(
        model.identify(documents(*texts)).drop("text"),
        [
            (0, "und", 0.0),
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "en", 0.5),
            (4, "el", 1.0),
        ],
    )


def test_training_sample_size_is_bounded(table):
    rows = [(n, "en", f"{'word ' * 1_000}{chr(97 + n)}") for n in range(20)]
    assert (
        train_languages(table(LABELLED_SCHEMA, *rows), sample_chars=100)
        .parsers["en"]
        .states
        <= 204
    )


def test_sampling_keeps_all_languages_with_duplicates_null_ids_and_non_alphabetic_rows(
    spark,
):
    ids_df = spark.range(5_000)
    language_dfs = [
        ids_df.selectExpr(
            "id AS doc_id", "'rare' AS lang", "IF(id = 7, 'word', id || '') AS text"
        ),
        ids_df.selectExpr("id", "'copied'", "'the same words'"),
        ids_df.selectExpr("NULL", "'unnumbered'", "'words ' || id"),
    ]
    model = train_languages(
        language_dfs[0].union(language_dfs[1]).union(language_dfs[2]), sample_docs=1
    )
    assert list(model.parsers) == ["copied", "rare", "unnumbered"]


def test_foreign_quotation_is_not_learned_as_document_language(table, documents):
    rng = random.Random(1)

    def generate_text(alphabet: str) -> str:
        return "".join(rng.choices(f"{alphabet} ", k=300))

    quotation = generate_text("xyz")
    rows = [(alphabet, generate_text(alphabet)) for alphabet in ("abc", "xyz") * 10]
    rows.append(("abc", f"{generate_text('abc')}\n{quotation}"))
    model = train_languages(table("lang string, text string", *rows))
    assert model.identify(documents(quotation)).first().lang_pred == "xyz"


def test_predicts_undetermined_without_training_labels(table, documents):
    result_df = train_languages(table(LABELLED_SCHEMA)).identify(documents("words"))
    assert_rows(result_df, [(0, "words", "und", 0.0)])
