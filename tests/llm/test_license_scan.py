import pytest

from hoopstar.llm import queries
from hoopstar.llm.license_scan import scan_licenses
from hoopstar.llm.license_templates import TEMPLATES, Template
from tests.llm.brute_force import bare_words, ngrams
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows
from tests.support.plans import get_physical_plan

NOTICES = (
    "Under the MIT license",
    "cc by nc CC-BY-NC cc by\nnc; under the_mit license. Apache License, Version 2.0",
    "mit license under the",
    "under a MIT license, cc or nc, Apache License version 20, über the MIT license",
    "under the MİT license, éunder the mit license",
    "x " * 50_000 + "cc by nc",
    *(". ".join(template.mandatory) for template in TEMPLATES),
)


def test_query_matches_brute_force(spark, documents, stored, tmp_path):
    texts = [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        *(text for (text,) in stored("documents", "text")),
    ]
    documents(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, words in enumerate(map(bare_words, texts)):
        matches = [
            (start, label)
            for phrase, label in queries.BASE_NOTICES.items()
            for start, ngram in enumerate(ngrams(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        ]
        padded_text, starts = f" {' '.join(words)} ", [start for start, _ in matches]
        template_labels = {
            template.label
            for template in TEMPLATES
            if all(
                f" {' '.join(bare_words(phrase))} " in padded_text
                for phrase in template.mandatory
            )
        }
        start_bounds = min(starts, default=None), max(starts, default=None)
        label_strings = (
            ",".join(sorted(labels))
            for labels in ({label for _, label in matches}, template_labels)
        )
        expected.append(
            (doc_id, len(words), len(matches), *start_bounds, *label_strings)
        )
    result_df = queries.license_labels(spark, str(tmp_path))
    rows = result_df.collect()
    assert_rows([row[:-1] for row in rows], expected)
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )
    plan = get_physical_plan(result_df)
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 1


def test_requires_all_mandatory_phrases_and_optional_phrases_increase_score(documents):
    template = Template("own", ("first part", "second"), ("nice extra words",))
    texts = [
        "first part",
        "second, First Part",
        "nice extra words second first part",
        None,
    ]
    result_df = scan_licenses(documents(*texts), [template])[
        "doc_id", "licenses", "license_score"
    ]
    assert_rows(
        result_df, [(0, [], 0.0), (1, ["own"], 0.5), (2, ["own"], 1.0), (3, [], 0.0)]
    )


@pytest.mark.parametrize(
    "templates", [[], [Template("a", ())], [Template("a", ("?",))]]
)
def test_rejects_templates_without_mandatory_words(documents, templates):
    with pytest.raises(ValueError, match="mandatory"):
        scan_licenses(documents("text"), templates)
