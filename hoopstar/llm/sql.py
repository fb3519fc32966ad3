"""DuckDB SQL reference implementations of the corpus queries with exact results, used in tests."""

from string import ascii_lowercase, ascii_uppercase

_FOLDED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_SPACED_WORD = r"'[^\x20\x09-\x0D]+'"
_BARE_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(table: str, key: str, text: str, word_pattern: str, length: int) -> str:
    """Build a query that returns one row per word, with the n-gram starting at it as ``run``.

    ``place`` is the word's 1-based position and ``n`` is the text's word count. N-grams near the
    end of a text have fewer than ``length`` words.
    """
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT {key}, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT {key}, regexp_extract_all({text}, {word_pattern}) AS words FROM {table})
    )"""


NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("documents", "doc_id", _FOLDED, _SPACED_WORD, 5)})
    WHERE place = 1 OR place + 4 <= n
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT here, there
    FROM (
        SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
        FROM shingles a JOIN shingles b USING (run)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = here
    JOIN sizes b ON b.doc_id = there
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, n_shingles, min(here) AS component_id FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH runs AS ({_ngrams_sql("documents", "doc_id", _FOLDED, _BARE_WORD, 13)}
), windows AS (
    SELECT item_id, run, least(n, 13) AS length
    FROM ({_ngrams_sql("benchmark", "item_id", _FOLDED, _BARE_WORD, 13)})
    WHERE place = 1 OR place + 12 <= n
), candidates AS MATERIALIZED (
    SELECT doc_id, place, length, array_to_string(string_split(run, ' ')[:length], ' ') AS run
    FROM runs, (SELECT DISTINCT length FROM windows WHERE length < 13)
    UNION ALL SELECT doc_id, place, 13, run FROM runs
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + length)) AS hit
    FROM candidates JOIN windows USING (length, run)
), totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM documents LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, len(regexp_extract_all({_FOLDED}, {_BARE_WORD})) AS n_words, n_hit, n_items,
    items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents JOIN totals USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH windows AS (
    SELECT *, place + 49 <= n AND min(doc_id) OVER (PARTITION BY md5(run)) < doc_id AS repeated
    FROM ({_ngrams_sql("documents", "doc_id", "text", _SPACED_WORD, 50)})
), judged AS (
    SELECT doc_id, place, word,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM windows
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
