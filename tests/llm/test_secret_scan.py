"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re

import pytest

from hoopstar.llm import queries
from hoopstar.llm.secret_scan import scan_secrets
from tests.llm.brute_force import sha256
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows

SECRET_LITERAL_CASES = {
    'db_pwd = "made up 4 test"': ["made up 4 test"],
    '{"clientSecret": "Fake-Value-1", "user": "Fake-User-1"}': ["Fake-Value-1"],
    "export SIGNING_KEY=bm90+cmVhbA==": ["bm90+cmVhbA=="],
    "auth:\n  passphrase: not-real-99 # note": ["not-real-99"],
    'private_key: str = "fake key 123"': ["fake key 123"],
    "settings['api_key'] = 'fake!key!1'": ["fake!key!1"],
    "creds = {'password' => 'fake pass 1'}; pwd := `fake pass 2`": [
        "fake pass 1",
        "fake pass 2",
    ],
    'a = "Fake1"\nb = a\nc = "half2"\npassword = b + c': ["Fake1", "half2"],
    "BASE=fake-value-7\nDB_PASSWORD=${BASE}": ["fake-value-7"],
    'tail = "fake1234"\nauthorization = f"Bearer {tail}"': [
        "fake1234",
        "Bearer {tail}",
    ],
    'pwd = "Fak1"\npwd += "e2e3"': ["Fak1", "e2e3"],
    "https://example.com/?user=me&access_token=fake123abc&x=1": ["fake123abc"],
    'private_key = """\nNotAKey1\nNotAKey2\n"""\nx = """y"""': [
        "\nNotAKey1\nNotAKey2\n"
    ],
    "tls:\n  private_key: |\n    NotAKey1\n    NotAKey2\n  port: 443": [
        "NotAKey1\n    NotAKey2"
    ],
    'a = "fake-old-1"\na = read()\npwd = a': [],
    'pwd = os.environ["PWD_1"]\npwd = get_password1("Main1234")': [],
    'password_file = "/run/Fake1234"\ngreeting = "Hello World 1"': [],
    'pwd = "<your password 1>"\npwd = "********"\npwd = ""\npwd == "compared 123"': [],
    "She said: it's no secret: nobody knows.": [],
}
SECRET_PATTERN_TEXTS = (
    "é\N{GRINNING FACE} TOKEN : 'abcdefgh' token=short secret=token=abcdefgh",
    'to\N{KELVIN SIGN}en=abcdefgh ſecret=abcdefgh token\t=abcdefgh Api_Key"="a.b-c_d/e',
    "AKIA" + "X" * 11 + " AKIA" + "X" * 12 + " xAKIAAKIA" + "0" * 40,
    "a" * 31 + " " + "0f" * 16 + "F" + "1" * 33 + ' token="' + "ab" * 20,
    "token=token :abcdefghij",
)


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(assign_regex, text, re.I | re.A) if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *m.span()) for kind, matches in matches_by_kind.items() for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanned(documents):
    return {
        row.text: row
        for row in scan_secrets(documents(*SECRET_LITERAL_CASES)).collect()
    }


@pytest.mark.parametrize("text", SECRET_LITERAL_CASES)
def test_scores_literals_by_assignment_target(scanned, text):
    literals = [
        text[s.start : s.end] for s in scanned[text].secrets if s.kind == "literal"
    ]
    assert literals == SECRET_LITERAL_CASES[text]
    assert not any(value in scanned[text].redacted_text for value in literals)


def test_redaction_merges_overlapping_spans_and_preserves_variable_name(documents):
    row = scan_secrets(documents(f'é token = "{"ab12" * 10}" end')).first()
    assert [secret.kind for secret in row.secrets] == ["assign", "hex", "literal"]
    assert row.redacted_text == 'é token = "<SECRET>" end'


def test_propagates_constant_through_long_self_concatenation_chain(documents):
    chain = "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(20_000))
    (secret,) = (
        scan_secrets(documents(f'v0 = "a1"\n{chain}pwd = v20000')).first().secrets
    )
    assert (secret.start, secret.end, secret.target) == (6, 8, "pwd")


def test_texts_without_secrets_are_unchanged(documents):
    for row in scan_secrets(
        documents(*EDGE_CASE_TEXTS, "=", ": : =", "]=1", '"' * 999 + "=")
    ).collect():
        assert (row.secrets, row.redacted_text) == ([], row.text)


def test_secret_spans_query_matches_brute_force(spark, documents, stored, tmp_path):
    texts = [
        *SECRET_PATTERN_TEXTS,
        *EDGE_CASE_TEXTS,
        *SECRET_LITERAL_CASES,
        *(text for (text,) in stored("documents", "text")),
    ]
    documents(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.secret_spans(spark, str(tmp_path)).collect()
    spans_by_doc = [
        [":".join(map(str, span)) for span in find_reference_spans(text or "")]
        for text in texts
    ]
    expected = [
        (
            i,
            *(sum(k in s for s in spans) for k in ("assign", "access", "hex")),
            sha256(",".join(spans)),
        )
        for i, spans in enumerate(spans_by_doc)
    ]
    assert_rows([row[:5] for row in result], expected)
    assert all(
        set(spans_by_doc[row.doc_id]) <= set(row.spans.split(",")) for row in result
    )
