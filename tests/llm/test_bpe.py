import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoopstar.llm import bpe, queries
from hoopstar.llm.pretokenize import split_words
from tests.llm.brute_force import sha256
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.compare import assert_rows

TEXT_FRAGMENTS = [
    *"adelmrtvé数1½ \n\t\x1c\x85\xa0'.!",
    "'s",
    "'l",
    "'LL",
    "  ",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def assert_encoding_matches_reference(vocabulary, reference, texts: list[str]) -> None:
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        text for text, a, b in zip(texts, ids.to_pylist(), expected) if a != b
    ] == []
    assert vocabulary.decode(ids) == texts


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=5
    )
)
def test_random_text_pretokenization_and_encoding_match_reference(
    vocabulary, library, texts
):
    assert_encoding_matches_reference(vocabulary, library, texts)
    pretokenize = library.pre_tokenizer.pre_tokenize_str
    expected = [
        text[start:end].encode()
        for text in texts
        for _, (start, end) in pretokenize(text)
    ]
    assert split_words(pa.array(texts, pa.string()), ())[0].to_pylist() == expected


def test_tokens_do_not_cross_text_boundaries(vocabulary, library):
    assert_encoding_matches_reference(
        vocabulary, library, ["a ", "b'", "s <|endof", "text|>'l", "l", "", " "]
    )


def test_unicode_word_boundaries_match_reference(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    assert_encoding_matches_reference(
        vocabulary, library, [f"{chr(c)}'s {chr(c)}\n\n{chr(c)}" for c in code_points]
    )


def test_short_and_long_word_encoding_matches_reference(vocabulary, library):
    rng = random.Random(0)
    lengths = [*range(1, 2 * bpe.SHORT_WORD_BYTES), 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a", "thein", "=-")
        for n in lengths
    ]
    assert_encoding_matches_reference(vocabulary, library, texts)


def test_decoding_arbitrary_ids_matches_reference(table, vocabulary, library):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(90, 300), 50_256, 60_000], k=30) for _ in range(200)
    ]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    expected += [(None, ""), ([], ""), ([None, -1, 64], "a")]
    encoded_df = table("token_ids array<int>", *[(ids,) for ids, _ in expected])
    assert_rows(bpe.decode(encoded_df, vocabulary), expected)


def test_round_trip_preserves_edge_case_texts(documents, vocabulary):
    for row in bpe.decode(
        bpe.encode(documents(*EDGE_CASE_TEXTS), vocabulary), vocabulary
    ).collect():
        assert row.decoded_text == (row.text or "")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_reference(spark, documents, stored, library, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(text for (text,) in stored("documents", "text"))]
    expected = []
    documents(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert_rows(queries.token_round_trip(spark, str(tmp_path)), expected)
