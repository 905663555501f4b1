from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendmart.llm import bpe, jobs
from tests.llm.corpus import make_edge_case_documents
from tests.support import data_dir, collect_sorted_tuples

TOKENIZER_DIR = Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR])
REFERENCE_TOKENIZER = Tokenizer.from_file(
    str(TOKENIZER_DIR / bpe.DEFAULT_TOKENIZER_FILE)
)
VOCABULARY = bpe.WordBpe.load()


def reference_token_ids(texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference_tokenizer(texts: list[str]) -> None:
    encoded = VOCABULARY.encode(texts)
    assert encoded.to_pylist() == reference_token_ids(texts)
    assert VOCABULARY.decode(encoded).to_pylist() == REFERENCE_TOKENIZER.decode_batch(
        encoded.to_pylist(), False
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aAeΣς'stll 1\n\u0301İ!<|>"), max_size=5))
def test_arbitrary_text_matches_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(texts)


def test_normalization_safe_characters_match_reference_tokenizer():
    safe_characters = [
        chr(code_point)
        for code_point in range(0xD800)
        if not bpe.NORMALIZATION_UNSAFE_PATTERN.match(chr(code_point))
    ]
    assert_matches_reference_tokenizer(
        [f"a{character}1{character}!{character}\u0301" for character in safe_characters]
    )


def test_special_tokens_contractions_and_long_words():
    rng = random.Random(1)
    long_words = [
        "".join(rng.choices("aeinrst", k=length)) for length in (95, 96, 97, 3_000)
    ]
    special_cases = [
        "a<|endoftext|>b <|startoftext|><|endoftext|>",
        "<|ENDOFTEXT|> <|endoftext|",
        "it's 'll !'s",
    ]
    assert_matches_reference_tokenizer(
        [
            *long_words,
            "a" * 96,
            "a" * 1_001,
            "é" * 300,
            "!" * 500,
            *special_cases,
            "",
            "ΟΔΟΣ",
        ]
    )


def test_decode_skips_unknown_token_ids():
    token_ids = pa.array([[320, 10**6, None, -1, 321], None, []], pa.list_(pa.int32()))
    assert VOCABULARY.decode(token_ids).to_pylist() == ["a</w> b</w>", "", ""]


def test_load_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe.load(str(TOKENIZER_DIR / "byte_bpe_50k.json"))


def test_token_digests_match_reference_tokenizer(spark):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *collect_sorted_tuples(
            jobs.table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_tuples(jobs.token_digests(spark, data_dir("sf0.001"))) == [
        (
            doc_id,
            len(tokens),
            sha256(" ".join(map(str, tokens))),
            sha256(REFERENCE_TOKENIZER.decode(tokens, False)),
        )
        for doc_id, tokens in zip(doc_ids, reference_token_ids(texts))
    ]


def test_encode_and_decode_handle_edge_case_documents(spark):
    corpus_df = make_edge_case_documents(spark).withColumnRenamed("key", "Token_Ids")
    rows = bpe.decode(bpe.encode(corpus_df, VOCABULARY), VOCABULARY).collect()
    assert [row.token_ids for row in rows] == reference_token_ids(
        [row.text for row in rows]
    )
    assert len(rows) == corpus_df.count() and {row["a.b `c`"] for row in rows} == {
        "mine"
    }
    assert {row.decoded for row in rows if not (row.text or "").strip()} == {""}
    assert bpe.encode(corpus_df.limit(0), VOCABULARY).isEmpty()
