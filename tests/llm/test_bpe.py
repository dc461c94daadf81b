"""Tests for the BPE tokenizer: parity with tiktoken and encode/decode round trips."""

import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from layerwatch.llm import bpe
from layerwatch.llm.perfect_hash import PerfectHash
from tests.llm import made_up, naive

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies"
)


@pytest.fixture(
    scope="module", params=[bpe.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def pair(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Tokenizer.load(path), naive.load_tiktoken_encoding(request.param)


def assert_encodings_match(tokenizer_pair, texts):
    tokenizer, encoding = tokenizer_pair
    data = pa.array([text.encode() for text in texts], pa.binary())
    token_ids = tokenizer.encode(data)
    assert token_ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids).equals(data)


@given(st.lists(st.binary(max_size=4), min_size=1, max_size=200, unique=True))
def test_perfect_hash_is_minimal(keys):
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert 0 <= table.slots([b"no key"])[0] < len(keys)


@given(st.lists(st.text("aetsl'1 \n\t\x1f\x85\xa0é叶😀!", max_size=40), max_size=5))
def test_token_ids_match_tiktoken(pair, texts):
    assert_encodings_match(pair, texts)


def test_long_runs_special_tokens_and_whitespace_match_tiktoken(pair):
    whitespace_texts = [
        f"a{space}{space}b {space}"
        for space in map(chr, range(sys.maxunicode))
        if space.isspace()
    ]
    assert_encodings_match(
        pair,
        [
            "a" * 20_001,
            " " * 3000 + "x",
            "<|endoftext|>",
            "=" * 999,
            "ab" * 5000,
            *whitespace_texts,
        ],
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        bpe.Tokenizer({b"a": 0})


def test_encodes_and_decodes_each_dataframe_row(spark):
    tokenizer = bpe.Tokenizer.load()
    encoding = naive.load_tiktoken_encoding()
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        made_up.prose(0, 250_000, "eta"),
        "twice",
        "twice",
    ]
    docs_df = made_up.with_conflicting_columns(
        made_up.documents(spark, texts, [None] * len(texts))
    )
    rows = bpe.with_decoded_bytes(
        bpe.with_token_ids(docs_df, tokenizer), tokenizer
    ).collect()
    assert [row.token_ids for row in rows] == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    made_up.assert_conflicting_columns_preserved(rows)


def test_null_and_unknown_ids_decode_to_null(spark):
    token_id_lists = [[64, 65], None, [], [64, None], [-1], [64, 50_256], [66]]
    df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in bpe.with_decoded_bytes(df, bpe.Tokenizer.load()).collect()
    ]
    assert decoded == [b"ab", None, b"", None, None, None, b"c"]
