import base64
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm import queries
from casemill.llm.bpe import PerfectHash, Tokenizer, decode_tokens, encode_documents
from casemill.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from tests.llm.support import make_documents_df, make_edge_case_texts

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("size", [1, 2, 7, 5000])
def test_perfect_hash_is_minimal(size):
    keys = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("aehlrst' \n\t\x00\x1c\x85\xa0.12²éß́я漢😀", max_size=60),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    utf8_texts = [text.encode() for text in texts]
    ids = tokenizer.encode(utf8_texts)
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == utf8_texts


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(\w)+|\W"])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("'''srtevlmdS  \n\xa0.1é😀", max_size=20) | st.text(max_size=20),
        max_size=5,
    )
)
def test_pre_tokenize_returns_regex_matches(pattern, texts):
    expected = [
        [match[0].encode() for match in regex.finditer(pattern, text)] for text in texts
    ]
    assert (
        pre_tokenize([text.encode() for text in texts], pattern).to_pylist() == expected
    )


def test_pre_tokenize_respects_text_boundaries_and_replaces_invalid_utf8():
    # The last input is deliberately invalid UTF-8.
    actual = pre_tokenize([b"we'", b"ll ", b"", b"go'l", b"l", b"a\xff"]).to_pylist()
    assert actual == [
        [b"we", b"'"],
        [b"ll", b" "],
        [],
        [b"go", b"'", b"l"],
        [b"l"],
        [b"a", "\ufffd".encode()],
    ]


def test_encodes_in_vocabulary_pre_token_without_merge_path():
    tokenizer = Tokenizer(BYTE_VOCAB | {b"abc": 256, b"aa": 257})
    assert tokenizer.encode([b"abc", b"abcd", b"aaa"]).to_pylist() == [
        [256],
        [97, 98, 99, 100],
        [257, 97],
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_encode_documents_round_trips_without_truncation(
    spark, sample_dir, tokenizer, expected_ids
):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts = [*enumerate(sample), *make_edge_case_texts(), (0, "<|endoftext|>")]
    encoded = encode_documents(
        make_documents_df(spark, texts), tokenizer, round_trip=True
    )
    actual = encoded.select(
        "doc_id", "token_ids", "decoded", decode_tokens("token_ids", tokenizer)
    ).collect()
    expected = (
        (doc_id, tuple(expected_ids(text or "")), *[(text or "").encode()] * 2)
        for doc_id, text in texts
    )
    assert Counter(
        (doc_id, tuple(ids), *map(bytes, decoded)) for doc_id, ids, *decoded in actual
    ) == Counter(expected)
