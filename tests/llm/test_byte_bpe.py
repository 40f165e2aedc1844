"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import byte_bpe, jobs
from reelrank.llm.word_cache import WordCache, resolve_tokenizer_path
from reelrank.session import local_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_table_rows
from tests.support import assert_same_rows

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
EDGE_CASE_CHARS = " \n\t\r\x0b\x1c\x85\xa0   　'sdltT1²é中🙂.!€、«\x00"


@cache
def ranks_of(name):
    return byte_bpe.read_ranks(resolve_tokenizer_path(name))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def small_cache():
    ranks = ranks_of(RANK_FILES[0])
    word_encoder = byte_bpe._make_word_encoder(
        byte_bpe.build_sentencepiece_model(ranks)
    )
    return WordCache(word_encoder, capacity=30), make_reference_encoder(ranks)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from([*EDGE_CASE_CHARS, *"     "]), max_size=25),
        min_size=1,
        max_size=5,
    )
)
def test_word_cache_preserves_token_ids(small_cache, texts):
    word_cache, encode = small_cache
    ids, offsets = word_cache.encode(pa.array(texts))
    assert [part.tobytes() for part in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_character():
    """An apostrophe attaches to a preceding symbol, but starts a match after a letter or digit."""
    ranks = ranks_of(RANK_FILES[0])
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    word_cache = WordCache(
        byte_bpe._make_word_encoder(byte_bpe.build_sentencepiece_model(ranks))
    )
    ids, _ = word_cache.encode(pa.array([text]))
    assert np.array_equal(
        ids, np.frombuffer(make_reference_encoder(ranks)(text), "<u4")
    )


@pytest.mark.parametrize("name", RANK_FILES)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    model = byte_bpe.build_sentencepiece_model(ranks_of(name))
    encode = make_reference_encoder(ranks_of(name))
    assert_same_rows(
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, EDGE_CASE_DOCUMENTS), model), model
        ),
        [
            (doc_id, encode(text), (text or "").encode())
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )


def test_job_returns_expected_token_counts_and_digests(spark, datasets):
    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    encode = make_reference_encoder(ranks_of(RANK_FILES[0]))
    expected = [
        (doc_id, len(encode(text)) // 4, sha256(encode(text)), sha256(text.encode()))
        for doc_id, text in read_table_rows(
            datasets["sf0.01"], "documents", "doc_id", "text"
        )
    ]
    assert_same_rows(jobs.encode_and_decode(spark, datasets["sf0.01"]), expected)


def test_handles_unreachable_token_and_out_of_vocabulary_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    model = byte_bpe.build_sentencepiece_model(ranks)
    encoded = byte_bpe.encode(documents(spark, [(1, "abc abc")]), model)
    assert encoded.first().ids == make_reference_encoder(ranks)("abc abc")
    rows = [(1, np.array([256, 999, 33], "<u4").tobytes()), (2, None)]
    decoded = byte_bpe.decode(
        local_table(spark, rows, "doc_id BIGINT, ids BINARY"), model
    )
    assert_same_rows(decoded.drop("ids"), [(1, b"abc!"), (2, b"")])
    assert (
        byte_bpe.decode(byte_bpe.encode(documents(spark, []), model), model).collect()
        == []
    )


def test_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.build_sentencepiece_model({b"a": 0})
    with pytest.raises(ValueError, match="numbers from 0"):
        byte_bpe.build_sentencepiece_model({b"a": 1})
