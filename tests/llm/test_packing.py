"""Tests for lossless, low-padding sequence packing and its cutting-stock LP solver."""

import itertools
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm import cutting_stock, jobs, packing
from reelrank.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_table_rows
from tests.llm.test_byte_bpe import EDGE_CASE_CHARS


@cache
def tokenizer():
    loaded = Tokenizer.from_file(str(resolve_tokenizer_path(packing.TOKENIZER)))
    loaded.encode_special_tokens = True
    return loaded


def encode_text(text):
    return np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def packed(spark, rows, capacity):
    docs_df = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path(packing.TOKENIZER)
    return packing.pack(
        packing.tokenize_into_windows(docs_df, tokenizer_path, capacity), capacity
    )


def validate_and_compute_padding_ratio(spans, capacity):
    """Check sequences are numbered from 0, gap-free and within capacity; return the padding ratio."""
    seq_lengths = defaultdict(int)
    for span in sorted(spans, key=lambda span: (span.sequence_id, span.offset)):
        assert span.offset == seq_lengths[span.sequence_id] and span.length > 0
        seq_lengths[span.sequence_id] += span.length
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return 1 - sum(seq_lengths.values()) / (len(seq_lengths) * capacity)


def test_job_packs_every_token_once_with_low_padding(spark, datasets):
    spans = jobs.pack_documents(spark, datasets["sf0.01"]).collect()
    assert validate_and_compute_padding_ratio(spans, 2048) < 0.01
    spans_by_doc = defaultdict(list)
    for span in sorted(spans, key=lambda span: span.start):
        spans_by_doc[span.doc_id].append(span)
    for doc_id, text in read_table_rows(
        datasets["sf0.01"], "documents", "doc_id", "text"
    ):
        ids = encode_text(text)
        expected = [
            (start, len(window), zlib.crc32(window.tobytes()), len(ids))
            for start in range(0, len(ids), 2048)
            for window in [ids[start : start + 2048]]
        ]
        assert [tuple(span[1:5]) for span in spans_by_doc.pop(doc_id)] == expected
    assert not spans_by_doc


def test_edge_case_documents_round_trip_through_sequences(spark):
    result = packed(spark, EDGE_CASE_DOCUMENTS, 96)
    spans = result.spans().collect()
    validate_and_compute_padding_ratio(spans, 96)
    sequences = {row.sequence_id: row for row in result.sequences(pad_id=7).collect()}
    for row in sequences.values():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * n_padding
    actual = Counter(
        (span.doc_id, span.start + index, token)
        for span in spans
        for index, token in enumerate(
            np.frombuffer(
                sequences[span.sequence_id].ids, "<u4", span.length, 4 * span.offset
            )
        )
    )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for token in enumerate(encode_text(text))
    )


def test_splits_documents_that_cannot_share_a_sequence(spark):
    text = " ".join(["a", "b", "c"] * 23)
    spans = packed(spark, [(n, text) for n in range(500)], 128).spans("ids").collect()
    assert validate_and_compute_padding_ratio(spans, 128) < 0.015
    chunks = sorted((span.start, span.ids) for span in spans if span.doc_id == 7)
    assert (
        len(chunks) > 1
        and b"".join(ids for _, ids in chunks) == encode_text(text).tobytes()
    )


def test_empty_input(spark):
    assert packed(spark, [], 64).sequences().collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_into_windows(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


@pytest.fixture(scope="module")
def small_cache():
    tokenizer_json = resolve_tokenizer_path(packing.TOKENIZER).read_text()
    return WordCache(packing._make_word_encoder(tokenizer_json), capacity=30)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from([*EDGE_CASE_CHARS, *"     "]), max_size=25),
        min_size=1,
        max_size=5,
    )
)
def test_batched_word_encoding_matches_tokenizer(small_cache, texts):
    ids, offsets = small_cache.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_text(text)[:-1].tolist() for text in texts]


def test_pricing_knapsack_finds_optimal_pattern():
    rng = np.random.default_rng(0)
    sizes = np.array([3, 5, 7, 11])
    demands = np.array([5, 1, 9, 2])
    all_patterns = np.array(
        list(itertools.product(*(range(demand + 1) for demand in demands)))
    )
    for prices in rng.normal(0.3, 0.4, (50, 4)):
        candidates = cutting_stock.solve_pricing_problem(sizes, demands, prices, 30)
        assert (candidates @ sizes <= 30).all()
        assert candidates[0] @ prices == pytest.approx(
            (all_patterns[all_patterns @ sizes <= 30] @ prices).max()
        )


def test_solves_textbook_cutting_stock_instance_optimally():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    assert cutting_stock.solve_lp_relaxation(sizes, demands, 100)[
        1
    ].sum() == pytest.approx(452.25)
    assert (
        sum(
            p.repeats for p in cutting_stock.solve_integer_patterns(sizes, demands, 100)
        )
        == 453
    )


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10**11), min_size=1),
    st.integers(1, 30),
)
def test_patterns_meet_demand_exactly_for_any_histogram(counts, max_classes):
    histogram = np.array([counts.get(length, 0) for length in range(65)])
    sizes, demands = cutting_stock.build_size_classes(histogram, max_classes)
    assert (
        len(sizes) <= max_classes
        and (demands.cumsum() == histogram.cumsum()[sizes]).all()
    )
    patterns = cutting_stock.solve_integer_patterns(sizes, demands, 64)
    assert all(pattern.counts @ sizes <= 64 for pattern in patterns)
    assert (
        sum(pattern.counts * pattern.repeats for pattern in patterns) == demands
    ).all()
