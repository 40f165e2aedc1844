"""Tests for the Katz backoff model against a textbook reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reelrank.llm import jobs, katz, packed
from reelrank.llm.word_corpus import encode_corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows

BEGIN, END = 0, 1


class ReferenceKatzModel:
    """Dictionary-based Katz model that computes each backoff weight by summing over words."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for n in range(order):
                    self.after[context[n:]][word] += 1
        self.sizes = Counter(
            (len(h), r) for h, counts in self.after.items() for r in counts.values()
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def events(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        width = self.order - 1
        return [
            (tuple(tokens[i : i + width]), word)
            for i, word in enumerate(tokens[width:])
        ]

    def discounted(self, length, r):
        def n(count):
            return self.sizes[length, count]

        if r > 5 or 6 * n(6) >= n(1):
            return r
        ratio = ((r + 1) * n(r + 1) / n(r) / r - 6 * n(6) / n(1)) / (
            1 - 6 * n(6) / n(1)
        )
        return (
            round(ratio * r * katz.COUNT_SCALE) / katz.COUNT_SCALE
            if 0 < ratio < 1
            else r
        )

    def seen(self, context):
        counts = self.after.get(context, Counter())
        discounted_counts = {
            word: self.discounted(len(context), r) for word, r in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        return {word: mass / total for word, mass in discounted_counts.items()}

    def weight(self, context):
        seen = self.seen(context)
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen)
            if context
            else 0
        )
        return (1 - math.fsum(seen.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def figures(self, text):
        unigrams = self.after[()]
        ngrams = self.events(text)
        counts = [unigrams[word] for _, word in ngrams]
        total = unigrams.total()
        baseline = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(unigrams) + 1))) for c in counts
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        return len(ngrams), sum(c > 0 for c in counts), baseline, score


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, datasets
):
    rows = read_table_rows(datasets["sf0.001"], "documents", "doc_id", "text")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    model = ReferenceKatzModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], katz.ORDER
    )
    expected = [
        (
            doc_id,
            is_held_out[doc_id],
            *metrics[:2],
            model.after[()].total(),
            *metrics[2:],
        )
        for doc_id, text in rows
        for metrics in [model.figures(text)]
    ]
    assert_same_rows(jobs.score_documents(spark, datasets["sf0.001"]), expected, 1e-6)
    assert sum(row[-1] - row[-2] for row in expected if row[1]) > 0


@pytest.mark.parametrize("order", [1, 4])
def test_edge_cases_match_reference_across_blocks_and_shards(spark, order):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, generate_text(n, n % 40, 3000)) for n in range(200)
    ]
    corpus = encode_corpus(
        documents(spark, rows), col("doc_id") % 4 != 0, block_bytes=3000
    )
    actual = katz.score(
        katz.fit(corpus, order, shard_tokens=15_000), corpus, shard_tokens=7_000
    )
    model = ReferenceKatzModel(
        [text for doc_id, text in rows if (doc_id or 0) % 4], order
    )
    expected = [(doc_id, *model.figures(text)) for doc_id, text in rows]
    assert_same_rows(actual.drop("training"), expected, 1e-5)


def test_reloaded_model_scores_new_text_and_probabilities_sum_to_one(spark, tmp_path):
    texts = [generate_text(n, 30, 300) for n in range(40)] + ["always together"] * 9
    katz.save(
        katz.fit(encode_corpus(documents(spark, list(enumerate(texts)))), 3),
        str(tmp_path),
    )
    loaded = katz.load(spark, str(tmp_path))
    model = ReferenceKatzModel(texts, 3)
    vocab = [*model.after[()], "unknown"]
    for context in [*model.after, ("unknown", "w1")]:
        assert sum(model.probability(context, w) for w in vocab) == pytest.approx(
            1, abs=1e-12
        )
    new_rows = list(
        enumerate(
            f"{prefix} {word}" for prefix in ("always", "w1 w1") for word in vocab
        )
    )
    actual = katz.score(
        loaded, encode_corpus(documents(spark, new_rows), vocabulary=loaded.vocabulary)
    )
    assert_same_rows(
        actual.drop("training"), [(n, *model.figures(text)) for n, text in new_rows]
    )


def test_handles_empty_training_set_and_empty_corpus(spark):
    corpus = encode_corpus(documents(spark, [(1, "some words"), (2, None)]), lit(False))
    expected = [(1, False, 3, 0, 0.0, 0.0), (2, False, 1, 0, 0.0, 0.0)]
    assert_same_rows(katz.score(katz.fit(corpus), corpus), expected)
    empty = encode_corpus(documents(spark, []))
    assert katz.score(katz.fit(empty), empty).collect() == []


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 127, 128, 2**14, 2**40, 2**63 - 1])] * 3)
    )
)
def test_packed_sums_preserve_keys_of_any_size(keys):
    matrix = np.array(keys, np.int64).reshape(-1, 3)
    assert (
        packed.unpack_varints(pa.chunked_array([packed.pack_varints(matrix)]), 3)
        == matrix
    ).all()
    partial_sums = packed.compute_partial_sums(
        matrix, np.ones((len(keys), 1), np.int64), 4
    )
    sums = packed.unpack_varints(partial_sums["rows"], 4).tolist()
    assert sorted(map(tuple, sums)) == sorted(
        (*key, n) for key, n in Counter(keys).items()
    )


def test_hash_collisions_do_not_merge_keys(monkeypatch):
    monkeypatch.setattr(
        packed, "hash_rows", lambda rows: (rows[:, 0] % 3).astype(np.uint64) << 62
    )
    keys = np.random.default_rng(0).integers(0, 7, (500, 2))
    sums = packed.unpack_varints(
        packed.compute_partial_sums(keys, None, 5)["rows"], 3
    ).tolist()
    assert sorted(sums) == sorted(
        [*key, n] for key, n in Counter(map(tuple, keys)).items()
    )
