"""Tests for the language tagger: held-out document and word accuracy, and CRF inference."""

import itertools
import random
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col, lit

from reelrank.llm import crf, jobs
from reelrank.llm.language_id import filter_by_language_score, train_tagger
from reelrank.llm.tables import held_out
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_table_rows


@pytest.fixture(scope="module")
def tagger(spark, datasets):
    labelled = spark.read.parquet(f"{datasets['sf0.01']}/documents.parquet")
    return train_tagger(labelled.filter(~held_out(5)))


@pytest.fixture(scope="module")
def unseen(datasets):
    rows = read_table_rows(datasets["sf0.01"], "documents", "doc_id", "lang", "text")
    return {
        n: (lang, text)
        for n, lang, text in rows
        if zlib.crc32(str(n).encode()) % 5 == 0
    }


def tags(spark, tagger, texts):
    tagged = documents(spark, list(enumerate(texts))).select(
        "doc_id", tagger.tag(col("text"))
    )
    return [tag for _, tag in sorted(tagged.collect())]


@pytest.mark.parametrize("lane", [1, 2, 256])
def test_forward_backward_matches_brute_force_marginals(monkeypatch, lane):
    monkeypatch.setattr(crf, "_LANE", lane)
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(12, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    expected = []
    for emissions in np.split(scores, lengths.cumsum()[:-1]):
        weights = np.zeros_like(emissions)
        for labels in itertools.product(range(3), repeat=len(emissions)):
            one_hot = np.eye(3)[list(labels)]
            transition_score = sum(
                transitions[pair] for pair in itertools.pairwise(labels)
            )
            weights += one_hot * np.exp((emissions * one_hot).sum() + transition_score)
        expected.append(weights / weights.sum(axis=1, keepdims=True))
    assert crf.compute_marginals(scores, transitions, lengths) == pytest.approx(
        np.vstack(expected)
    )


def test_job_is_accurate_on_held_out_documents(spark, datasets, unseen):
    rows = jobs.identify_languages(spark, datasets["sf0.01"]).collect()
    assert {row.doc_id for row in rows if row.held_out} == set(unseen)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == unseen[row.doc_id][0] for row in rows if row.held_out]
        )
        > 0.99
    )


def test_labels_words_in_code_switched_text(spark, tagger, unseen):
    rng = random.Random(1)
    mixed_docs = [
        [
            (word, lang)
            for lang, text in samples
            for word in text.split()[: rng.randint(4, 15)]
        ]
        for samples in (rng.sample(sorted(unseen.values()), 5) for _ in range(100))
    ]
    predictions = tags(
        spark, tagger, [" ".join(word for word, _ in words) for words in mixed_docs]
    )
    labels = [
        span.lang
        for tag in predictions
        for span in tag.spans
        for _ in range(span.n_words)
    ]
    expected = [lang for words in mixed_docs for _, lang in words]
    assert np.mean([a == b for a, b in zip(labels, expected, strict=True)]) > 0.97
    assert (tagger.transitions.argmax(axis=1) == range(len(tagger.languages))).all()


def test_tags_edge_case_texts(spark, tagger):
    texts = [text for _, text in EDGE_CASE_DOCUMENTS]
    for text, tag in zip(texts, tags(spark, tagger, texts), strict=True):
        if regex.search(r"\p{L}", text or ""):
            assert tag.lang_pred in tagger.languages and 0 < tag.score <= 1
        else:
            assert tuple(tag) == ("und", 0, [])
    assert [tuple(tag) for tag in tags(spark, tagger, [None])] == [("und", 0, [])]


def test_filter_drops_only_texts_without_dominant_language(spark, tagger, unseen):
    samples = {lang: text for lang, text in unseen.values() if len(text) > 500}
    mixed_text = " ".join(
        word for text in samples.values() for word in text.split()[:20]
    )
    docs = documents(
        spark, [(None, samples["fr"]), (2, mixed_text), (3, None), (4, "1 + 1")]
    )
    filtered = filter_by_language_score(docs, tagger)
    assert filtered.columns == docs.columns and [
        row.doc_id for row in filtered.collect()
    ] == [None]


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("xx", "xx")])
def test_trains_with_zero_or_one_language(spark, lang, expected):
    docs = documents(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "lang", lit(lang).cast("string")
    )
    model = train_tagger(docs, max_passages=50)
    assert [tag.lang_pred for tag in tags(spark, model, ["word", ""])] == [
        expected,
        "und",
    ]
    assert filter_by_language_score(docs, model).count() == len(EDGE_CASE_DOCUMENTS) - 5
    assert (
        filter_by_language_score(docs.limit(0), train_tagger(docs.limit(0))).collect()
        == []
    )
