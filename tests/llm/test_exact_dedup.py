"""Tests for exact deduplication against SQL and pure-Python reference implementations."""

import hashlib
import re
from collections import defaultdict
from importlib import resources

import duckdb
import numpy as np
import pytest

from reelrank.llm import jobs
from reelrank.llm.exact_dedup import (
    build_index,
    exact_duplicates,
    find_duplicates_against_index,
)
from reelrank.llm.perfect_hash import PerfectHash
from reelrank.llm.tables import filter_kept_documents
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, get_min_id
from tests.support import assert_same_rows

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()].append(doc_id)
    return [
        (doc_id, get_min_id(ids), len(ids), i == ids.index(get_min_id(ids)), digest)
        for text, ids in groups.items()
        for digest in [hashlib.sha256(text).digest()]
        for i, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.zeros((n_keys, 4), np.uint64)
    keys[:, 3] = np.arange(n_keys)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.slots(keys + np.uint64(n_keys)).max() < n_keys
    assert len(perfect_hash.bits) <= n_keys / 2 + 8


def test_job_matches_reference_sql(spark, datasets):
    folder = datasets["sf0.01"]
    query = (resources.files("reelrank.llm") / "find_exact_duplicates.sql").read_text()
    expected = duckdb.sql(
        f"WITH documents AS (FROM '{folder}/documents.parquet') {query}"
    )
    assert_same_rows(
        jobs.find_exact_duplicates(spark, folder), expected.to_arrow_table()
    )


@pytest.mark.parametrize("history_share", [0, 0.6, 1])
def test_edge_cases_match_reference_for_any_history_share(spark, history_share):
    actual = exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS), history_share)
    assert_same_rows(
        actual.select(*COLUMNS, "digest"), brute_force_dedup(EDGE_CASE_DOCUMENTS)
    )


def test_deduplicates_skewed_data_without_broadcast_joins(spark, no_broadcasts):
    rows = [(n, "same" if n % 3 else f"text {n % 200}") for n in range(600)] + [
        (0, "text 0")
    ] * 90
    docs = documents(spark, rows)
    actual = exact_duplicates(docs)
    assert_same_rows(actual.select(*COLUMNS, "digest"), brute_force_dedup(rows))
    deduped = filter_kept_documents(docs, actual)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id"), [row[:1] for row in brute_force_dedup(rows) if row[3]]
    )


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    history = [
        (50, "old"),
        (51, "old"),
        (52, "edited"),
        (53, "deleted"),
        (None, "nameless"),
    ]
    build_index(documents(spark, history), shard_digests=1).write.parquet(
        f"{tmp_path}/index"
    )
    archive = documents(spark, [(50, "old"), (52, "edited since")])
    new_rows = [
        (1, "old"),
        (2, "edited"),
        (3, "deleted"),
        (4, "new"),
        (5, "new"),
        (6, "nameless"),
    ]
    actual = find_duplicates_against_index(
        documents(spark, new_rows), spark.read.parquet(f"{tmp_path}/index"), archive
    )
    assert_same_rows(
        actual.select(COLUMNS),
        [(1, 50, 1, False), (2, 2, 1, True), (3, 3, 1, True)]
        + [(4, 4, 2, True), (5, 4, 2, False), (6, 6, 1, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
