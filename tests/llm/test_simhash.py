"""Tests for SimHash near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelrank.llm import jobs
from reelrank.llm.simhash import build_hamming_edges, cluster_near_duplicates
from reelrank.llm.tables import filter_kept_documents
from reelrank.session import local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    documents,
    get_min_id,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows


def fingerprint(text):
    words = split_words(text)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(values, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return find_connected_components(values, edges)


def brute_force_dedup(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = group_by_hamming_distance([value for _, value in fingerprints], 4)
    members = defaultdict(list)
    for doc_id, value in fingerprints:
        members[components[value]].append(doc_id)
    return [
        (doc_id, value, get_min_id(members[components[value]]))
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def to_member_sets(components):
    members = defaultdict(set)
    for node, root in components.items():
        members[root].add(node)
    return set(map(frozenset, members.values()))


def test_job_matches_brute_force(spark, datasets):
    expected = brute_force_dedup(
        read_table_rows(datasets["sf0.01"], "documents", "doc_id", "text")
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(
        jobs.find_near_duplicates(spark, datasets["sf0.01"]),
        [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected],
    )


def test_edge_cases_and_many_near_duplicates_without_broadcasts(spark, no_broadcasts):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, f"{generate_text(5, 300)} end{n % 150}") for n in range(300)
    ]
    docs_df = documents(spark, rows)
    expected = brute_force_dedup(rows)
    clusters_df = cluster_near_duplicates(docs_df)
    assert_same_rows(
        clusters_df.select("doc_id", "fingerprint", "component_id"),
        [
            (doc_id, to_signed_int64(value), min_id)
            for doc_id, value, min_id in expected
        ],
    )
    n_clusters = len(
        to_member_sets(
            group_by_hamming_distance([value for _, value, _ in expected], 4)
        )
    )
    assert filter_kept_documents(docs_df, clusters_df).count() == n_clusters


@pytest.mark.parametrize(("distance", "n_segments"), [(4, 3), (4, 2), (1, 3), (7, 4)])
def test_hamming_edges_preserve_components_in_large_buckets(
    spark, distance, n_segments
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for _ in range(700):
        flipped_bits = rng.sample(
            range(64), rng.choice([distance, distance, distance + 1])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = local_table(
        spark,
        [(to_signed_int64(value),) for value in set(values)],
        "fingerprint BIGINT",
    )
    edges = build_hamming_edges(
        fingerprints_df, distance, n_segments, block_size=5
    ).collect()
    components = find_connected_components(
        values, [(a % 2**64, b % 2**64) for a, b in edges]
    )
    assert to_member_sets(components) == to_member_sets(
        group_by_hamming_distance(values, distance)
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
