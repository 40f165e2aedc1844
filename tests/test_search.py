"""Tests that inner-product and cosine search match brute force regardless of partitioning."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.defaults import RECALL
from reelrank.operators.search import (
    SearchLimits,
    nearest_by_cosine,
    passes,
    top_inner_products,
)
from reelrank.operators.search.block import CandidateBlock
from reelrank.operators.similarity import LONG_VECTOR_LIMITS
from tests.brute_force import brute_force_top_k
from tests.support import assert_same_rows, to_sorted_rows

TIGHT_LIMITS = SearchLimits(
    broadcast_values=400,
    unindexed_rows=50,
    cells_per_root=6,
    tile_values=256,
    probes=200,
)
PARAMETRIZE_SEARCH_LIMITS = pytest.mark.parametrize(
    "limits", [SearchLimits(), TIGHT_LIMITS], ids=["broadcast", "cells"]
)


def generate_edge_case_vectors(rng, count, dim=4):
    """Generate quantized vectors to force ties; a third are duplicates, and some are zero or huge."""
    matrix = rng.integers(-6, 9, (count, dim)) / 4
    matrix[::3] = matrix[0]
    matrix[1::20] = 0
    matrix[2::97] *= 1000
    return dict(zip(rng.permutation(count).astype(object) * 2**33 - 2**40, matrix))


def generate_gaussian_vectors(rng, count, dim=6):
    return dict(enumerate(rng.normal(0.3, 1, (count, dim))))


def table(id_column, vectors):
    return pa.table(
        {
            id_column: pa.array(list(vectors), pa.int64()),
            "vector": list(vectors.values()),
        }
    )


def create_vector_dfs(spark, queries, candidates):
    return (
        spark.createDataFrame(table("query_id", queries)),
        spark.createDataFrame(table("candidate_id", candidates)),
    )


def create_pairs_df(spark, pairs):
    return spark.createDataFrame(
        list(pairs) * 2, "query_id BIGINT, candidate_id BIGINT"
    )


def compute_recall(actual, exact):
    kth_scores = {query: score for query, _, _, score in exact}
    return np.mean([score >= kth_scores[query] - 1e-9 for query, _, _, score in actual])


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 1100),
    st.integers(1, 1500),
    st.sampled_from([1, 15, 300]),
)
def test_candidate_block_returns_exact_top_k(seed, n_queries, n_candidates, k):
    rng = np.random.default_rng(seed)
    queries = generate_edge_case_vectors(rng, n_queries)
    candidates = generate_edge_case_vectors(rng, n_candidates)
    sorted_ids = sorted(candidates)
    excluded_by_query = {
        query: [*sorted_ids[: rng.choice([0, 3, 400])], 12345] for query in queries
    }
    query_table = table("query_id", queries).append_column(
        "excluded", pa.array(excluded_by_query.values())
    )

    hits = pa.Table.from_batches(
        CandidateBlock(table("candidate_id", candidates)).search(query_table, k)
    )

    excluded = {
        (query, candidate)
        for query, ids in excluded_by_query.items()
        for candidate in ids
    }
    assert list(zip(*hits.to_pydict().values())) == brute_force_top_k(
        queries, candidates, k, excluded
    )


@PARAMETRIZE_SEARCH_LIMITS
def test_inner_product_search_matches_brute_force(spark, limits):
    rng = np.random.default_rng(1)
    queries = generate_edge_case_vectors(rng, 300)
    candidates = generate_edge_case_vectors(rng, 700)
    query_ids = list(queries)
    excluded = {
        (query, candidate)
        for query, _, candidate, _ in brute_force_top_k(queries, candidates, 4)[::2]
    }
    excluded |= {(query_ids[0], candidate) for candidate in candidates}
    excluded |= {
        (query, candidate)
        for query in query_ids[1:3]
        for candidate in sorted(candidates)[:-3]
    }

    hits = top_inner_products(
        *create_vector_dfs(spark, queries, candidates),
        7,
        create_pairs_df(spark, excluded),
        limits=limits,
    )

    assert_same_rows(hits, brute_force_top_k(queries, candidates, 7, excluded))


@PARAMETRIZE_SEARCH_LIMITS
def test_cosine_search_matches_brute_force(spark, limits):
    vectors = generate_edge_case_vectors(np.random.default_rng(2), 900)
    candidates = dict(list(vectors.items())[100:])
    hits = nearest_by_cosine(
        *create_vector_dfs(spark, vectors, candidates), 7, limits=limits
    )
    assert_same_rows(hits, brute_force_top_k(vectors, candidates, 7, cosine=True))


def test_search_works_without_broadcast_candidates(spark):
    rng = np.random.default_rng(3)
    queries = generate_edge_case_vectors(rng, 30)
    candidates = dict.fromkeys(range(40), np.ones(4))
    limits = SearchLimits(broadcast_values=0, tile_values=32)
    hits = top_inner_products(
        *create_vector_dfs(spark, queries, candidates),
        3,
        create_pairs_df(spark, []),
        limits=limits,
    )
    assert_same_rows(hits, brute_force_top_k(queries, candidates, 3))


@PARAMETRIZE_SEARCH_LIMITS
def test_approximate_inner_product_search_meets_recall_target(spark, limits):
    rng = np.random.default_rng(4)
    queries = generate_gaussian_vectors(rng, 1000)
    candidates = generate_gaussian_vectors(rng, 3000)
    excluded = {
        (query, candidate)
        for query, _, candidate, _ in brute_force_top_k(queries, candidates, 8)
    }
    hits = top_inner_products(
        *create_vector_dfs(spark, queries, candidates),
        10,
        create_pairs_df(spark, excluded),
        RECALL,
        limits,
    )
    actual = to_sorted_rows(hits)
    exact = brute_force_top_k(queries, candidates, 10, excluded)
    assert len(actual) == len(exact)
    assert compute_recall(actual, exact) >= 0.9
    # Tiles scan whole norm buckets, so only a broadcast block scan stops early enough to lose recall.
    assert compute_recall(actual, exact) < 1 or limits is TIGHT_LIMITS
    assert not excluded & {(query, candidate) for query, _, candidate, _ in actual}
    expected_scores = [
        queries[query] @ candidates[candidate] for query, _, candidate, _ in actual
    ]
    assert [score for *_, score in actual] == pytest.approx(expected_scores, abs=1e-12)


def test_approximate_cosine_search_prunes_cells_and_meets_recall_target(spark):
    vectors = generate_gaussian_vectors(np.random.default_rng(5), 2000)
    actual = to_sorted_rows(
        nearest_by_cosine(
            *create_vector_dfs(spark, vectors, vectors), 10, RECALL, TIGHT_LIMITS
        )
    )
    exact = brute_force_top_k(vectors, vectors, 10, cosine=True)
    assert len(
        {(query, neighbor) for query, _, neighbor, _ in actual if query != neighbor}
    ) == len(exact)
    assert 0.9 <= compute_recall(actual, exact) < 1


def test_high_dimensional_cell_is_replicated_only_for_full_query_partitions(spark):
    probes, candidates = (
        spark.range(n).selectExpr("0 AS cell") for n in (90_000, 30_000)
    )
    tile_rows = LONG_VECTOR_LIMITS.tile_values // 128
    grid, _ = passes._plan_tiles(probes, candidates, tile_rows, square=True)
    assert_same_rows(grid.select("n_blocks", "n_lanes"), [(1, 3)])


def test_queries_resolved_by_broadcast_pass_skip_merge(spark, monkeypatch):
    rng = np.random.default_rng(6)
    queries = generate_gaussian_vectors(rng, 200, 2)
    candidates = generate_gaussian_vectors(rng, 1000, 2)
    excluded = {(0, candidate) for candidate in range(10, 1000)} | {(1, 5)}
    merge_inputs = []
    original_merge = passes.merge_hits
    monkeypatch.setattr(
        passes,
        "merge_hits",
        lambda hits, k: merge_inputs.append(hits) or original_merge(hits, k),
    )
    hits = top_inner_products(
        *create_vector_dfs(spark, queries, candidates),
        7,
        create_pairs_df(spark, excluded),
        limits=TIGHT_LIMITS,
    )
    assert_same_rows(hits, brute_force_top_k(queries, candidates, 7, excluded))
    assert 0 < merge_inputs[0].select("query_id").distinct().count() < 20
