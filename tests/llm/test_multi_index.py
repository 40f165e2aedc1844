"""Tests for the inverted multi-index against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from reelrank.llm import jobs, multi_index
from reelrank.session import local_table
from tests.llm.corpus import read_table_rows, add_conflicting_columns


def search(spark, rows, k=20, recall=0.95, **options):
    df = add_conflicting_columns(
        local_table(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )
    vectors = multi_index.filter_valid_vectors(df)
    index = multi_index.build_index(vectors, **options)
    return index, multi_index.search(
        index, vectors.filter("vec_id % 20 = 0"), k, recall
    )


def validate_and_compute_recall(result, rows, k=20):
    """Assert that neighbor lists are complete, sorted and correctly scored; return mean recall."""
    vectors = {n: np.array(vector) for n, vector in rows}
    by_query = defaultdict(list)
    recalls = []
    for row in sorted(result.collect()):
        by_query[row.query_id].append(row)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    assert set(by_query) == set(ids[ids % 20 == 0])
    for query_id, neighbors in by_query.items():
        scores = (matrix * vectors[query_id]).sum(axis=1)
        exact_ids = [
            n for n in ids[np.lexsort([ids, -scores])][: k + 1] if n != query_id
        ][:k]
        assert [row.rank for row in neighbors] == list(range(1, len(exact_ids) + 1))
        assert neighbors == sorted(neighbors, key=lambda row: (-row.score, row.vec_id))
        expected_scores = [vectors[row.vec_id] @ vectors[query_id] for row in neighbors]
        assert [row.score for row in neighbors] == pytest.approx(
            expected_scores, abs=1e-12
        )
        recalls.append(
            len({row.vec_id for row in neighbors} & set(exact_ids)) / len(exact_ids)
        )
    return np.mean(recalls)


def test_yields_each_cell_once_in_order_of_summed_distance():
    first, second = np.random.default_rng(0).integers(0, 9, (2, 7)).astype(float)
    cells = list(multi_index.iter_cells_by_distance(first, second[:5]))
    assert sorted(cells) == list(range(35))
    assert (np.diff(np.add.outer(first, second[:5]).ravel()[cells]) >= 0).all()


def test_job_meets_recall_threshold(spark, datasets):
    rows = read_table_rows(datasets["sf0.01"], "embeddings", "vec_id", "embedding")
    assert (
        validate_and_compute_recall(
            jobs.find_nearest_vectors(spark, datasets["sf0.01"]), rows
        )
        >= 0.9
    )


def test_clustered_vectors_probe_few_cells_and_recall_holds_beyond_calibration(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "CALIBRATION_QUERIES", 60)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 17))[rng.integers(0, 30, 8000)]
    points = (points + 0.2 * rng.normal(size=points.shape)) * rng.uniform(
        0.8, 1.2, (8000, 1)
    )
    rows = list(enumerate(points.tolist()))
    index, neighbors = search(spark, rows, tile_rows=1000)
    assert validate_and_compute_recall(neighbors, rows) >= 0.9
    queries = index.entries.selectExpr("vec_id AS query_id", "vector")
    assert (
        multi_index.estimate_cells_for_recall(index, queries, 20, 0.95)
        < index.n_cells / 10
    )


def test_splits_duplicate_vectors_across_tiles_and_breaks_ties_by_smaller_id(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "_TILE_QUERIES", 10)
    points = np.random.default_rng(2).normal(size=(600, 6))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    assert (
        validate_and_compute_recall(
            search(spark, rows, recall=1, tile_rows=30)[1], rows
        )
        == 1
    )


def test_results_are_independent_of_tile_size(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(1500, 12)).tolist()))
    baseline, tiled = (
        search(spark, rows, recall=0.7, tile_rows=size)[1] for size in (None, 150)
    )
    assert validate_and_compute_recall(baseline, rows) < 1
    assert sorted(baseline.collect()) == sorted(tiled.collect())


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0, 3.0]),
        (0, [1.0, 2.0, 3.0]),
        (1, [1.0]),
        (2, [0.0, -1.0]),
        (None, [9.0]),
    ]
    _, neighbors = search(
        spark, rows + [(20 * n, vector) for n, vector in enumerate(invalid, 1)]
    )
    assert sorted(map(tuple, neighbors.collect())) == [(0, 1, 1, 1.0), (0, 2, 2, -2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(spark, rows)[1].collect() == []
