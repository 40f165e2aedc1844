"""Tests that scores within floating-point error are tied, even across a rounding boundary."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelrank import schemas
from reelrank.functions.ties import top_k_indices
from reelrank.operators.genome import top_tags_by_user
from reelrank.operators.ranking import top_k_per_large_group
from reelrank.session import local_table
from reelrank.sources.dataset import ratings_from_rows
from tests.support import assert_same_rows

LOW, HIGH = 0.1234567890124999, 0.1234567890125001


@pytest.mark.parametrize("k", [1, 2])
def test_ties_break_by_lowest_tag_id_within_top_k_and_at_cutoff(spark, k):
    scores = local_table(
        spark, [(1, 1, LOW), (1, 2, HIGH), (1, 0, 0.1)], schemas.GENOME_SCORES
    )
    tags = local_table(spark, [(0, "a"), (1, "b"), (2, "c")], schemas.GENOME_TAGS)
    actual = top_tags_by_user(ratings_from_rows(spark, [(1, 1, 5)]), scores, tags, k)
    assert_same_rows(actual.select("position", "tag_id"), [(1, 1), (2, 2)][:k])


def test_many_way_ties_break_by_id_at_any_score_offset(spark):
    steps = range(16)
    rows = [
        (step, n, 0.5 + step * 2.5e-13 + (2e-16 if n % 2 else -2e-16) - 1e-9 * (n == 0))
        for step in steps
        for n in range(40)
    ]
    scores_df = local_table(spark, rows, "step INT, id INT, score DOUBLE")
    actual = top_k_per_large_group(scores_df, ["step"], col("score"), "id", 3)
    assert_same_rows(
        actual["step", "position", "id"], [(s, n, n) for s in steps for n in (1, 2, 3)]
    )
    for _, ids, scores in np.array(rows).reshape(len(steps), -1, 3).transpose(0, 2, 1):
        assert top_k_indices(scores, ids, 3).tolist() == [1, 2, 3]
