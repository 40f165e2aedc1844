"""Tests that serving from a large model keeps materialization and shuffle overhead low."""

import re
from functools import partial

import pytest

from reelrank.model import FactorModel
from reelrank.operators import ranking, recommend, skew
from reelrank.operators.search import SearchLimits, inner_product, top_inner_products
from reelrank.sources.scratch import materialize
from tests.support import assert_same_rows, to_sorted_rows, settings

N_IDS = 300


@pytest.fixture(scope="module")
def inputs(spark):
    """Return a synthetic model with matching ratings, movie catalog and item statistics."""
    features = (
        "array(float(sin(id)), float(cos(3 * id)), float(sin(7 * id))) AS features"
    )
    factors_df = materialize(spark.range(N_IDS).selectExpr("id", features))
    return (
        FactorModel(
            factors_df.toDF("user_id", "features"),
            factors_df.toDF("item_id", "features"),
            3,
        ),
        spark.range(3000).selectExpr(
            f"id % {N_IDS} user_id", f"pmod(hash(id), {N_IDS}L) item_id"
        ),
        spark.range(N_IDS).selectExpr("id AS item_id", "string(id) AS title"),
        spark.range(N_IDS).selectExpr(
            "id AS item_id", "20 + id AS n_ratings", "3D AS avg_rating"
        ),
    )


def patch_search_limits(monkeypatch, broadcast_values):
    limits = SearchLimits(broadcast_values=broadcast_values)
    monkeypatch.setattr(
        recommend, "top_inner_products", partial(top_inner_products, limits=limits)
    )


@pytest.mark.parametrize("broadcast_values", [900, 750], ids=["one pass", "two passes"])
def test_recommendations_are_materialized_as_one_row_per_user(
    inputs, monkeypatch, broadcast_values
):
    model, *tables = inputs
    expected = to_sorted_rows(recommend.recommend_for_users(model, None, *tables))
    materialized_dfs = []
    patch_search_limits(monkeypatch, broadcast_values)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 25_000)
    for module in (recommend, inner_product):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
        )
    assert (
        to_sorted_rows(recommend.recommend_for_users(model, None, *tables)) == expected
    )
    assert len(expected) == 15 * N_IDS
    assert sum(df.count() for df in materialized_dfs) < len(expected) / 2


def test_only_large_groups_use_distributed_sort(spark, monkeypatch):
    df = spark.range(400).selectExpr(
        "nullif(if(id < 100, 0, 1 + id % 50), 7) user_id", "-id x"
    )
    expected = ranking.with_positions(df, "user_id", ["x"])
    row_counts = []
    original_numbered = ranking.numbered
    monkeypatch.setattr(
        ranking,
        "numbered",
        lambda *args: row_counts.append(args[0].count()) or original_numbered(*args),
    )
    assert_same_rows(ranking.with_positions(df, "user_id", ["x"], 10), expected)
    assert row_counts == [100]


@pytest.mark.parametrize(
    ("for_one", "for_all"),
    [
        (recommend.recommend_for_user, recommend.recommend_for_users),
        (recommend.scenarios_for_user, recommend.recommend_scenarios),
    ],
)
def test_single_user_recommendations_do_not_shuffle_vectors(
    spark, inputs, capsys, for_one, for_all
):
    model, *tables = inputs
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recommendations = for_one(model, 5, *tables)
        recommendations.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "features" in columns for columns in exchange_inputs
    )
    assert_same_rows(
        recommendations, for_all(model, None, *tables).filter("user_id = 5")
    )
