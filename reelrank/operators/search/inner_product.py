"""Maximum inner product search. Only candidates far from the center can score high, so they are
bucketed by radius into concentric shells. The outermost shells (the head) are broadcast for the
first pass; the rest (the tail) are searched only by queries that could still find a hit there.

The pruning follows Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a
Matrix Product" (2015), with vector norms measured after centering and whitening.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    when,
)

from reelrank.functions.matrices import lists_to_matrix, to_numpy
from reelrank.functions.vectors import is_zero_vector
from reelrank.operators.search import passes
from reelrank.operators.search.block import (
    LOWEST_IDS,
    NO_FLOOR,
    CandidateBlock,
    WhiteningTransform,
)
from reelrank.operators.search.passes import SearchLimits
from reelrank.operators.skew import lookup, spread, prefilter_by_keys
from reelrank.sources.scratch import materialize

# Shell s covers radii from 2 ** (s / 16) up to the next shell; the first and last are open-ended.
_SHELLS_PER_DOUBLING = 16
_INNERMOST, _OUTERMOST = -32, 256
_WHITENING_SAMPLE_SIZE = 10_000


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    excluded: DataFrame,
    recall: float = 1.0,
    limits: SearchLimits = SearchLimits(),
    reuse: bool = False,
) -> DataFrame:
    """Return each query's top ``k`` dot products, omitting ``excluded(query_id, candidate_id)``.

    The result is exact unless ``recall`` is below 1. In that case early termination is tuned to
    meet the target recall on a sample of queries. The number of hits per query is unchanged and
    the returned scores are still exact.

    Queries and candidates are scanned more than once, so both should be cheap to read. With
    ``reuse`` the search runs eagerly and is materialized, so scanning the result does not rerun it.
    """
    passes.validate_search_params(k, recall)
    n_candidates, dim = candidates.agg(count("*"), F.max(size("vector"))).first()
    if not n_candidates:
        return passes.empty_hits(queries)
    max_head_rows = limits.broadcast_values // dim
    if n_candidates <= max_head_rows:
        block = CandidateBlock(candidates.toArrow())
        pruning_factor = _calibrate_bound_factor(
            block.frame, queries, candidates, k, recall, limits
        )
        prepared_queries = _with_head_exclusions(queries, block, excluded)
        if not reuse:
            return passes.search_broadcast(prepared_queries, block, k, pruning_factor)
        return passes.listed_hits(
            materialize(passes.shortlists(prepared_queries, block, k, pruning_factor)),
            block,
        )

    sample = passes.sample_rows(
        candidates, "candidate_id", _WHITENING_SAMPLE_SIZE, n_candidates
    )
    whitening = WhiteningTransform(lists_to_matrix(sample["vector"]))
    pruning_factor = _calibrate_bound_factor(
        whitening, queries, candidates, k, recall, limits
    )
    lowest_ids = (
        candidates.select("candidate_id")
        .orderBy("candidate_id")
        .limit(min(LOWEST_IDS, max_head_rows // 2))
    )
    max_low_id = lowest_ids.agg(F.max("candidate_id")).first()[0]
    indexed_candidates = materialize(_with_shells(candidates, whitening, max_low_id))
    tail_shell = _outermost_tail_shell(indexed_candidates, max_head_rows)

    head = indexed_candidates.filter(col("cell") > tail_shell).toArrow()
    block = CandidateBlock(head, frame=whitening) if head.num_rows else None
    if block:
        shortlists = passes.shortlists(
            _with_head_exclusions(queries, block, excluded), block, k, pruning_factor
        )
    else:
        empty_ids = array().cast("array<bigint>")
        shortlists = queries.withColumns({"best": empty_ids, "floor": lit(NO_FLOOR)})
    shortlists = materialize(
        _with_deepest_shells(shortlists, whitening, pruning_factor)
    )
    # The head resolves most queries, so their hits and exclusions need no further shuffle.
    is_resolved = (col("cell") > tail_shell) | _is_resolved_zero_query(k, max_low_id)
    resolved_hits, first_pass = (
        (
            passes.listed_hits(shortlists.filter(condition), block)
            if block
            else passes.empty_hits(queries)
        )
        for condition in (is_resolved, ~is_resolved)
    )
    unresolved_queries = shortlists.filter(~is_resolved).drop("best")
    excluded = prefilter_by_keys(excluded, unresolved_queries, "query_id")
    routed_queries = unresolved_queries.withColumn(
        "cell", explode(sequence("cell", lit(tail_shell)))
    )
    second_pass = passes.search_cells(
        routed_queries,
        indexed_candidates,
        k,
        limits.tile_values // dim,
        excluded=excluded,
    )
    merged_hits = passes.merge_hits(first_pass.unionByName(second_pass), k)
    return resolved_hits.unionByName(materialize(merged_hits) if reuse else merged_hits)


def top_inner_products_among(
    queries: DataFrame,
    candidates: DataFrame,
    subsets: Sequence[DataFrame],
    k: int,
    excluded: DataFrame,
    limits: SearchLimits = SearchLimits(),
) -> list[DataFrame]:
    """Run an exact ``top_inner_products`` search within each subset of the candidates.

    Exclusions are prepared once: as per-query lists if all candidates fit in a broadcast block,
    otherwise as a materialized table.
    """
    n_candidates, dim = candidates.agg(count("*"), F.max(size("vector"))).first()
    if n_candidates * (dim or 0) > limits.broadcast_values:
        exclusions = materialize(
            lookup(excluded, (candidates[["candidate_id"]], "candidate_id"))
        )
        return [
            top_inner_products(queries, subset, k, exclusions, limits=limits)
            for subset in subsets
        ]
    prepared_queries = _with_exclusions(
        queries, candidates.select("candidate_id"), excluded
    )
    return [
        (
            passes.search_broadcast(prepared_queries, CandidateBlock(table), k)
            if len(table)
            else passes.empty_hits(queries)
        )
        for table in (subset.toArrow() for subset in subsets)
    ]


def _with_head_exclusions(
    queries: DataFrame, head: CandidateBlock, excluded: DataFrame
) -> DataFrame:
    head_ids = queries.sparkSession.createDataFrame(
        pa.table({"candidate_id": head.ids})
    )
    return _with_exclusions(queries, head_ids, excluded)


def _with_exclusions(
    queries: DataFrame, head_ids: DataFrame, excluded: DataFrame
) -> DataFrame:
    head_exclusions = excluded.join(broadcast(head_ids), "candidate_id", "left_semi")
    return passes.with_excluded(
        spread(queries, ["query_id"]), head_exclusions, ["query_id"]
    )


def _radius_to_shell(radius: np.ndarray) -> pa.Array:
    shell = np.floor(_SHELLS_PER_DOUBLING * np.log2(np.maximum(radius, 1e-300)))
    return pa.array(shell.clip(_INNERMOST, _OUTERMOST).astype(np.int32))


def _with_shells(
    candidates: DataFrame, frame: WhiteningTransform, max_low_id: int | None
) -> DataFrame:
    """Add each candidate's shell as ``cell``, assigning the lowest ids to an extra outer shell."""

    @arrow_udf("int")
    def assign_shell(vector: pa.Array) -> pa.Array:
        return _radius_to_shell(frame.radius(lists_to_matrix(vector)))

    is_low_id = col("candidate_id") <= lit(max_low_id)
    return candidates.withColumn(
        "cell", when(is_low_id, _OUTERMOST + 1).otherwise(assign_shell("vector"))
    )


def _outermost_tail_shell(indexed_candidates: DataFrame, max_head_rows: int) -> int:
    """Return the outermost shell that does not fit in the broadcast head."""
    shell_counts = (
        indexed_candidates.groupBy("cell")
        .count()
        .toArrow()
        .sort_by([("cell", "descending")])
    )
    exceeds_limit = to_numpy(shell_counts["count"]).cumsum() > max_head_rows
    return shell_counts["cell"][exceeds_limit.argmax()].as_py()


def _is_resolved_zero_query(k: int, max_low_id: int | None) -> Column:
    """Check whether a query is all-zero and its shortlist was filled from the lowest ids."""
    is_filled = get("best", k - 1) <= lit(max_low_id)
    return coalesce(is_filled & is_zero_vector(col("vector")), lit(False))


def _with_deepest_shells(
    queries: DataFrame, frame: WhiteningTransform, pruning_factor: float
) -> DataFrame:
    """Add ``cell``, the innermost shell whose candidates could meet each query's score floor."""

    @arrow_udf("int")
    def find_innermost_shell(vector: pa.Array, floor: pa.Array) -> pa.Array:
        return _radius_to_shell(
            frame.radius_needed(lists_to_matrix(vector), to_numpy(floor))
            / pruning_factor
        )

    return queries.withColumn("cell", find_innermost_shell("vector", "floor"))


def _calibrate_bound_factor(
    frame: WhiteningTransform,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float,
    limits: SearchLimits,
) -> float:
    """Return the fraction of the upper bound that achieves ``recall`` on a sample of queries."""
    hits = (
        passes.probe_exact_hits(queries, candidates, k, limits) if recall < 1 else None
    )
    if hits is None:
        return 1.0
    required_radii = frame.radius_needed(hits.queries, hits.floors)
    return passes.pruning_factor_for_recall(
        recall, required_radii, frame.radius(hits.candidates)
    )
