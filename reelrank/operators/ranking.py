"""Top-k selection and row numbering, global or per group, with no large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from reelrank.defaults import TOP_N
from reelrank.functions.hashing import hash_bucket
from reelrank.functions.ratings import score_sort_key
from reelrank.functions.ties import TIE_TOLERANCE
from reelrank.operators.skew import lookup
from reelrank.session import local_table
from reelrank.sources.scratch import materialize

Order = Sequence[Column | str]

_LONG_LIST_SLICES = 256
# ``monotonically_increasing_id`` stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def score_desc_order(score: str, tie_break_col: str) -> list[Column]:
    """Return sort keys: score descending (to twelve decimals), then ``tie_break_col`` ascending."""
    return [score_sort_key(col(score)).desc(), col(tie_break_col)]


def preview(rows: DataFrame, n: int = 3, order_by: Order | None = None) -> DataFrame:
    """Return ``n`` arbitrary rows or, given ``order_by``, the first ``n`` with a ``position``."""
    if order_by is None:
        return rows.limit(n)
    # The unpartitioned window is safe because it runs after the limit, on at most n rows.
    position = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_k(predictions: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top ``k`` predictions with a ``position``, breaking ties by lowest ``item_id``."""
    return preview(predictions, k, score_desc_order("prediction", "item_id"))


def top_k_per_user(predictions: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top ``k`` predictions for each ``user_id``, ordered as in ``top_k``."""
    return top_k_per_group(
        predictions, ["user_id"], score_desc_order("prediction", "item_id"), k
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark limits each group to ``k`` rows before the shuffle, so no task receives a whole skewed
    group. That optimization only applies up to a configured threshold, so for a larger ``k`` the
    groups are salted and limited per salt bucket first.
    """
    group_limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > group_limit_threshold:
        salted_keys = [*keys, hash_bucket(_LONG_LIST_SLICES, *rows.columns)]
        rows = _limit_per_group(rows, salted_keys, order, k).drop("position")
    return _limit_per_group(rows, keys, order, k)


def top_k_per_small_group(
    rows: DataFrame, keys: Sequence[str], score: Column, tie_break_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by score per group, with a ``position``. Groups must be small.

    Adjacent scores within ``TIE_TOLERANCE`` are tied, and the lowest ``tie_break_col`` ranks first.
    """
    window = Window.partitionBy(*keys).orderBy(score.desc())
    with_gaps = rows.withColumn(
        "drops", lag(score).over(window) - score > TIE_TOLERANCE
    )
    with_tiers = with_gaps.withColumn("tier", count_if("drops").over(window))
    return _limit_per_group(with_tiers, keys, ["tier", tie_break_col], k).drop(
        "drops", "tier"
    )


def top_k_per_large_group(
    rows: DataFrame, keys: Sequence[str], score: Column, tie_break_col: str, k: int
) -> DataFrame:
    """Like ``top_k_per_small_group``, but prune before the shuffle to support any group size.

    Pruning needs a sort key, and rounding can put two tied scores in different bins. That cannot
    happen on both of two grids offset by half a bin, so the candidates are the top ``k`` on each.
    """
    with_offsets = rows.withColumn("offset", explode(lit([0.0, 0.5])))
    score_bin = floor(score / (2 * TIE_TOLERANCE) + col("offset"))
    candidates = top_k_per_group(
        with_offsets, [*keys, "offset"], [score_bin.desc(), tie_break_col], k
    )
    deduplicated = candidates.select(rows.columns).repartition(*keys).distinct()
    return top_k_per_small_group(deduplicated, keys, score, tie_break_col, k)


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add a consecutive 0-based ``number`` column in the given order, using a distributed sort."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        sorted_rows.withColumn("number", monotonically_increasing_id())
    )
    with_ids = with_ids.withColumn("sorted_part", shiftright("number", _ROW_BITS))
    partition_sizes = sorted(with_ids.groupBy("sorted_part").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (part, start - (part << _ROW_BITS))
        for (part, _), start in zip(partition_sizes, starts)
    ]
    offsets_df = local_table(
        rows.sparkSession, offsets, "sorted_part BIGINT, shift BIGINT"
    )
    with_offsets = with_ids.join(broadcast(offsets_df), "sorted_part")
    return with_offsets.select(
        *rows.columns, (col("number") + col("shift")).alias("number")
    )


def with_positions(
    rows: DataFrame, key: str, order: Order, max_window_rows: int = 0
) -> DataFrame:
    """Add each row's 1-based ``position`` within its ``key`` group, for groups of any size.

    Groups of up to ``max_window_rows`` rows use a window (one shuffle) instead of a distributed
    sort. Identifying them takes an extra scan, so ``rows`` should be cheap to read when it is set.
    """
    if not max_window_rows:
        return _with_global_sort_positions(rows, key, order)
    hot_keys = materialize(
        rows.groupBy(key).count().filter(col("count") > max_window_rows).select(key)
    )
    position = row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint")
    small_groups = rows.filter(col(key).isNotNull()).join(
        broadcast(hot_keys), key, "left_anti"
    )
    ranked = small_groups.withColumn("position", position)
    if hot_keys.isEmpty():
        return ranked
    large_groups = rows.join(broadcast(hot_keys), key, "left_semi")
    return ranked.unionByName(_with_global_sort_positions(large_groups, key, order))


def _with_global_sort_positions(rows: DataFrame, key: str, order: Order) -> DataFrame:
    rows = numbered(rows, key, *order)
    group_starts = materialize(
        rows.groupBy(key).agg(F.min("number").alias("first_number"))
    )
    ranked = lookup(rows, (group_starts, key)).withColumn(
        "position", expr("number - first_number + 1")
    )
    return ranked.drop("number", "first_number")


def _limit_per_group(rows: DataFrame, keys: Order, order: Order, k: int) -> DataFrame:
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= k)
