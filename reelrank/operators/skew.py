"""Skew mitigation for the cases that adaptive query execution (AQE) cannot handle.

AQE measures partitions in compressed bytes, so it misses large numbers of identical rows and small
but compute-heavy partitions. It also cannot split a join where one side has a fixed partitioning.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DataType, StructType

from reelrank.functions.hashing import hash_bucket
from reelrank.session import MAX_TASKS, target_parallelism, heap_bytes
from reelrank.sources.scratch import materialize

Key = str | list[str]

SLICE_ROWS = 100_000
# A lookup join replicates only one row per slice, so smaller slices are cheap.
LOOKUP_SLICE_ROWS = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Per-row overhead of a broadcast hash table in bytes: headers, a copy of the key and a slot.
_ROW_OVERHEAD = 64
# Heap reserved for the session itself, and the fraction of the rest that one broadcast may use.
# A broadcast is held as rows, as a hash table and as blocks, alongside those of recent joins.
_RESERVED_HEAP = 512 * 2**20
_BROADCAST_SHARE = 1 / 32


class HotKeys:
    """Detect values of ``key`` with over ``slice_rows`` rows and salt them into slices that size.

    Join ``split(large side)`` to ``replicate(other side)`` on ``join_keys``. Only rows with hot
    keys are replicated; without hot keys this is a plain join. On rows returned by ``split``,
    ``is_hot`` indicates whether the key spans multiple slices.
    """

    def __init__(self, rows: DataFrame, key: Key, slice_rows: int = SLICE_ROWS) -> None:
        self._keys = [key] if isinstance(key, str) else key
        n_slices = ceil(F.count("*") / slice_rows).cast("int").alias("n_slices")
        # Wrap the key in a struct so that null keys are detected and salted like any other.
        hot_df = rows.groupBy(self._keys).agg(n_slices).filter("n_slices > 1")
        hot_df = materialize(
            hot_df.select(struct(*self._keys).alias("hot_key"), "n_slices")
        )
        self._found = not hot_df.isEmpty()
        self._hot = (
            broadcast(hot_df) if self._found and fits_broadcast(hot_df) else hot_df
        )
        self.join_keys = [*self._keys, "slice"] if self._found else self._keys
        self.is_hot = col("n_slices") > 1 if self._found else lit(False)

    def split(self, rows: DataFrame, salt_col: Column | str) -> DataFrame:
        """Assign hot-key rows to slices by hashing ``salt_col``, which must vary within a key."""
        if not self._found:
            return rows
        slice_id = hash_bucket(col("n_slices"), lit("slice"), salt_col)
        return self._with_counts(rows).withColumn("slice", slice_id)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot key's rows across all of its slices."""
        if not self._found:
            return rows
        slice_ids = explode(sequence(lit(0), col("n_slices") - 1))
        return self._with_counts(rows).withColumn("slice", slice_ids).drop("n_slices")

    def _with_counts(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(self._hot, struct(*self._keys) == col("hot_key"), "left")
        return joined.drop("hot_key").fillna({"n_slices": 1})


def lookup(
    rows: DataFrame,
    *tables: tuple[DataFrame, Key],
    how: str = "inner",
    costly: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join possibly skewed or duplicated rows to lookup tables that are unique on their join key.

    Tables measured to be small enough are broadcast; otherwise hot keys are salted. The salt is the
    source partition id, which varies among duplicates but is stable across task retries. Detecting
    hot keys needs an extra scan, so ``costly`` rows are materialized first in that case. Shuffle
    joins use ``tasks`` partitions if given; otherwise the count depends on the compressed size.
    """
    broadcastable = [fits_broadcast(table) for table, _ in tables]
    rows = materialize(rows) if costly and not all(broadcastable) else rows
    joined = (
        rows if all(broadcastable) else rows.withColumn("salt", spark_partition_id())
    )
    for (table, key), can_broadcast in zip(tables, broadcastable):
        if can_broadcast:
            joined = joined.join(broadcast(table), key, how)
        else:
            hot_keys = HotKeys(rows, key, LOOKUP_SLICE_ROWS)
            joined = hot_keys.split(joined, "salt")
            joined = joined.repartition(tasks, *hot_keys.join_keys) if tasks else joined
            # Force a sort-merge join, or Spark might still broadcast based on the compressed size.
            joined = joined.join(
                hot_keys.replicate(table).hint("merge"), hot_keys.join_keys, how
            )
            joined = joined.drop("slice", "n_slices")
    return joined.drop("salt")


def lookup_by_demand(
    rows: DataFrame, table: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Like ``lookup``, for a table whose ``count_col`` holds each key's frequency in ``rows``.

    The most frequent keys are broadcast up to the size limit; only the remaining rows are shuffled.
    """
    is_hot = hot_key_condition(table, count_col)
    if is_hot is None:
        return rows.join(broadcast(table), key)
    hot_df = broadcast(table.filter(is_hot))
    cold_joined = lookup(
        rows.join(hot_df, key, "left_anti"), (table.filter(~is_hot), key)
    )
    return rows.join(hot_df, key).unionByName(cold_joined)


def hot_key_condition(table: DataFrame, count_col: str) -> Column | None:
    """Return a filter for the top rows by ``count_col`` that fit a broadcast; None if all fit."""
    size = expr(f"sum({_ROW_OVERHEAD} + {_row_bytes(table.schema)})")
    remaining_bytes = broadcast_limit(table.sparkSession)
    # Safe to collect: counts that sum to n have at most about sqrt(2n) distinct values.
    for count, n_bytes in sorted(
        table.groupBy(count_col).agg(size).collect(), reverse=True
    ):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            return col(count_col) > count
    return None


class LookupTable:
    """A lookup table, unique on ``key``, that is joined to successive batches.

    Its size is measured once. If it is too large to broadcast, it is filtered to each batch's keys
    and the matching rows are broadcast, which avoids shuffling the whole table for a small batch.
    """

    def __init__(self, table: DataFrame, key: str) -> None:
        self._table, self._key = table, key
        row_size = f"{_ROW_OVERHEAD} + {_row_bytes(table.schema)}"
        total_bytes, max_bytes = table.selectExpr(
            f"sum({row_size})", f"max({row_size})"
        ).first()
        self._bytes = total_bytes or 0
        self._largest_row = max_bytes or 0

    def join(self, batch: DataFrame, rows: DataFrame | None = None) -> DataFrame:
        """Left-join ``batch``, or ``rows`` whose keys come from that batch, to the table."""
        rows = batch if rows is None else rows
        table = self._table
        limit = broadcast_limit(table.sparkSession)
        if self._bytes > limit:
            keys = materialize(batch.select(self._key).distinct())
            if keys.count() * self._largest_row > limit:
                return lookup(rows, (table, self._key), how="left")
            table = table.join(broadcast(keys), self._key, "left_semi")
        return rows.join(broadcast(table), self._key, "left")


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the keys in the materialized table ``wanted`` with a broadcast semi-join.

    If the keys are too large to broadcast, all rows are returned. This is only an optimization, so
    callers must not rely on it for correctness.
    """
    keys = wanted.select(key)
    return (
        rows.join(broadcast(keys), key, "left_semi") if fits_broadcast(keys) else rows
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table and return whether its estimated size is within ``broadcast_limit``."""
    size = table.selectExpr(
        f"sum({_ROW_OVERHEAD} + {_row_bytes(table.schema)})"
    ).first()[0]
    return (size or 0) <= broadcast_limit(table.sparkSession)


def broadcast_limit(spark: SparkSession) -> float:
    """Return the broadcast size limit: ``MAX_BROADCAST_BYTES``, or less on a small heap."""
    heap_budget = (heap_bytes(spark) - _RESERVED_HEAP) * _BROADCAST_SHARE
    return min(MAX_BROADCAST_BYTES, max(2**20, heap_budget))


def deduplicate_locally(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    On a stream, ``dropDuplicates`` would send all duplicates of a row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all cores, for data that is small but compute-heavy."""
    return rows.repartition(target_parallelism(rows.sparkSession), *keys)


def by_tile(rows: DataFrame, tasks: int) -> GroupedData:
    """Group rows by ``tile``, assigning tiles to partitions round-robin.

    Tiles are few and expensive, so hash partitioning would overload some tasks and idle others.
    """
    # New attribute ids allow two DataFrames with shared lineage to be cogrouped.
    return (
        rows.toDF(*rows.columns)
        .repartitionById(min(tasks, MAX_TASKS), "tile")
        .groupBy("tile")
    )


def _row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression for the size in bytes of a row, or of the struct at ``prefix``."""
    sizes = [
        _variable_size_expr(f"{prefix}`{field.name}`", field.dataType)
        for field in schema
    ]
    return " + ".join(f"8L + coalesce({size}, 0)" for size in sizes)


def _variable_size_expr(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the size of a value beyond its fixed-width slot in the row."""
    if isinstance(data_type, StructType):
        return _row_bytes(data_type, f"{value}.")
    type_name = data_type.simpleString()
    if "string" in type_name or "binary" in type_name:
        return f"octet_length(string({value}))"
    return f"8L * array_size({value})" if type_name.startswith("array") else "0"
