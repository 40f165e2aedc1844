"""Group-by-sum and lookup joins for rows of a few small integers, shuffled as packed binary.

A corpus has about one n-gram per word, and a Spark row would take ten times the five bytes each
needs. So each task pre-aggregates its rows by key and serializes them into one binary value per
shard. A block emits each key only once, so the hottest key costs no more than a common one.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit

from reelrank.functions.matrices import concat_ranges, to_numpy
from reelrank.llm.tables import LARGE_ROW_WRITE_OPTIONS, stored
from reelrank.llm.texts import (
    from_byte_buffer,
    hash_rows,
    lengths_to_offsets,
    to_byte_buffer,
)
from reelrank.operators.skew import by_tile

PACKED_WRITE_OPTIONS = LARGE_ROW_WRITE_OPTIONS | {"compression": "zstd"}
PARTIAL_SUMS_SCHEMA = "tile INT, n BIGINT, rows BINARY"

# Long chains of array operations process this many values at a time to stay in the CPU cache.
_CHUNK_SIZE = 2**14

# Extracts the lookup keys from one block (a single-row table).
KeyExtractor = Callable[[pa.Table], np.ndarray]


@dataclass(frozen=True)
class PackedTable:
    """Distinct keys and their values, hash-partitioned into ``shards`` of ``(block, rows)``."""

    shards: DataFrame
    n_shards: int
    key_width: int
    value_width: int

    @classmethod
    def of_sums(
        cls, partial_sums: DataFrame, n_shards: int, key_width: int, value_width: int
    ) -> "PackedTable":
        """Merge the output of ``compute_partial_sums`` and materialize the totals."""

        def merge_shard(shard: pa.Table) -> pa.Table:
            rows = unpack_varints(shard["rows"], key_width + value_width)
            totals = _group_by_key(rows[:, :key_width]).with_sums(rows[:, key_width:])
            return pa.table(
                {
                    "block": shard["tile"][:1].cast(pa.int64()),
                    "rows": pack_varints(totals),
                }
            )

        shards = by_tile(partial_sums, n_shards).applyInArrow(
            merge_shard, "block BIGINT, rows BINARY"
        )
        return cls(
            stored(shards, **PACKED_WRITE_OPTIONS), n_shards, key_width, value_width
        )

    def answers(
        self, blocks: DataFrame, extract_keys: KeyExtractor, n_replicas: int
    ) -> DataFrame:
        """Look up each block's distinct keys as ``(block, shard, rows)``; missing keys get zeros."""
        n_shards = self.n_shards
        key_width = self.key_width
        value_width = self.value_width

        def build_requests(block: pa.Table) -> pa.Table:
            groups = _group_by_key(extract_keys(block))
            requests = _partition_by_hash(groups.keys, groups.hashes, n_shards)
            return requests.append_column(
                "block", pa.repeat(block["block"][0], len(requests))
            )

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            shard_rows = unpack_varints(shard["rows"], key_width + value_width)
            requested_keys = unpack_varints(requests["rows"], key_width)
            groups = _group_by_key(
                np.vstack([shard_rows[:, :key_width], requested_keys])
            )
            first_rows = groups.spread(groups.order[groups.starts])[len(shard_rows) :]
            values = np.vstack(
                [shard_rows[:, key_width:], np.zeros(value_width, np.int64)]
            )
            results = values.take(first_rows, axis=0, mode="clip")
            packed = pack_varints(results, lengths_to_offsets(to_numpy(requests["n"])))
            return requests.select(["block", "shard"]).append_column("rows", packed)

        requests = map_blocks(
            blocks, build_requests, f"{PARTIAL_SUMS_SCHEMA}, block BIGINT"
        ).selectExpr(
            f"int(tile * {n_replicas} + pmod(hash(block), {n_replicas})) AS tile",
            *["tile AS shard", "block", "n", "rows"],
        )
        tiles = (
            f"sequence(int(block * {n_replicas}), int((block + 1) * {n_replicas} - 1))"
        )
        shards = self.shards.selectExpr(f"explode({tiles}) AS tile", "rows")
        cogrouped = by_tile(requests, n_shards * n_replicas).cogroup(
            by_tile(shards, n_shards * n_replicas)
        )
        return cogrouped.applyInArrow(
            probe_shard, "block BIGINT, shard INT, rows BINARY"
        )


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to a DataFrame of large rows, one row at a time."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(pa.table(batch.slice(row, 1))).to_batches()

    return blocks.mapInArrow(map_partition, schema)


def compute_partial_sums(
    keys: np.ndarray, values: np.ndarray | None, n_shards: int
) -> pa.Table:
    """Sum ``values`` by key, or count rows if it is None, and partition the result by shard."""
    groups = _group_by_key(keys)
    return _partition_by_hash(groups.with_sums(values), groups.hashes, n_shards)


def map_blocks_with_lookups(
    blocks: DataFrame,
    n_blocks: int,
    lookups: Sequence[tuple[PackedTable, KeyExtractor]],
    func: Callable[[pa.Table, Callable[[int], np.ndarray]], pa.Table],
    schema: str,
    n_replicas: int = 1,
) -> DataFrame:
    """Apply ``func(block, get_values)``, where ``get_values(i)`` has a row per key of lookup i.

    Blocks are numbered from 0. The requests to each shard are split across ``n_replicas`` tasks.
    Lookups run sequentially, so only one lookup's shuffle data is on disk at a time.
    """
    lookup_specs = [
        (extract_keys, table.value_width) for table, extract_keys in lookups
    ]

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        def get_values(lookup_id: int) -> np.ndarray:
            extract_keys, width = lookup_specs[lookup_id]
            selected = responses.filter(
                to_numpy(responses["lookup"]) == lookup_id
            ).sort_by("shard")
            return _group_by_key(extract_keys(block)).spread(
                unpack_varints(selected["rows"], width)
            )

        return func(block, get_values)

    response_dfs = [
        stored(
            table.answers(blocks, extract_keys, n_replicas), **PACKED_WRITE_OPTIONS
        ).withColumn("lookup", lit(lookup_id))
        for lookup_id, (table, extract_keys) in enumerate(lookups)
    ]
    responses = group_by_block(reduce(DataFrame.union, response_dfs), n_blocks)
    return (
        group_by_block(blocks, n_blocks)
        .cogroup(responses)
        .applyInArrow(process_block, schema)
    )


def group_by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by ``block``, with one block per task."""
    return by_tile(rows.withColumn("tile", col("block").cast("int")), max(1, n_blocks))


def pack_varints(rows: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Varint-encode a non-negative integer matrix, split into binary values at row ``bounds``."""
    values = rows.ravel()
    data, sizes = zip(
        *map(
            _encode_varints,
            np.split(values, range(_CHUNK_SIZE, len(values), _CHUNK_SIZE)),
        )
    )
    data = np.concatenate(data)
    if bounds is None:
        return from_byte_buffer(data, np.array([0, len(data)]))
    lengths = np.add.reduceat(
        np.concatenate(sizes), bounds[:-1] * rows.shape[1], dtype=np.int64
    )
    return from_byte_buffer(data, lengths_to_offsets(lengths))


def unpack_varints(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode binary values from ``pack_varints`` into a single matrix of ``width`` columns."""
    data, _ = to_byte_buffer(packed.combine_chunks())
    values = np.empty(np.count_nonzero(data < 0x80), np.int64)
    n_decoded = 0
    while len(data):
        ends = np.flatnonzero(data[: 2 * _CHUNK_SIZE] < 0x80)
        _decode_varints(
            data[: ends[-1] + 1], ends, values[n_decoded : n_decoded + len(ends)]
        )
        data = data[ends[-1] + 1 :]
        n_decoded = n_decoded + len(ends)
    return values.reshape(-1, width)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the little-endian varint bytes and the encoded size of each value."""
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= 0x80
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) * np.uint8(
            0x80
        )
        pending = np.flatnonzero(has_more)
        values = values.take(pending) >> 7
        positions = positions.take(pending) + 1
    return data, sizes


def _decode_varints(data: np.ndarray, ends: np.ndarray, values: np.ndarray) -> None:
    values[:] = data.take(ends)
    # Index -1 wraps around to the last byte, which is safe because it also terminates a varint.
    pending = np.flatnonzero(data.take(ends - 1) >= 0x80)
    positions = ends.take(pending) - 1
    while len(pending):
        values[pending] = values.take(pending) << 7 | data.take(positions) & 0x7F
        remaining = np.flatnonzero(data.take(positions - 1) >= 0x80)
        pending = pending.take(remaining)
        positions = positions.take(remaining) - 1


class _KeyGroups(NamedTuple):
    """Distinct ``keys`` sorted by hash, with each group's start offset in the row ``order``."""

    keys: np.ndarray
    hashes: np.ndarray
    order: np.ndarray
    starts: np.ndarray

    def with_sums(self, values: np.ndarray | None) -> np.ndarray:
        """Return each key with its summed ``values``, or its row count if ``values`` is None."""
        if values is None:
            return np.column_stack(
                [self.keys, np.diff(self.starts, append=len(self.order))]
            )
        sums = [np.add.reduceat(column[self.order], self.starts) for column in values.T]
        return np.column_stack([self.keys, *sums])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map per-key values back to the original rows."""
        is_start, group_ids = np.zeros((2, len(self.order)), np.int32)
        is_start[self.starts[1:]] = 1
        group_ids[self.order] = is_start.cumsum(dtype=np.int32)
        return values.take(group_ids, axis=0)


def _group_by_key(keys: np.ndarray) -> _KeyGroups:
    """Stably group rows by key, packing hash and row index into one uint64 for a fast sort."""
    keys = np.ascontiguousarray(keys)
    row_mask = np.uint64(2**32 - 1)
    sort_keys = np.arange(len(keys), dtype=np.uint64)
    for start in range(0, len(keys), _CHUNK_SIZE):
        sort_keys[start : start + _CHUNK_SIZE] |= (
            hash_rows(keys[start : start + _CHUNK_SIZE]) & ~row_mask
        )
    sort_keys.sort()
    order = (sort_keys & row_mask).view(np.int64)
    hashes = (sort_keys >> 32).astype(np.uint32)
    keys = keys.take(order, axis=0)
    is_start = _differs_from_previous(keys)
    # Resolve the rare hash collisions by sorting the affected runs by key.
    collisions = np.unique(hashes[1:][is_start[1:] & (hashes[1:] == hashes[:-1])])
    run_starts = np.searchsorted(hashes, collisions)
    rows = concat_ranges(
        run_starts, np.searchsorted(hashes, collisions, side="right") - run_starts
    )
    sorted_rows = rows[np.lexsort([*keys[rows].T, hashes[rows]])]
    order[rows], keys[rows] = order[sorted_rows], keys[sorted_rows]
    is_start[rows] = _differs_from_previous(keys[rows])
    starts = np.flatnonzero(is_start)
    return _KeyGroups(keys.take(starts, axis=0), hashes.take(starts), order, starts)


def _differs_from_previous(keys: np.ndarray) -> np.ndarray:
    differs = np.zeros(len(keys), bool)
    differs[:1] = True
    for column in keys.T:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def _partition_by_hash(rows: np.ndarray, hashes: np.ndarray, n_shards: int) -> pa.Table:
    """Pack hash-sorted rows by shard. Shards are hash ranges, so no further sort is needed."""
    shards = hashes * np.uint64(n_shards) >> 32
    starts = np.flatnonzero(_differs_from_previous(shards[:, None]))
    bounds = np.append(starts, len(rows))
    tiles = shards[starts].astype(np.int32)
    return pa.table(
        {"tile": tiles, "n": np.diff(bounds), "rows": pack_varints(rows, bounds)}
    )
