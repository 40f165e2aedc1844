"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012): two fingerprints within the maximum distance are within a smaller radius in at
least one segment, so probing a small Hamming ball around each segment finds every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
)
from xxhash import xxh64_intdigest

from reelrank.functions.matrices import flatten, concat_ranges
from reelrank.llm.tables import row_key, stored, text_or_empty
from reelrank.llm.texts import (
    chunk_by_weight,
    lengths_to_offsets,
    slice_batches,
    split_words,
    to_byte_buffer,
)
from reelrank.operators.graph import connected_components, least_connected
from reelrank.operators.skew import HotKeys, lookup, spread

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Larger buckets are split into blocks of about this many fingerprints to spread them across tasks.
BLOCK_SIZE = 512

_SHINGLES_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**19
# Two blocks with at most this many pairs are compared in the join, and dropped if no pair matches.
_MAX_PAIRS_IN_JOIN = 16


class Segment(NamedTuple):
    """A bit range of a fingerprint, and the Hamming radius used to probe its hash table."""

    shift: int
    bits: int
    radius: int

    def ball(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius`` bits of the segment."""
        return [
            sum(1 << bit for bit in flipped)
            for distance in range(self.radius + 1)
            for flipped in combinations(range(self.bits), distance)
        ]


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, kept, row_key)`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest ``doc_id`` in the row's connected component, and that document is marked ``kept``.
    Texts without words have fingerprint 0, which is matched like any other.
    """
    fingerprints = stored(compute_fingerprints(documents, shingle_words))
    min_row_key = F.min("row_key").alias("first")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(min_row_key, count("*").alias("n"))
    )
    # Materialize the edges: two Python steps in one task would double an executor's Python workers.
    components = connected_components(
        stored(build_hamming_edges(distinct_fingerprints, max_distance))
    )
    # Avoid a broadcast join: the hash table is many times larger than Spark's compressed size estimate.
    components = components.toDF("fingerprint", "component").hint("merge")
    duplicates = distinct_fingerprints.join(components, "fingerprint", "left")
    duplicates = duplicates.where("n > 1 OR component IS NOT NULL")
    duplicates = stored(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = stored(
        duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    )
    assignments = stored(
        lookup(duplicates, (representatives, "component")).select(
            "fingerprint", "leader"
        )
    )
    representative = coalesce("leader", "row_key")
    return lookup(fingerprints, (assignments, "fingerprint"), how="left").select(
        "row_key.doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == col("row_key")).alias("kept"),
        "row_key",
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(row_key, fingerprint)``, with the bits set in over half of a text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces, or all of the words if there are fewer, and is hashed with XXH64.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            simhashes = _compute_simhashes(batch["text"], shingle_words)
            yield pa.record_batch(
                {"row_key": batch["row_key"], "fingerprint": simhashes}
            )

    keyed_texts = documents.select(row_key(), text_or_empty())
    schema = keyed_texts.select(
        "row_key", lit(None).cast("bigint").alias("fingerprint")
    ).schema
    return keyed_texts.mapInArrow(fingerprint_partition, schema)


def build_hamming_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(source, target)`` edges with the same connectivity as all close fingerprint pairs.

    The full set of pairs never leaves a task. ``n_segments`` affects only performance; it defaults
    to three, or two once three would put thousands of unrelated fingerprints in each bucket.
    """
    segments = _plan_segments(
        n_segments or (3 if distinct_fingerprints.count() < 2**32 else 2), max_distance
    )
    bucket_keys = [
        shiftrightunsigned("fingerprint", shift).bitwiseAND(2**bits - 1) + (index << 32)
        for index, (shift, bits, _) in enumerate(segments)
    ]
    entries = distinct_fingerprints.select(
        "fingerprint", explode(F.array(*bucket_keys)).alias("bucket")
    )
    hot_keys = HotKeys(entries, "bucket", block_size)
    blocks = spread(hot_keys.split(entries, "fingerprint"), hot_keys.join_keys)
    block_fingerprints = collect_list("fingerprint").alias("held")
    blocks = stored(blocks.groupBy(hot_keys.join_keys).agg(block_fingerprints))

    probe_masks = F.array(*[lit(np.array(segment.ball())) for segment in segments])
    probes = blocks.select(
        "*", explode(probe_masks[shiftright("bucket", 32)]).alias("mask")
    )
    # Hamming distance is symmetric, so only the bucket with the greater key probes the other.
    probes = probes.where("(bucket ^ mask) <= bucket")
    probes = probes.selectExpr("bucket ^ mask AS bucket", "held AS asked")
    block_pairs = hot_keys.replicate(probes).join(blocks, hot_keys.join_keys)
    block_pairs = block_pairs.where(
        _is_candidate_block_pair(col("asked"), col("held"), max_distance)
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_pairs = flatten(batch["asked"])[1] * flatten(batch["held"])[1]
            for start, end in chunk_by_weight(n_pairs, _PAIRS_PER_BATCH):
                yield _build_spanning_edges(
                    batch.slice(start, end - start), max_distance
                )

    return block_pairs.select("asked", "held").mapInArrow(
        verify_candidates, "source BIGINT, target BIGINT"
    )


def _plan_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Choose segments so that any pair within ``max_distance`` is within some segment's radius."""
    if not 2 <= n_segments <= 64 or max_distance < 0:
        raise ValueError("there must be 2 to 64 segments, and a distance of 0 or more")
    radius, remainder = divmod(max_distance, n_segments)
    widths = [
        64 // n_segments + (index < 64 % n_segments) for index in range(n_segments)
    ]
    segments = [
        Segment(sum(widths[:index]), bits, radius - (index > remainder))
        for index, bits in enumerate(widths)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def _is_candidate_block_pair(
    probe_block: Column, index_block: Column, max_distance: int
) -> Column:
    def is_close(left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right)).between(1, max_distance)

    any_close = exists(
        probe_block,
        lambda left: exists(index_block, lambda right: is_close(left, right)),
    )
    return (
        size(probe_block).cast("bigint") * size(index_block) > _MAX_PAIRS_IN_JOIN
    ) | any_close


def _build_spanning_edges(
    block_pairs: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Compare each block pair exhaustively, and link every fingerprint to its component's root."""
    (probes, probe_sizes), (indexed, index_sizes) = flatten(
        block_pairs["asked"]
    ), flatten(block_pairs["held"])
    n_comparisons = np.repeat(index_sizes, probe_sizes)
    left = np.repeat(probes, n_comparisons)
    right = indexed[
        concat_ranges(
            np.repeat(lengths_to_offsets(index_sizes)[:-1], probe_sizes), n_comparisons
        )
    ]
    is_close = (np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance) & (
        left != right
    )
    endpoints, nodes = pd.factorize(np.concatenate([left[is_close], right[is_close]]))
    roots = nodes[least_connected(endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch(
        {"source": nodes[nodes != roots], "target": roots[nodes != roots]}
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, n_words = split_words(pc.ascii_lower(texts))
    buffer, word_starts = to_byte_buffer(pc.binary_join_element_wise(words, "", " "))
    buffer = buffer.tobytes()
    widths = np.minimum(n_words, shingle_words)
    n_shingles = n_words - widths + (n_words > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(shingle_starts), _SHINGLES_PER_BATCH):
        word_idx, text_idx = (
            array[start : start + _SHINGLES_PER_BATCH]
            for array in (shingle_starts, text_indices)
        )
        spans = zip(
            word_starts[word_idx].tolist(),
            (word_starts[word_idx + widths[text_idx]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(buffer[a:b], HASH_SEED) for a, b in spans], np.uint64
        )
        text_starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        for bit in range(64):
            bit_counts[text_idx[text_starts], bit] += np.add.reduceat(
                (hashes.view(np.int64) >> bit) & 1, text_starts
            )
    majority = 2 * bit_counts > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8")[:, 0]
