"""Exact deduplication against historical documents indexed by a minimal perfect hash.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. The index is a table with one row per shard of the history's distinct SHA-256 digests. Each
row holds a perfect hash function and slots containing the full digest and the id of its canonical
document (the winner). The index can be persisted and reused for any number of later batches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from reelrank.functions.hashing import hash_bucket
from reelrank.functions.matrices import to_numpy
from reelrank.llm.perfect_hash import PerfectHash
from reelrank.llm.tables import LARGE_ROW_WRITE_OPTIONS, row_key, stored, text_or_empty
from reelrank.llm.texts import to_byte_buffer
from reelrank.operators.skew import by_tile, lookup
from reelrank.session import partition_count

DIGESTS_PER_SHARD = 500_000

# Matches every whitespace run except a single space, which needs no replacement.
_WHITESPACE_PATTERN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
_DIGEST_WORDS = 4
_SHARD_SCHEMA = "tile INT, level_sizes ARRAY<BIGINT>, bits BINARY, digests BINARY, winners ARRAY<BIGINT>"


def build_index(
    history: DataFrame, shard_digests: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Index historical documents by ``text``. The smallest non-null ``doc_id`` is canonical."""
    return _build_digest_index(_digest_rows(history), shard_digests)


def find_duplicates_against_index(
    documents: DataFrame, index: DataFrame, archive: DataFrame
) -> DataFrame:
    """Find duplicates in a batch against an index whose canonical texts are stored in ``archive``.

    Returns ``(doc_id, keep_id, group_size, kept, digest, row_key)`` for every row. An indexed text
    maps to its canonical document only if their normalized texts match byte for byte, so a
    canonical document that has since been changed or deleted causes no rows to be dropped. Among
    other duplicates the smallest ``doc_id`` is kept, and only one of any fully identical rows.
    ``group_size`` counts rows of ``documents``.
    """
    texts = documents.select("doc_id", "text").union(archive.select("doc_id", "text"))
    return _resolve_duplicates(_digest_rows(documents), index, texts)


def exact_duplicates(documents: DataFrame, history_fraction: float = 0.5) -> DataFrame:
    """Find exact duplicates within one table, using the lower part of its id range as the history.

    The output has the same columns as ``find_duplicates_against_index``. Regardless of
    ``history_fraction``, the row with the smallest ``doc_id`` is kept from each duplicate group.
    Null and empty texts are treated as equal.
    """
    rows = _digest_rows(documents)
    min_id, max_id = (
        bound or 0 for bound in rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    max_history_id = min(max_id, min_id + int((max_id - min_id) * history_fraction))
    index = _build_digest_index(
        rows.filter(col("doc_id") <= max_history_id), DIGESTS_PER_SHARD
    )
    return _resolve_duplicates(rows, index, documents)


def _normalized_text() -> Column:
    return regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ").alias("text")


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _digest_rows(documents: DataFrame) -> DataFrame:
    serial = monotonically_increasing_id().alias("serial")
    rows = stored(documents.select(row_key(), serial, _digest(_normalized_text())))
    return rows.withColumn("doc_id", col("row_key.doc_id"))


def _build_digest_index(rows: DataFrame, shard_digests: int) -> DataFrame:
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    n_shards = partition_count(rows.sparkSession, rows_with_id.count(), shard_digests)
    canonical_ids = rows_with_id.groupBy("digest").agg(F.min("doc_id").alias("winner"))
    shards = by_tile(
        canonical_ids.withColumn("tile", hash_bucket(n_shards, "digest")), n_shards
    )
    index = shards.applyInArrow(_build_shard, _SHARD_SCHEMA).withColumn(
        "n_shards", lit(n_shards)
    )
    return stored(index, **LARGE_ROW_WRITE_OPTIONS)


def _resolve_duplicates(
    rows: DataFrame, index: DataFrame, texts: DataFrame
) -> DataFrame:
    """Resolve each row to the document that is kept for its digest.

    Duplicates are counted before any shuffle, so each distinct digest is looked up only once.
    """
    first_row = F.min(struct("row_key", "serial")).alias("first")
    groups = rows.groupBy("digest").agg(first_row, count("*").alias("group_size"))
    groups = stored(
        groups.selectExpr(
            "digest",
            "group_size",
            "first.row_key.doc_id AS first_id",
            "first.serial AS first_serial",
        )
    )
    matches = _lookup_digests(groups, index).join(groups, "digest")
    matches = stored(
        matches.filter("group_size > 1 OR NOT first_id <=> winner")["digest", "winner"]
    )
    verified_matches = matches.join(
        _find_hash_collisions(matches, rows, texts), "digest", "left_anti"
    )
    duplicate_groups = groups.join(verified_matches, "digest", "left")
    duplicate_groups = duplicate_groups.filter("group_size > 1 OR winner IS NOT NULL")

    keep_id = coalesce("winner", "first_id", "doc_id")
    is_first = col("serial") == coalesce("first_serial", "serial")
    return lookup(rows, (stored(duplicate_groups), "digest"), how="left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_first & keep_id.eqNullSafe(col("doc_id"))).alias("kept"),
        "digest",
        "row_key",
    )


def _lookup_digests(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``(digest, winner)`` for each digest found in the index."""
    n_shards = index.agg(F.max("n_shards")).first()[0] or 1
    shard_id = hash_bucket(n_shards, "digest").alias("tile")
    queries = by_tile(groups.select("digest", shard_id), n_shards)
    return queries.cogroup(by_tile(index, n_shards)).applyInArrow(
        _probe_shard, "digest BINARY, winner BIGINT"
    )


def _find_hash_collisions(
    matches: DataFrame, rows: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return matched digests for which some text differs from the canonical document's text."""
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id")).alias("locator")
    candidate_ids = (
        lookup(rows, (matches, "digest"))
        .select("doc_id")
        .union(matches.select("winner"))
    )
    candidate_keys = stored(candidate_ids.distinct().select(join_key))
    candidate_texts = lookup(
        texts.select(join_key, "text"), (candidate_keys, "locator")
    )
    candidate_texts = candidate_texts.select(
        "locator.doc_id", _normalized_text()
    ).select("*", _digest(col("text")))
    variants = lookup(candidate_texts, (matches, "digest")).groupBy("digest", "text")
    return variants.agg(expr("bool_or(doc_id <=> winner) AS won")).filter("NOT won")[
        ["digest"]
    ]


def _keys(rows: pa.Table) -> np.ndarray:
    data, _ = to_byte_buffer(rows["digest"].combine_chunks())
    return data.view(np.uint64).reshape(-1, _DIGEST_WORDS)


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _keys(rows)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "tile": rows["tile"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "winners": [to_numpy(rows["winner"])[slot_order]],
        }
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    if not (asked.num_rows and shard.num_rows):
        return pa.schema({"digest": pa.binary(), "winner": pa.int64()}).empty_table()
    keys = _keys(asked)
    slots = PerfectHash(
        shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
    ).slots(keys)
    indexed_keys = np.frombuffer(shard["digests"][0].as_buffer(), np.uint64).reshape(
        -1, _DIGEST_WORDS
    )
    candidates = pa.table(
        {"digest": asked["digest"], "winner": shard["winners"][0].values.take(slots)}
    )
    return candidates.filter((indexed_keys[slots] == keys).all(axis=1))
