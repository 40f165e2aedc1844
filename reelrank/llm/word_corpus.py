"""Encode a corpus as blocks of word ids, for models that scan every n-gram.

The vocabulary stays distributed: it is never collected, broadcast or pruned. Each block sends each
of its distinct words to a shard only once, so frequent words do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from xxhash import xxh64_intdigest

from reelrank.functions.hashing import hash_bucket
from reelrank.functions.matrices import concat_ranges, to_list_array, to_numpy
from reelrank.llm.packed import (
    PACKED_WRITE_OPTIONS,
    group_by_block,
    map_blocks,
    pack_varints,
    unpack_varints,
)
from reelrank.llm.tables import LARGE_ROW_WRITE_OPTIONS, numbered, stored, text_or_empty
from reelrank.llm.texts import lengths_to_offsets, slice_batches, split_words
from reelrank.operators.skew import by_tile, lookup
from reelrank.session import partition_count
from reelrank.sources.scratch import delete_materialized

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)
BLOCK_BYTES = 8 * 2**20

_BLOCKS_PER_SHARD = 4
# Matches Spark's XXH64 seed, so that Python tasks and SQL hash a word to the same shard.
_SEED = 42
_SHARD_WORDS_SCHEMA = "tile INT, block BIGINT, words STRING, rows BINARY"
_VOCABULARY_SCHEMA = "word STRING, word_id BIGINT"
_BLOCK_SCHEMA = "docs ARRAY<STRUCT<doc_id BIGINT, training BOOLEAN, n_tokens BIGINT>>, tokens BINARY"


@dataclass(frozen=True)
class WordCorpus:
    """An encoded corpus: ``(block, docs, tokens)`` blocks and a ``(word, word_id)`` vocabulary."""

    blocks: DataFrame
    vocabulary: DataFrame
    n_blocks: int
    n_tokens: int


def encode_corpus(
    documents: DataFrame,
    training: Column | None = None,
    vocabulary: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> WordCorpus:
    """Encode each text as the ids of its ASCII-lowercased words, followed by ``END``.

    ``training`` selects the training rows, by default all. If no vocabulary is given, one is built
    from those rows, with frequent words getting small ids because these pack into fewer bytes.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _encode_with_local_vocabulary, slice_batches(batches, limit=block_bytes)
        )

    texts = documents.select(
        col("doc_id").cast("bigint"),
        lit(True if training is None else training).eqNullSafe(True).alias("training"),
        text_or_empty(),
    )
    local_blocks = texts.mapInArrow(
        encode_partition, f"{_BLOCK_SCHEMA}, words STRING, counts BINARY"
    )
    staged = stored(
        local_blocks.withColumn("serial", monotonically_increasing_id()),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    block_ids = numbered(staged.select("serial"), "serial").toDF("serial", "block")
    local_blocks = lookup(staged, (block_ids, "serial"))
    n_blocks = block_ids.count()
    n_shards = partition_count(documents.sparkSession, n_blocks, _BLOCKS_PER_SHARD)
    partition_words = partial(_partition_words_by_shard, n_shards=n_shards)
    word_shards = by_tile(
        map_blocks(
            local_blocks["block", "words", "counts"],
            partition_words,
            _SHARD_WORDS_SCHEMA,
        ),
        n_shards,
    )
    if vocabulary is None:
        new_vocabulary = word_shards.applyInArrow(
            lambda shard: _assign_word_ids(shard, n_shards), _VOCABULARY_SCHEMA
        )
        vocabulary = stored(new_vocabulary)
    vocabulary_shards = by_tile(
        vocabulary.withColumn("tile", hash_bucket(n_shards, "word")), n_shards
    )
    ids = word_shards.cogroup(vocabulary_shards).applyInArrow(
        _lookup_word_ids, "block BIGINT, rows BINARY"
    )
    cogrouped = group_by_block(local_blocks.drop("words", "counts"), n_blocks).cogroup(
        group_by_block(ids, n_blocks)
    )
    blocks = stored(
        cogrouped.applyInArrow(_remap_to_global_ids, f"{_BLOCK_SCHEMA}, block BIGINT"),
        **PACKED_WRITE_OPTIONS,
    )
    delete_materialized(staged)
    n_tokens = blocks.selectExpr("inline(docs)").agg(F.sum("n_tokens")).first()[0]
    return WordCorpus(blocks, vocabulary, n_blocks, n_tokens or 0)


def get_block_documents(block: pa.Table) -> pa.Table:
    """Return ``(doc_id, training, n_tokens)`` for the documents of a block, in order."""
    return pa.Table.from_struct_array(block["docs"][0].values)


def extract_block_ngrams(block: pa.Table, length: int) -> np.ndarray:
    """Return the word ids of the n-gram ending at each token, left-padded with ``BEGIN``."""
    tokens = unpack_varints(block["tokens"], 1)[:, 0]
    n_tokens = to_numpy(get_block_documents(block)["n_tokens"])
    ngrams = np.empty((len(tokens), length), np.int64)
    for column, lag in zip(ngrams.T, reversed(range(length))):
        column[lag:] = tokens[: max(0, len(tokens) - lag)]
        column[
            concat_ranges(lengths_to_offsets(n_tokens)[:-1], np.minimum(n_tokens, lag))
        ] = BEGIN
    return ngrams


def _encode_with_local_vocabulary(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, n_words = split_words(pc.ascii_lower(batch["text"]))
    encoded = words.dictionary_encode()
    local_ids = to_numpy(encoded.indices)
    training_ids = local_ids[np.repeat(to_numpy(batch["training"]), n_words)]
    counts = np.bincount(training_ids, minlength=len(encoded.dictionary))
    docs = batch.drop_columns("text").append_column("n_tokens", pa.array(n_words + 1))
    return pa.record_batch(
        {
            "docs": to_list_array(docs.to_struct_array(), [len(docs)]),
            "tokens": pack_varints(local_ids[:, None]),
            "words": pc.binary_join(
                to_list_array(encoded.dictionary, [len(counts)]), " "
            ),
            "counts": pack_varints(counts[:, None]),
        }
    )


def _partition_words_by_shard(block: pa.Table, n_shards: int) -> pa.Table:
    """Hash-partition a block's words into shards, with their local ids and training counts."""
    words, _ = split_words(block["words"].combine_chunks())
    hashes = map(
        xxh64_intdigest,
        block["words"][0].as_buffer().to_pybytes().split(),
        repeat(_SEED),
    )
    shards = np.fromiter(hashes, np.uint64).view(np.int64) % n_shards
    local_ids = np.argsort(shards)
    shard_ids, sizes = np.unique(shards, return_counts=True)
    rows = np.column_stack([local_ids, unpack_varints(block["counts"], 1)[local_ids]])
    return pa.table(
        {
            "tile": shard_ids.astype(np.int32),
            "block": pa.repeat(block["block"][0], len(shard_ids)),
            "words": pc.binary_join(to_list_array(words.take(local_ids), sizes), " "),
            "rows": pack_varints(rows, lengths_to_offsets(sizes)),
        }
    )


def _assign_word_ids(sent: pa.Table, n_shards: int) -> pa.Table:
    """Assign ids to a shard's words by descending frequency, interleaving ids across shards."""
    words, _ = split_words(sent["words"].combine_chunks())
    word_counts = pa.table(
        {"word": words, "n": unpack_varints(sent["rows"], 2)[:, 1]}
    ).filter(pc.field("n") > 0)
    totals = word_counts.group_by("word", use_threads=False).aggregate([("n", "sum")])
    ranked_words = totals.sort_by([("n_sum", "descending"), ("word", "ascending")])[
        "word"
    ]
    ids = FIRST_WORD + sent["tile"][0].as_py() + n_shards * np.arange(len(ranked_words))
    return pa.table({"word": ranked_words, "word_id": ids})


def _lookup_word_ids(sent: pa.Table, vocabulary: pa.Table) -> pa.Table:
    words, sizes = split_words(sent["words"].combine_chunks())
    vocabulary_indices = pc.index_in(
        words, vocabulary["word"].combine_chunks()
    ).fill_null(len(vocabulary))
    rows = unpack_varints(sent["rows"], 2)
    rows[:, 1] = np.append(to_numpy(vocabulary["word_id"]), UNKNOWN)[
        to_numpy(vocabulary_indices)
    ]
    return pa.table(
        {"block": sent["block"], "rows": pack_varints(rows, lengths_to_offsets(sizes))}
    )


def _remap_to_global_ids(block: pa.Table, ids: pa.Table) -> pa.Table:
    local_ids = unpack_varints(block["tokens"], 1)[:, 0]
    id_mapping = unpack_varints(ids["rows"], 2)
    global_ids = np.empty(len(id_mapping), np.int64)
    global_ids[id_mapping[:, 0]] = id_mapping[:, 1]
    doc_ends = np.cumsum(to_numpy(get_block_documents(block)["n_tokens"]) - 1)
    tokens = pack_varints(np.insert(global_ids[local_ids], doc_ends, END)[:, None])
    return pa.table({"docs": block["docs"], "tokens": tokens, "block": block["block"]})
