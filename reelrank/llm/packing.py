"""Pack tokenized documents into fixed-capacity training sequences with little padding.

Spark computes a histogram of piece lengths, ``cutting_stock`` turns it into packing patterns, and
the pieces are ranked by length and assigned to the patterns' slots. Token ids are written once and
are shuffled only if the packed sequences are requested.
"""

import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)
from tokenizers import Tokenizer

from reelrank.functions.matrices import concat_ranges
from reelrank.llm.cutting_stock import (
    Pattern,
    solve_integer_patterns,
    build_size_classes,
)
from reelrank.llm.tables import LARGE_ROW_WRITE_OPTIONS, numbered, stored, text_or_empty
from reelrank.llm.texts import from_byte_buffer, lengths_to_offsets, slice_batches
from reelrank.llm.word_cache import BYTES_PER_CALL, ID_TYPE, WordCache, WordEncoder
from reelrank.session import local_table

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 2048
END_ID = 1
MAX_PADDING = 0.01
SIZE_CLASSES = 256

_WORDS_PER_ENCODING = 200


@dataclass(frozen=True)
class PackingResult:
    """Document pieces with their token ``ids``, and each piece's placement in a sequence."""

    pieces: DataFrame
    places: DataFrame
    capacity: int

    def spans(self, *columns: Column | str) -> DataFrame:
        """Return ``(doc_id, start, length, *columns, doc_tokens, sequence_id, offset)`` per piece.

        ``columns`` may reference the piece's ``ids`` and are evaluated before any shuffle.
        """
        join_keys = ["window", "start"]
        projected = self.pieces.select(
            "window", "doc_id", "start", "length", *columns, "doc_tokens"
        )
        return projected.join(self.places, join_keys).select(
            *projected.columns[1:], "sequence_id", "offset"
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``(sequence_id, n_tokens, offsets, doc_ids, ids)`` for each sequence.

        ``ids`` is padded to the capacity, unless the number of tokens is a power of two.
        """
        parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
            "parts"
        )
        grouped = self.spans("ids").groupBy("sequence_id")
        grouped = grouped.agg(parts, F.sum("length").alias("n_tokens"))
        n_tokens = col("n_tokens")
        padded_length = (
            when(bit_count(n_tokens) == 1, n_tokens)
            .otherwise(self.capacity)
            .cast("int")
        )
        ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
        padding = lit(np.array(pad_id, ID_TYPE).tobytes())
        return grouped.select(
            "sequence_id",
            n_tokens,
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
            rpad(ids, ID_TYPE.itemsize * padded_length, padding).alias("ids"),
        )


def tokenize_into_windows(
    documents: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into windows of at most ``capacity`` tokens.

    Returns ``(doc_id, start, doc_tokens, ids)``. ``tokenizer_path`` is the JSON file of a
    byte-level BPE. A null or empty text yields only ``end_id``, and special token strings are
    encoded as ordinary text. Duplicate rows are kept and packed separately.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = WordCache(_make_word_encoder(tokenizer_json))
        for batch in slice_batches(batches, limit=BYTES_PER_CALL):
            ids, offsets = cache.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            lengths = np.diff(offsets) + 1
            n_windows = -(-lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_windows)
            starts = capacity * concat_ranges(np.zeros_like(n_windows), n_windows)
            bounds = np.append(
                lengths_to_offsets(lengths)[doc_indices] + starts, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "doc_tokens": lengths[doc_indices],
                    "ids": from_byte_buffer(ids, ID_TYPE.itemsize * bounds),
                }
            )

    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = documents.select(col("doc_id").cast("bigint"), text)
    return texts.mapInArrow(
        tokenize_partition, "doc_id BIGINT, start BIGINT, doc_tokens BIGINT, ids BINARY"
    )


def pack(
    windows: DataFrame,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    max_classes: int = SIZE_CLASSES,
) -> PackingResult:
    """Assign every token from ``tokenize_into_windows`` to exactly one sequence.

    Windows are kept whole if the resulting padding fraction is at most ``max_padding``. Otherwise
    (e.g. when all are just over half the capacity), windows shorter than the capacity are split
    into pieces of half the capacity, then a quarter, and so on. Pieces of equal length are placed
    in ``doc_id`` order.
    """
    length = (octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length")
    window_id = monotonically_increasing_id().alias("window")
    windows = windows.select(window_id, "doc_id", "start", length, "doc_tokens", "ids")
    windows = stored(windows, **LARGE_ROW_WRITE_OPTIONS).filter("length > 0")
    histogram = np.zeros(capacity + 2, np.int64)
    for size, count in (
        windows.groupBy(least("length", lit(capacity + 1))).count().collect()
    ):
        histogram[size] = count
    if histogram[-1]:
        raise ValueError(f"{histogram[-1]} windows hold more than {capacity} tokens")

    split_size, sizes, patterns = _plan_packing(
        histogram[:-1], max_padding, max_classes
    )
    pieces = _split_windows(windows, split_size, capacity)
    ranked = numbered(
        pieces.drop("ids", "doc_tokens"), "length", "doc_id", "start", "window"
    )
    # Small enough to broadcast: a few runs per size class, regardless of the number of pieces.
    runs = local_table(
        windows.sparkSession,
        _runs(patterns),
        "kind INT, first BIGINT, n BIGINT, sequence BIGINT",
    )
    size_class = lit(np.searchsorted(sizes, np.arange(capacity + 1)))[col("length")]
    run_offset = col("number") - col("first")
    assigned = ranked.join(
        broadcast(runs), (size_class == runs.kind) & run_offset.between(0, runs.n - 1)
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(desc("number"))
    offset = F.sum("length").over(longest_first) - col("length")
    assigned = assigned.withColumn("sequence_id", col("sequence") + run_offset)
    placements = assigned.select(
        "window", "start", "sequence_id", offset.alias("offset")
    )
    return PackingResult(pieces, placements, capacity)


def _plan_packing(
    histogram: np.ndarray, max_padding: float, max_classes: int
) -> tuple[int, np.ndarray, list[Pattern]]:
    """Halve the split size until ``max_padding`` is met; return it, size classes and patterns."""
    capacity = split_size = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    max_sequences = math.ceil(histogram @ lengths / capacity / (1 - max_padding))
    while True:
        piece_counts = np.zeros_like(histogram)
        np.add.at(piece_counts, lengths[:-1] % split_size, histogram[:-1])
        piece_counts[split_size] += histogram[:-1] @ (lengths[:-1] // split_size)
        piece_counts[0], piece_counts[capacity] = 0, histogram[capacity]
        sizes, demands = build_size_classes(piece_counts, max_classes)
        patterns = solve_integer_patterns(sizes, demands, capacity)
        if (
            split_size == 1
            or sum(pattern.repeats for pattern in patterns) <= max_sequences
        ):
            return split_size, sizes, patterns
        split_size //= 2


def _split_windows(windows: DataFrame, split_size: int, capacity: int) -> DataFrame:
    if split_size == capacity:
        return windows
    length, offset = col("length"), col("skipped")
    step = when(length == capacity, length).otherwise(split_size)
    size = least(step, length - offset)
    return windows.withColumn(
        "skipped", explode(sequence(lit(0), length - 1, step))
    ).select(
        "window",
        "doc_id",
        (col("start") + offset).alias("start"),
        size.alias("length"),
        "doc_tokens",
        substring("ids", ID_TYPE.itemsize * offset + 1, ID_TYPE.itemsize * size).alias(
            "ids"
        ),
    )


def _runs(patterns: list[Pattern]) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(size class, first rank, count, first sequence id)`` for each pattern slot."""
    sequence_offsets = lengths_to_offsets(
        [pattern.repeats for pattern in patterns]
    ).tolist()
    slots = [
        (size_class, first_sequence, pattern.repeats)
        for pattern, first_sequence in zip(patterns, sequence_offsets)
        for size_class in np.repeat(
            np.arange(len(pattern.counts)), pattern.counts
        ).tolist()
    ]
    rank = 0
    for size_class, first_sequence, repeats in sorted(slots):
        yield size_class, rank, repeats, first_sequence
        rank += repeats


def _require_byte_level(config: dict) -> None:
    """Raise unless the tokenizer splits text as plain byte-level BPE, as ``WordCache`` requires."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    has_extras = config["normalizer"] or any(
        not token["special"] for token in config["added_tokens"]
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_plain or has_extras:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that does not alter its input"
        )


def _make_word_encoder(tokenizer_json: str) -> WordEncoder:
    # A Spark task gets one core, but the library would start a thread for every visible core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    # Disable the built-in cache: it never hits (each word is encoded once) and outlives the task.
    tokenizer.model._resize_cache(0)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Amortize per-encoding overhead by concatenating words that start a new pre-token anyway.
        chunks: list[list[str]] = [[]]
        for word in words:
            if (
                word[0] != " "
                or word[:2].isspace()
                or len(chunks[-1]) == _WORDS_PER_ENCODING
            ):
                chunks.append([])
            chunks[-1].append(word)
        encodings = tokenizer.encode_batch_fast(
            list(map("".join, chunks)), add_special_tokens=False
        )
        ids = np.concatenate(
            [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        )
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_offsets)
        )

    return encode_words
