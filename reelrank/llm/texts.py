"""Executor-side helpers for processing Arrow text columns as flat arrays."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.matrices import to_numpy

# Approximate amount of text a task processes at a time, which keeps its arrays to about 50 MB.
SLICE_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these lengths, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ``(start, end)`` chunks weighing at most ``limit`` plus one element."""
    chunk_ids = lengths_to_offsets(weights)[:-1] // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(weights)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes of ``column``."""
    for batch in batches:
        for start, end in chunk_by_weight(
            to_numpy(pc.binary_length(batch[column])), limit
        ):
            yield batch.slice(start, end - start)
        _release_unused_memory()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column backed by any contiguous array; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(word_lists.flatten(), "")
    text_indices = to_numpy(pc.list_parent_indices(word_lists).filter(is_word))
    return word_lists.flatten().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_rows(rows: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each row of a 64-bit integer matrix."""
    state = splitmix64_finalize(np.full(1, seed + 1, np.uint64))
    for column in rows.T:
        state = splitmix64_finalize(state ^ column.view(np.uint64))
    return state


def _release_unused_memory() -> None:
    """Return free memory to the OS; workers outlive tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
