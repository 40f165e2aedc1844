"""Vectorized byte-level BPE encoding, with a cache so that repeated words are encoded once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.matrices import to_numpy
from reelrank.llm.texts import from_byte_buffer, lengths_to_offsets, to_byte_buffer

# Token ids are serialized in binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000
# Each call scans the whole cache, so pass about this much text per call to amortize the cost.
BYTES_PER_CALL = 4 * 2**20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 5_000

# Maps a list of words to their concatenated token ids and the token count of each word.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory, filename)


class WordCache:
    """Tokenizes text columns using a bounded cache of previously encoded words.

    Texts are split before each space that is followed by a visible character, and between an ASCII
    letter and a following ASCII non-letter. The byte-level BPE pre-tokenization pattern always
    starts a new match at these boundaries, so the pieces can be encoded independently.
    """

    def __init__(
        self, encode_words: WordEncoder, capacity: int = MAX_CACHED_WORDS
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = to_byte_buffer(texts)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) & (data[1:] > ord(" ")))
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[spaces[~np.isin(data[spaces + 1], _UNICODE_SPACE_LEAD_BYTES)]] = (
            is_boundary[offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        cache_indices = self._learn(from_byte_buffer(data, boundaries))
        ids, id_offsets = to_byte_buffer(self._ids.take(cache_indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Cache new words and return each word's index. Eviction keeps the oldest (common) words."""
        n_cached = (
            len(self._words)
            if len(self._words) < self._capacity
            else self._capacity // 2
        )
        cached_words = self._words[:n_cached]
        id_chunks = [self._ids[:n_cached]]
        encoded = words.dictionary_encode()
        # Probe the cache against the batch's distinct words, to avoid a cache-sized hash table.
        batch_indices = to_numpy(
            pc.index_in(cached_words, encoded.dictionary).fill_null(-1)
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = n_cached + np.arange(len(new_words))
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            chunk = new_words.slice(start, _WORDS_PER_CALL).cast(pa.string())
            ids, counts = self._encode_words(to_numpy(chunk).tolist())
            id_chunks.append(
                from_byte_buffer(
                    ids.astype(ID_TYPE), ID_TYPE.itemsize * lengths_to_offsets(counts)
                )
            )
        self._words, self._ids = pa.concat_arrays(
            [cached_words, new_words]
        ), pa.concat_arrays(id_chunks)
        return cache_indices[to_numpy(encoded.indices)]
