"""Byte-level BPE using a SentencePiece model built directly from a table of token ranks.

SentencePiece merges characters by highest score, whereas byte-level BPE merges bytes by lowest
rank. To make them equivalent, each byte is mapped to its own character, each piece's score is its
negated rank, and normalization is disabled. The resulting token ids match tiktoken's.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from reelrank.llm.tables import text_or_empty
from reelrank.llm.texts import (
    from_byte_buffer,
    lengths_to_offsets,
    slice_batches,
    to_byte_buffer,
)
from reelrank.llm.word_cache import BYTES_PER_CALL, ID_TYPE, WordCache, WordEncoder

# Pre-tokenization pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to code point U+0100 + b, so that no byte becomes whitespace or a control character.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Field numbers and enum values from SentencePiece's protobuf model schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file that has a base64-encoded token and its rank on each line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized SentencePiece model whose piece ids equal the given ranks.

    Ranks must be consecutive from 0, and every single byte must have one.
    """
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("the ranks must be the numbers from 0, each once")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte needs a rank")
    # SentencePiece rejects empty pieces and requires an <unk> piece, although it is never emitted.
    pieces = [
        _encode_protobuf_field(_PIECE, (_token_to_piece(token) or "<empty>").encode())
        + _encode_protobuf_field(_SCORE, -float(rank))
        for rank, token in enumerate(sorted(ranks, key=ranks.get))
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_protobuf_field(_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return b"".join(
        [
            *(_encode_protobuf_field(_PIECES, piece) for piece in pieces),
            _encode_protobuf_field(
                _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
            ),
            _encode_protobuf_field(_NORMALIZER_SPEC, normalizer_spec),
        ]
    )


def encode(documents: DataFrame, model: bytes) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``, with ids packed as little-endian 32-bit integers.

    Null or empty text produces no ids. Invalid UTF-8 bytes are replaced with U+FFFD, and special
    token strings are encoded as ordinary text.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(_make_word_encoder(model))
        for batch in slice_batches(batches, limit=BYTES_PER_CALL):
            ids, offsets = cache.encode(batch["text"])
            packed_ids = from_byte_buffer(ids, ID_TYPE.itemsize * offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    text = make_valid_utf8(text_or_empty()).alias("text")
    input_df = documents.select(col("doc_id").cast("bigint"), text)
    return input_df.mapInArrow(encode_partition, "doc_id BIGINT, ids BINARY")


def decode(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode token ids back to bytes, returning ``(doc_id, ids, decoded)``.

    Null ``ids`` are treated as empty, and out-of-vocabulary ids decode to empty bytes.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _list_pieces(SentencePieceProcessor(model_proto=model))
        tokens = pa.array(
            [b"" if piece.isascii() else _bytes(piece) for piece in pieces]
        )
        for batch in slice_batches(batches, "ids"):
            ids, offsets = to_byte_buffer(batch["ids"])
            data, token_offsets = to_byte_buffer(
                tokens.take(np.minimum(ids.view(ID_TYPE), len(tokens) - 1))
            )
            decoded = from_byte_buffer(data, token_offsets[offsets // ID_TYPE.itemsize])
            yield batch.append_column("decoded", decoded)

    input_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return input_df.mapInArrow(
        decode_partition, "doc_id BIGINT, ids BINARY, decoded BINARY"
    )


def _make_word_encoder(model: bytes) -> WordEncoder:
    processor = SentencePieceProcessor(model_proto=model)
    piece_to_ids = {
        piece: (piece_id,) for piece_id, piece in enumerate(_list_pieces(processor))
    }
    # Regex engines differ in which characters count as letters. This one has the same Unicode
    # tables as tiktoken.
    pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = list(map(pre_tokenize, words))
        pre_tokens = [
            _token_to_piece(match.encode()) for match, _ in chain.from_iterable(matches)
        ]
        # A pre-token in the vocabulary encodes as one token, even if no merge sequence produces it.
        ids = list(
            map(
                piece_to_ids.get,
                pre_tokens,
                processor.encode(pre_tokens, num_threads=1),
            )
        )
        word_offsets = lengths_to_offsets(list(map(len, ids)))[
            lengths_to_offsets(list(map(len, matches)))
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.diff(word_offsets)

    return encode_words


def _list_pieces(processor: SentencePieceProcessor) -> list[str]:
    return processor.id_to_piece(list(range(len(processor))))


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _bytes(piece: str) -> bytes:
    return piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 0x80)
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
