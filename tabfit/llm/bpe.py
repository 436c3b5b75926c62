"""Byte-level byte-pair encoding (BPE) from a rank file, backed by SentencePiece.

SentencePiece merges the highest-scoring adjacent pair, leftmost first. This matches a rank file's
merge rule when each byte maps to a unique character, each token's score is its negated rank and
normalisation is disabled. The model is therefore built directly, without training.
"""

import base64
import os
import struct
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tabfit.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from tabfit.llm.steps import apply_arrow_udf, sanitise_text

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenisation pattern for these vocabularies: matches a contraction, word, number, punctuation or whitespace.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IS_VISIBLE_ASCII = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
_BYTE_TO_CHAR = (np.arange(256) + 0x100 * ~_IS_VISIBLE_ASCII).astype("<u2")
# No token contains this character, so it can delimit multiple pre-tokens in a single encode call.
_SEPARATOR = 0x200
_PRE_TOKENS_PER_CALL = 16
_MEMO_BYTES = 12 * 2**20


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays. A token's id is its rank, and there are no special tokens."""

    def __init__(self, tokens: list[bytes]):
        """Build a codec from ``tokens``, which must be ordered by rank."""
        vocab = set(tokens)
        if (
            len(vocab) < len(tokens)
            or b"" in vocab
            or any(bytes([byte]) not in vocab for byte in range(256))
        ):
            raise ValueError(
                "a vocabulary must hold every single byte, and no empty or repeated token"
            )
        self.tokens = pa.array(tokens, pa.large_binary())
        self.model = build_sentencepiece_model(tokens)
        self._processor = self._pre_token_ids = self._word_ids = None

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "BytePairCodec":
        """Load a rank file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        fields = file.read_bytes().split()
        tokens = dict(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
        )
        if tokens.keys() != set(range(len(fields) // 2)):
            raise ValueError(
                f"the ranks in {file} must run from 0 without gaps or repeats"
            )
        return cls([tokens[rank] for rank in range(len(tokens))])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Words are split and pre-tokens merged only on a cache miss."""
        if self._word_ids is None:
            self._processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.model
            )
            # A pre-token in the vocabulary maps directly to its id, even if no merge sequence produces it.
            ranks = np.arange(len(self.tokens) + 1, dtype=np.int32)
            vocab_ids = to_list_array(ranks[:-1], ranks)
            self._pre_token_ids = _EncodingCache(self._merge, self.tokens, vocab_ids)
            self._word_ids = _EncodingCache(self._split, self.tokens[:0], vocab_ids[:0])
        data, offsets = to_byte_buffer(texts)
        is_boundary = _find_safe_boundaries(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return _concat_lists(
            self._word_ids(to_binary_array(data, word_offsets)),
            np.searchsorted(word_offsets, offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null lists and ids produce no bytes; unknown ids raise an error."""
        data, token_offsets = to_byte_buffer(self.tokens.take(ids.flatten()))
        return to_binary_array(
            data,
            token_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _split(self, words: pa.Array) -> pa.ListArray:
        # Concatenate words that cannot affect each other's matches; one regex call over them is much faster.
        data, offsets = to_byte_buffer(words)
        chunks = to_binary_array(
            data, offsets[~_find_safe_boundaries(data, offsets)[offsets]]
        ).cast(pa.large_string())
        pre_tokens = pa.array(
            list(
                chain.from_iterable(map(PRE_TOKEN_PATTERN.findall, chunks.to_pylist()))
            ),
            pa.large_binary(),
        )
        return _concat_lists(
            self._pre_token_ids(pre_tokens),
            np.searchsorted(to_byte_buffer(pre_tokens)[1], offsets),
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(pre_tokens)
        mapped = (
            np.insert(_BYTE_TO_CHAR[data], offsets[1:], _SEPARATOR)
            .tobytes()
            .decode("utf-16-le")
        )
        chunk_offsets = [
            *(offsets + np.arange(len(offsets)))[::_PRE_TOKENS_PER_CALL].tolist(),
            len(mapped),
        ]
        encoded = self._processor.encode(
            [mapped[start:end] for start, end in pairwise(chunk_offsets)], num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        sep_indices = np.flatnonzero(ids == len(self.tokens))
        return to_list_array(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )


class _EncodingCache:
    """Memoises a function from strings to token id lists, pre-populated with the given entries."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.ListArray],
        strings: pa.Array,
        ids: pa.ListArray,
    ):
        self.compute = compute
        self.initial = self.known = strings, ids

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        cached_strings, cached_ids = self.known
        dict_array = pa.concat_arrays([cached_strings, strings]).dictionary_encode()
        ids = pa.concat_arrays(
            [cached_ids, self.compute(dict_array.dictionary[len(cached_strings) :])]
        )
        self.known = (
            (dict_array.dictionary, ids)
            if dict_array.dictionary.nbytes <= _MEMO_BYTES
            else self.initial
        )
        return ids.take(dict_array.indices[len(cached_strings) :])


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise ``text`` without truncation, adding or replacing the ``token_ids`` column.

    Null or empty text produces an empty array. Preserves all rows and requires no shuffle.
    """
    return docs.withColumn(
        "token_ids", apply_arrow_udf(docs, codec.encode, "array<int>", sanitise_text())
    )


def count_tokens(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Like :func:`encode`, but add only ``n_tokens`` to avoid transferring the token ids to the JVM."""
    counts = apply_arrow_udf(
        docs, lambda texts: codec.encode(texts).value_lengths(), "int", sanitise_text()
    )
    return docs.withColumn("n_tokens", counts)


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    The column is binary because a partial token sequence may end mid-character. Nulls produce no bytes.
    """
    decoded = apply_arrow_udf(
        df, lambda ids: codec.decode(ids).cast(pa.binary()), "binary", "token_ids"
    )
    return df.withColumn("decoded", decoded)


def build_sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Build a serialised ``ModelProto`` containing the tokens, followed by the separator and unknown pieces."""
    byte_to_char = _BYTE_TO_CHAR.tolist()
    pieces = [
        _encode_piece(token.decode("latin-1").translate(byte_to_char), -rank)
        for rank, token in enumerate(tokens)
    ]
    pieces += [
        _encode_piece(chr(_SEPARATOR), -len(tokens)),
        _encode_piece(f"<{chr(_SEPARATOR + 1)}>", 0, unknown=True),
    ]
    # TrainerSpec: model_type is BPE. NormalizerSpec: identity, with no dummy prefix, trimming or whitespace escaping.
    trainer_spec = _encode_field(3, 2)
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    return (
        b"".join(pieces)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normaliser_spec)
    )


def _encode_piece(text: str, score: int, unknown: bool = False) -> bytes:
    return _encode_field(
        1,
        _encode_field(1, text.encode())
        + _encode_field(2, float(score))
        + (_encode_field(3, 2) if unknown else b""),
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spaces adjacent to a visible ASCII character, since these always start a pre-token."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    # Exclude each text's last byte, because the next byte belongs to a different text.
    is_boundary[offsets - 1] = False
    return is_boundary


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])
