"""Byte-level BPE encoding and decoding using a sentencepiece model built from a rank file.

Each byte is mapped to a unique character, and each token becomes a piece whose score is its
negative rank. With normalization disabled, sentencepiece then merges the lowest-ranked pair first,
leftmost on ties, which is equivalent to byte-level BPE. Merges never cross pre-token boundaries.

Words repeat often, so each task splits and encodes every distinct word in a chunk only once.
"""

import base64
import codecs
import os
import struct
import sys
from array import array
from collections.abc import Callable, Mapping
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from lapsewatch.llm.tasks import chunked_udf, to_utf8_bytes

# Standard pre-tokenization pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A code point that no version of Unicode will assign.
NEVER_ASSIGNED = 0x10FFFF

# Bytes are mapped to U+0100 through U+01FF, none of which sentencepiece treats specially.
BYTE_SPELLING = "".join(chr(0x100 + byte) for byte in range(256))
SPELLED_BYTES = {ord(character): byte for byte, character in enumerate(BYTE_SPELLING)}
# 0xFF never occurs in UTF-8. As a pre-token separator, it maps to an out-of-vocabulary character
# that never merges, which allows many pre-tokens to be encoded in one call.
SEPARATOR = b"\xff"
SEPARATED_SPELLING = BYTE_SPELLING[:-1] + "|"
PRE_TOKENS_PER_CALL = 64
# Scores are 32-bit floats, which represent integers exactly up to this value.
MAX_RANK = 1 << 24
# Larger chunks deduplicate more words. Processing one takes about twelve times its size in memory.
CHUNK_BYTES = 8 << 20


class ByteLevelBpe:
    """A tokenizer without special tokens, exposed as column functions. A token's ID is its rank.

    ``pattern`` is the pre-tokenization regex. Like all standard patterns, it must start a new
    pre-token at any space that follows a printable ASCII character. Its character classes follow
    tiktoken's Unicode version.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must hold all 256 single bytes")
        if len({rank for rank in ranks.values() if 0 <= rank <= MAX_RANK}) != len(
            ranks
        ):
            raise ValueError(f"ranks must be distinct and lie from 0 to {MAX_RANK}")
        ranks = {token: rank for token, rank in ranks.items() if token}
        piece_ranks = np.array(list(ranks.values()), np.int32)
        unsupported_char_map = _unsupported_character_map()
        self._codec = partial(
            _TokenizerRuntime,
            serialise_model(ranks),
            piece_ranks,
            pattern,
            unsupported_char_map,
        )

    @classmethod
    def from_rank_file(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "ByteLevelBpe":
        """Load a file of ``base64(token) rank`` lines. ``folder`` defaults to ``$TOKENIZER_DIR``.

        Only the driver needs the file; the model is serialized with the tasks.
        """
        content = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
        entries = (line.split() for line in content.splitlines() if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs (empty for null or empty text). Invalid UTF-8 becomes U+FFFD."""
        return self._column(_TokenizerRuntime.encode, "array<int>", to_utf8_bytes(text))

    def count(self, text: Column | str) -> Column:
        """Count the tokens that :meth:`encode` produces, without transferring the IDs to Spark."""
        return self._column(_TokenizerRuntime.count, "bigint", to_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode IDs to bytes. Return null if the array is null or has a null or unknown ID."""
        return self._column(_TokenizerRuntime.decode, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        return self._column(
            _TokenizerRuntime.round_trip,
            "ids array<int>, decoded binary",
            to_utf8_bytes(text),
        )

    def _column(
        self, method: Callable, return_type: str, input_col: Column | str
    ) -> Column:
        load_runtime = self._codec
        return chunked_udf(
            lambda: partial(method, load_runtime()), return_type, CHUNK_BYTES
        )(input_col)


def with_tokens(
    docs: DataFrame, tokenizer: ByteLevelBpe, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, without a shuffle."""
    encoded = docs.withColumn("token_ids", tokenizer.encode(text_column))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a sentencepiece ``ModelProto`` with the tokens in the given order, then ``<unk>``."""
    pieces = [
        _encode_protobuf_field(1, _bytes_to_piece(token).encode())
        + _encode_protobuf_field(2, float(-rank))
        for token, rank in ranks.items()
    ]
    pieces.append(
        _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2)
    )  # type = UNKNOWN
    trainer = _encode_protobuf_field(3, 2)  # model_type = BPE
    # The name, then add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces, all false.
    normalizer = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    specs = _encode_protobuf_field(2, trainer) + _encode_protobuf_field(3, normalizer)
    return b"".join(_encode_protobuf_field(1, piece) for piece in pieces) + specs


class _TokenizerRuntime:
    """The tokenizer model, loaded once per task."""

    def __init__(
        self,
        model: bytes,
        ranks: np.ndarray,
        pattern: str,
        unsupported_char_map: Mapping[int, int],
    ) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._hidden = unsupported_char_map
        pieces = self._processor.id_to_piece(list(range(len(ranks))))
        self._tokens = pa.array(
            [_piece_to_bytes(piece) for piece in pieces], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return _encode_parts(_split_words(texts), self._encode_words)

    def count(self, texts: pa.Array) -> pa.Array:
        return self.encode(texts).value_lengths().cast(pa.int64())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(ids.flatten(), pa.array(self._ranks)))
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _split(self, word: str) -> list[str]:
        if word.isascii():
            return self._pattern.findall(word)
        matches = self._pattern.finditer(word.translate(self._hidden))
        return [word[match.start() : match.end()] for match in matches]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pre_tokens, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            pre_tokens += self._split(word.decode(errors="replace"))
            offsets.append(len(pre_tokens))
        pre_tokens_by_word = pa.ListArray.from_arrays(
            offsets, pa.array(pre_tokens, pa.binary())
        )
        return _encode_parts(pre_tokens_by_word, self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        pre_token_bytes = pre_tokens.to_numpy(zero_copy_only=False)
        piece_ids = array("i")
        for start in range(0, len(pre_token_bytes), PRE_TOKENS_PER_CALL):
            joined = SEPARATOR.join(
                [*pre_token_bytes[start : start + PRE_TOKENS_PER_CALL], b""]
            )
            piece_ids.extend(
                self._processor.encode(_bytes_to_piece(joined, SEPARATED_SPELLING))
            )
        piece_ids = np.array(piece_ids)
        separator_indices = np.flatnonzero(piece_ids == self._processor.unk_id())
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        merged_lists = pa.ListArray.from_arrays(
            offsets, self._ranks[np.delete(piece_ids, separator_indices)]
        )

        # A pre-token found in the vocabulary maps to that token, even if no merges would produce it.
        exact_match_ids = pa.array(self._ranks).take(
            pc.index_in(pre_tokens, self._tokens)
        )
        exact_match_lists = pa.ListArray.from_arrays(
            np.arange(len(exact_match_ids) + 1), exact_match_ids
        )
        take_indices = np.arange(len(exact_match_ids)) + len(
            exact_match_ids
        ) * np.array(exact_match_ids.is_valid())
        return pa.concat_arrays([merged_lists, exact_match_lists]).take(take_indices)


@cache
def _unsupported_character_map() -> dict[int, int]:
    """Build a translation table masking characters assigned in ``regex`` but not yet in tiktoken."""
    assigned_chars = "".join(
        regex.findall(r"\P{C}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_filter = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return dict.fromkeys(
        map(
            ord,
            unassigned_filter.decode(unassigned_filter.encode_ordinary(assigned_chars)),
        ),
        NEVER_ASSIGNED,
    )


def _split_words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text before every space that follows a printable ASCII character."""
    joined = b"".join(texts.to_pylist())
    byte_values = np.frombuffer(joined, np.uint8)
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts)))
    is_word_start = np.zeros(len(byte_values) + 1, bool)
    is_word_start[1:-1] = (
        (byte_values[1:] == ord(" "))
        & (byte_values[:-1] > ord(" "))
        & (byte_values[:-1] <= ord("~"))
    )
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _encode_parts(
    part_lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the token IDs for each list."""
    parts = part_lists.values.dictionary_encode()
    ids = encode(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(part_lists.offsets), ids.values)


def _bytes_to_piece(data: bytes, charmap: str = BYTE_SPELLING) -> str:
    return codecs.charmap_decode(data, "strict", charmap)[0]


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(SPELLED_BYTES).encode("latin-1")


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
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
