"""Byte-level BPE encoding and decoding as streaming transducers.

Unread text can change earlier tokens only through a chain of merges of increasing rank, so every merge list
has a bounded lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder emits a
token once its piece (pre-token) has ended or a full lookahead follows it, so it runs in constant memory.
"""

from __future__ import annotations

import codecs
import struct
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from kerbline.llm.columns import text_or_empty
from kerbline.llm.pieces import PreTokenizerState, StreamPreTokenizer
from kerbline.llm.vocabulary import Vocabulary, broadcast_tokenizer

_BLOCK_SIZE = 1 << 14
_PIECE_CACHE_SIZE = 300_000
_MAX_CACHED_PIECE_LENGTH = 48


def encode(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full ``text``, matching the tokenizers library's output.

    The column is an integer array or, if ``packed``, binary holding little-endian unsigned 32-bit integers.
    Special token strings in the text are encoded as those tokens, but none are added. Null text yields no tokens.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("binary" if packed else "array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(definition.value)
        ids = [b"".join(encoder.stream(_iter_blocks(text.as_py()))) for text in texts]
        if packed:
            return pa.array(ids, pa.binary())
        return pa.array(
            [np.frombuffer(row, "<i4") for row in ids], pa.list_(pa.int32())
        )

    # Mark the UDF nondeterministic, or Spark re-evaluates it inside every downstream Python UDF that uses the ids.
    return docs.withColumn(
        "token_ids", bpe_encode.asNondeterministic()(text_or_empty())
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``text`` column decoded from ``token_ids``, which may be in either format that ``encode`` produces.

    Special tokens are decoded to their strings, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    packed = df.schema["token_ids"].dataType == BinaryType()

    @arrow_udf("string")
    def bpe_decode(token_ids: pa.Array) -> pa.Array:
        decoder = _get_decoder(definition.value)
        return pa.array(
            [
                "".join(decoder.stream(_iter_blocks(_to_id_array(row, packed))))
                for row in token_ids
            ],
            pa.string(),
        )

    return df.withColumn("text", bpe_decode("token_ids"))


def compute_required_lookahead(vocabulary: Vocabulary) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    The unstable region starts at the end of the input read so far. A merge extends it leftwards over its left token
    if its right token can start where the region starts. ``max_distance`` holds, for each token, the farthest
    from the end that this can happen.
    """
    max_distance = dict.fromkeys(vocabulary.token_bytes, 0)
    for left, right, merged in vocabulary.merges:
        max_distance[left] = max(
            max_distance[left], len(vocabulary.token_bytes[left]) + max_distance[right]
        )
        max_distance[merged] = max(max_distance[merged], max_distance[left])
    return max(max_distance.values())


class StreamEncoder:
    def __init__(self, vocabulary: Vocabulary):
        self.lookahead = compute_required_lookahead(vocabulary)
        # A window of this size always starts with a stable token.
        self.window_size = self.lookahead + max(
            map(len, vocabulary.token_bytes.values())
        )
        self._vocabulary = vocabulary
        self._cutter = StreamPreTokenizer(vocabulary.specials)
        self._whole_pieces = _PieceCache(self._encode_piece)

    def stream(self, blocks: Iterable[str]) -> Iterator[bytes]:
        """Yield one text's packed ids as they become stable, buffering less than one window between blocks."""
        state, pending = PreTokenizerState(), b""
        for block, next_block in pairwise(chain(blocks, [None])):
            pieces, state = self._cutter.cut(state, block, final=next_block is None)
            pending += pieces[0].encode()
            if len(pieces) > 1:
                yield self._finish(pending)
                yield b"".join(map(self._whole_pieces.__getitem__, pieces[1:-1]))
                pending = pieces[-1].encode()
            stable_ids, pending = self._slide(pending)
            yield _pack_ids(stable_ids)

    def _slide(self, piece: bytes) -> tuple[list[int], bytes]:
        """Slide a window over an incomplete piece and return the stable token ids and the remaining bytes."""
        stable_ids, start = [], 0
        while len(piece) - start >= self.window_size:
            token_ids = self._vocabulary.merge(piece[start : start + self.window_size])
            token_ends = list(
                accumulate(
                    len(self._vocabulary.token_bytes[token_id])
                    for token_id in token_ids
                )
            )
            num_stable = bisect_right(token_ends, self.window_size - self.lookahead)
            stable_ids += token_ids[:num_stable]
            start += token_ends[num_stable - 1]
        return stable_ids, piece[start:]

    def _finish(self, piece: bytes) -> bytes:
        stable_ids, remainder = self._slide(piece)
        return _pack_ids(stable_ids + self._vocabulary.merge(remainder))

    def _encode_piece(self, piece: str) -> bytes:
        special_id = self._vocabulary.specials.get(piece)
        return (
            self._finish(piece.encode())
            if special_id is None
            else _pack_ids([special_id])
        )


class _PieceCache(dict):
    """Two-generation cache of token ids for short pieces. Bounds memory with no bookkeeping on a cache hit."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        super().__init__()
        self._encode_piece = encode_piece
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece) or self._encode_piece(piece)
        if len(self) >= _PIECE_CACHE_SIZE:
            self._older = self.copy()
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class StreamDecoder:
    def __init__(self, vocabulary: Vocabulary):
        # Reserve one extra, empty entry that all out-of-range ids are clipped to.
        ids = range(max(vocabulary.token_bytes) + 2)
        self._spellings = np.array(
            [vocabulary.token_bytes.get(token_id, b"") for token_id in ids], object
        )

    def stream(self, blocks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode blocks of unsigned ids to text, buffering only a partial UTF-8 character split across tokens."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in blocks:
            yield utf8_decoder.decode(
                b"".join(self._spellings.take(ids, mode="clip").tolist())
            )
        yield utf8_decoder.decode(b"", final=True)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> StreamEncoder:
    return StreamEncoder(Vocabulary(definition))


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> StreamDecoder:
    return StreamDecoder(Vocabulary(definition))


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _iter_blocks(items: Sequence) -> Iterator[Sequence]:
    return (
        items[start : start + _BLOCK_SIZE]
        for start in range(0, len(items), _BLOCK_SIZE)
    )


def _to_id_array(row: pa.Scalar, packed: bool) -> np.ndarray:
    if not row.is_valid:
        return np.empty(0, np.uint32)
    return (
        np.frombuffer(row.as_buffer(), "<u4")
        if packed
        else row.values.drop_null().to_numpy().astype(np.uint32)
    )
