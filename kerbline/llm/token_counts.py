"""Exact token counting with a finite-state transducer built from a byte-level BPE tokenizer.

The transducer is deterministic and reads code points. A state holds the pending text whose tokens are not yet
final, and a transition outputs the number of tokens it finalises. The state space is finite but far too large to
enumerate, so transitions are compiled lazily on first use.

Texts are split into chunks that are processed in parallel, one per vectorised lane. Each chunk yields a state map
from its possible start states to an exit state and token count, and a prefix scan composes those maps (Mytkowicz,
Musuvathi and Schulte, "Data-Parallel Finite-State Machines", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kerbline.llm.columns import text_or_empty
from kerbline.llm.pieces import PreTokenizerState, StreamPreTokenizer
from kerbline.llm.tasks import to_code_points
from kerbline.llm.vocabulary import Vocabulary, broadcast_tokenizer

# The pre-tokenizer state, and the bytes of the current piece that are not yet part of a finalised token.
TransducerState = tuple[PreTokenizerState, bytes]

START: TransducerState = (PreTokenizerState(), b"")
# End-of-text sentinel, one past the last code point. It flushes pending tokens and returns to the start state.
END = 0x110000
_SYMBOL_BITS = 21
_CHUNK = 256
_RUN_UP = 24
_LANES = 4096
_MAX_TRANSITIONS = 1_500_000
_MAX_STATES = 400_000


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of ids that the tokenizers library produces for each full ``text``.

    A special token in the text counts as one token, and no special tokens are added. A null text has zero tokens.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(
            count_tokens_per_text(_get_transducer(definition.value), texts.to_pylist())
        )

    return docs.withColumn("n_tokens", token_count(text_or_empty()))


class TransitionBuilder:
    """Computes individual transducer transitions from the tokenizer."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._cut = lru_cache(maxsize=1 << 15)(
            StreamPreTokenizer(vocabulary.specials).cut
        )
        self._token_ends = lru_cache(maxsize=1 << 16)(self._find_token_ends)
        self._token_starts = {
            token[:size]
            for token in vocabulary.token_bytes.values()
            for size in range(len(token))
        }

    def __call__(
        self, state: TransducerState, symbol: int
    ) -> tuple[TransducerState, int]:
        """Return the next state and the number of tokens finalised by ``symbol``."""
        pieces, pretokenizer_state = self._cut(
            state[0], "" if symbol == END else chr(symbol), symbol == END
        )
        pending, count = state[1] + pieces[0].encode(), 0
        if len(pieces) > 1:
            count = len(self._token_ends(pending)) + sum(
                map(self._count_piece, pieces[1:-1])
            )
            pending = pieces[-1].encode()
        # For any continuation, a token starts at one of these offsets. Tokens common to all candidates are final.
        offsets = [
            i for i in range(len(pending) + 1) if pending[i:] in self._token_starts
        ]
        final_ends = (
            commonprefix([self._token_ends(pending[:i]) for i in offsets])
            if offsets[0]
            else ()
        )
        return (
            pretokenizer_state,
            pending[final_ends[-1] :] if final_ends else pending,
        ), count + len(final_ends)

    def _count_piece(self, piece: str) -> int:
        return (
            1
            if piece in self._vocabulary.specials
            else len(self._token_ends(piece.encode()))
        )

    def _find_token_ends(self, piece: bytes) -> tuple[int, ...]:
        return tuple(
            accumulate(
                len(self._vocabulary.token_bytes[token])
                for token in self._vocabulary.merge(piece)
            )
        )


class Transducer:
    """Lazily compiled transitions between state ids, stored in a hash table with vectorised linear probing."""

    def __init__(self, vocabulary: Vocabulary):
        self._rule = lru_cache(maxsize=1 << 12)(TransitionBuilder(vocabulary))
        self.reset()

    def reset(self) -> None:
        self.states: list[TransducerState] = []
        self._numbers: dict[TransducerState, int] = {}
        self._allocate(16)

    @property
    def is_full(self) -> bool:
        return self._size > _MAX_TRANSITIONS or len(self.states) > _MAX_STATES

    def number(self, state: TransducerState) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self.states)
            self.states.append(state)
        return self._numbers[state]

    def run_lanes(
        self, state_ids: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep, each from its own start state. Return the exit state ids and token counts."""
        counts = np.zeros(len(state_ids), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = state_ids.astype(np.int64) << _SYMBOL_BITS | symbols
            slots, missing = self._probe(keys)
            if len(missing):
                self._compile(np.unique(keys[missing]))
                slots, _ = self._probe(keys)
            state_ids, n_finalised = self._arcs.take(slots, axis=0).T
            counts += n_finalised
        return state_ids, counts

    def run(self, state_id: int, chunk: np.ndarray) -> tuple[int, int]:
        """Run a single chunk. This is the scalar equivalent of ``run_lanes``."""
        state, count = self.states[state_id], 0
        for symbol in chunk.tolist():
            state, n_finalised = self._rule(state, symbol)
            count += n_finalised
        return self.number(state), count

    def _allocate(self, bits: int) -> None:
        self._bits, self._size = bits, 0
        self._keys = np.full(1 << bits, -1, np.int64)
        self._arcs = np.zeros((1 << bits, 2), np.int32)

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot (its insertion slot if missing) and the indices of the missing keys."""
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - self._bits)
        ).view(np.int64)
        unresolved = initial_misses = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            stored_keys = self._keys.take(slots[unresolved])
            unresolved = unresolved[
                (stored_keys != keys[unresolved]) & (stored_keys >= 0)
            ]
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
        return slots, initial_misses[self._keys.take(slots[initial_misses]) < 0]

    def _compile(self, keys: np.ndarray) -> None:
        transitions = (
            self._rule(self.states[key >> _SYMBOL_BITS], key % (1 << _SYMBOL_BITS))
            for key in keys.tolist()
        )
        arcs = np.array(
            [(self.number(state), count) for state, count in transitions], np.int32
        )
        if self._size + len(keys) > 0.4 * len(self._keys):
            occupied = self._keys >= 0
            keys, arcs = np.concatenate([self._keys[occupied], keys]), np.concatenate(
                [self._arcs[occupied], arcs]
            )
            self._allocate(self._bits + 1)
        self._size += len(keys)
        while len(keys):
            slots, _ = self._probe(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._arcs[slots[inserted]] = arcs[inserted]
            keys, arcs = keys[~inserted], arcs[~inserted]


def count_tokens_per_text(transducer: Transducer, texts: Sequence[str]) -> np.ndarray:
    """Count each text's tokens. Memory is bounded by the lane count and the transition table, which resets when full."""
    state = START
    running_totals = [np.zeros(1, np.int64)]
    for chunks in _iter_chunk_batches(texts):
        if transducer.is_full:
            transducer.reset()
        exit_states, counts, successors = _build_state_maps(
            transducer, transducer.number(state), chunks
        )
        path, cumulative_counts = _prefix_scan(successors, counts, len(chunks))
        state = transducer.states[exit_states[path[-1]]]
        running_totals.append(running_totals[-1][-1] + cumulative_counts)
    text_ends = np.cumsum([0, *(len(text) // _CHUNK + 1 for text in texts)])
    return np.diff(np.concatenate(running_totals)[text_ends])


def _iter_chunk_batches(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield the texts as 2D batches with one chunk per row. Each text's last chunk is padded with END."""
    parts, size = [], 0
    for text in texts:
        for start in range(0, len(text) + 1, _LANES * _CHUNK):
            symbols = to_code_points(text[start : start + _LANES * _CHUNK])
            padding = (
                0 if len(symbols) == _LANES * _CHUNK else _CHUNK - len(symbols) % _CHUNK
            )
            parts += [symbols, np.full(padding, END, np.uint32)]
            size += len(symbols) + padding
            if size >= _LANES * _CHUNK:
                yield np.concatenate(parts).reshape(-1, _CHUNK)
                parts, size = [], 0
    if parts:
        yield np.concatenate(parts).reshape(-1, _CHUNK)


def _build_state_maps(
    transducer: Transducer, first: int, chunks: np.ndarray
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Build the state map entries for all chunks: exit state, token count, and the next chunk's matching entry.

    The transducer converges quickly from any state, so a warm-up run over the tail of the previous chunk predicts
    each chunk's start state. Entry i belongs to chunk i and its predicted state. On a misprediction, entries are
    appended until every exit state of a chunk is in the next chunk's map.
    """
    warmup_symbols = chunks[:-1, -_RUN_UP:]
    predicted, _ = transducer.run_lanes(
        np.full(len(warmup_symbols), transducer.number(START)), warmup_symbols
    )
    exit_states, counts = transducer.run_lanes(np.append(first, predicted), chunks)
    unmatched = [
        (chunk, chunk)
        for chunk in np.flatnonzero(exit_states[:-1] != predicted).tolist()
    ]
    exit_states, counts, successors = (
        exit_states.tolist(),
        counts.tolist(),
        [*range(1, len(chunks)), -1],
    )

    entries = {
        (chunk, state): chunk for chunk, state in enumerate(predicted.tolist(), start=1)
    }
    while unmatched:
        entry, chunk = unmatched.pop()
        successor_key = (chunk + 1, exit_states[entry])
        if successor_key not in entries and chunk + 1 < len(chunks):
            entries[successor_key] = len(exit_states)
            unmatched.append((len(exit_states), chunk + 1))
            state, count = transducer.run(exit_states[entry], chunks[chunk + 1])
            exit_states.append(state)
            counts.append(count)
            successors.append(-1)
        successors[entry] = entries.get(successor_key, -1)
    return exit_states, np.array(counts), np.array(successors)


def _prefix_scan(
    successors: np.ndarray, counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compose the state maps by pointer jumping. Return each chunk's actual entry and inclusive cumulative count."""
    path = np.zeros(1, np.int64)
    prefix_counts = np.zeros(1, np.int64)
    jumps, jump_counts = successors, counts
    while len(path) < length:
        path, prefix_counts = np.append(path, jumps[path]), np.append(
            prefix_counts, prefix_counts + jump_counts[path]
        )
        jumps, jump_counts = jumps[jumps], jump_counts + jump_counts[jumps]
    return path[:length], prefix_counts[:length] + counts[path[:length]]


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> Transducer:
    return Transducer(Vocabulary(definition))
