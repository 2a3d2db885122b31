"""Batch text encoding with the tokenizers library, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kerbline.llm.vocabulary import is_plain_byte_level

# The UTF-8 lead bytes of all whitespace characters.
_SPACE_LEADS = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
_WORDS_PER_CALL = 256
_REMEMBERED_WORDS = 800_000


def batch_encoder(definition: str) -> TextEncoder:
    """Return the fastest encoder whose token ids exactly match the library's for this tokenizer."""
    return (
        WordEncoder(definition)
        if is_plain_byte_level(json.loads(definition))
        else TextEncoder(definition)
    )


class TextEncoder:
    """Encodes whole texts with the library, without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.greatest_id = max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, encodings)]), ids)


class WordEncoder(TextEncoder):
    """Word-caching encoder for byte-level BPE, where a space before a visible character always starts a new token."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._token_sizes = np.zeros(self.greatest_id + 1, np.int32)
        for token, token_id in self.tokenizer.get_vocab().items():
            self._token_sizes[token_id] = len(token)
        self._visible = np.ones(256, bool)
        self._visible[list(_SPACE_LEADS)] = False
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            self._token_sizes[token_id] = len(added_token.content.encode())
            self._visible[added_token.content.encode()[0]] = False
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = _to_bytes_and_offsets(texts.cast(pa.string()))
        is_word_start = self._word_starts(data, text_offsets)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, _to_string_array(data, word_offsets)]
        ).dictionary_encode()
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self._words = dict_encoded.dictionary
        ids_by_word = self._word_ids.take(dict_encoded.indices[num_cached:])
        if len(self._words) > _REMEMBERED_WORDS:
            used_indices = dict_encoded.indices[num_cached:].unique()
            self._words, self._word_ids = self._words.take(
                used_indices
            ), self._word_ids.take(used_indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            ids_by_word.values,
        )

    def _word_starts(self, data: np.ndarray, string_offsets: np.ndarray) -> np.ndarray:
        """Return an n + 1 element mask of the spaces that are followed by a visible character in the same string."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == ord(" ")) & self._visible[data[1:]]
        is_word_start[string_offsets - 1] = False
        return is_word_start

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Concatenate words that cannot affect each other's tokens, encode them, and split the ids by byte offset."""
        data, offsets = _to_bytes_and_offsets(words)
        can_concat = self._word_starts(data, offsets)[offsets]
        can_concat[::_WORDS_PER_CALL] = False
        ids = super().encode(_to_string_array(data, offsets[~can_concat])).values
        token_ends = np.cumsum(self._token_sizes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )


def _to_bytes_and_offsets(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and the n + 1 offsets that delimit them."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
