"""Load Hugging Face ``tokenizers`` JSON files and apply byte-level BPE merges."""

from __future__ import annotations

import json
from itertools import pairwise, repeat
from pathlib import Path
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

from kerbline import storage
from kerbline.llm.tasks import configure_executors

MAX_DEFINITION_CHARS = 64 << 20
# Byte-level vocabularies map these bytes to their own code points, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file to the executors. ``path`` is a local path or a URI that Spark can read."""
    configure_executors(spark)
    definition = (
        storage.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    if len(definition) > MAX_DEFINITION_CHARS:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(definition)


def is_plain_byte_level(spec: dict[str, Any]) -> bool:
    """Return whether the tokenizer uses only standard byte-level pre-tokenization and BPE merges."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    special_tokens = [token["content"] for token in added_tokens]
    return (
        model["type"] == "BPE"
        and not spec["normalizer"]
        and not any(model.get(option) for option in unsupported_options)
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            " " in token or sum(token in other for other in special_tokens) > 1
            for token in special_tokens
        )
    )


class Vocabulary:
    """A byte-level BPE vocabulary. ``merges`` holds (left, right, merged) token IDs in rank order."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if not is_plain_byte_level(spec):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocab = spec["model"]["vocab"]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
            byte: chr(256 + n) for n, byte in enumerate(unprintable)
        }
        to_latin1 = {ord(char): byte for byte, char in byte_to_char.items()}

        self.specials: dict[str, int] = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.token_bytes: dict[int, bytes] = {
            token_id: (
                token.encode()
                if token in self.specials
                else token.translate(to_latin1).encode("latin-1")
            )
            for token, token_id in (vocab | self.specials).items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self.merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._byte_ids = [vocab[byte_to_char[byte]] for byte in range(256)]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self.merges)
        }

        rank_by_merged_id = {
            merged: rank for rank, (_, _, merged) in enumerate(self.merges)
        }
        if any(
            rank_by_merged_id.get(token_id, -1) >= rank
            for pair, rank in self._ranks.items()
            for token_id in pair
        ):
            raise ValueError("a merge uses a token that a later merge makes")

    def merge(self, piece: bytes) -> list[int]:
        """Encode a short pre-token as token IDs by repeatedly applying the lowest-ranked merge, leftmost first."""
        get_rank = self._ranks.get
        sentinel_rank = len(self.merges)
        tokens = [self._byte_ids[byte] for byte in piece]
        ranks = list(map(get_rank, pairwise(tokens), repeat(sentinel_rank)))
        while ranks and (rank := min(ranks)) < sentinel_rank:
            index = ranks.index(rank)
            tokens[index] = merged = self.merges[rank][2]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), sentinel_rank)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), sentinel_rank)
        return tokens
