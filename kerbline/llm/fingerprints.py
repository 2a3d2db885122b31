"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``gram`` code points is hashed, and the minimum of every ``window`` consecutive hashes is selected
with its position. Two texts that share a substring of ``gram + window - 1`` code points therefore share a selected
hash within it, and shared substrings shorter than ``gram`` are never detected.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    size,
    transform,
    try_divide,
)

from kerbline.llm.columns import evaluate_once, text_or_empty
from kerbline.llm.tasks import to_code_points, configure_executors, mix64

_HASH_BASE = 0x9E3779B97F4A7C15
# Windows are processed in blocks, and each position within a block is packed into the low bits of its hash.
_POSITION_BITS = 16
_MAX_POSITIONS = 1 << _POSITION_BITS
_BLOCK_SIZE = _MAX_POSITIONS // 2


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    gram: int = 20,
    window: int = 41,
) -> DataFrame:
    """Add each full text's fingerprint: an array of 48-bit ``hash`` and code point ``position``, sorted by position.

    Ties for the minimum hash go to the rightmost. Text shorter than one window is treated as a single window, and
    text shorter than one n-gram as a single n-gram. Empty or null text has an empty fingerprint.
    """
    if min(gram, window) < 1 or gram + window > _BLOCK_SIZE:
        raise ValueError(
            f"gram and window must be positive and together at most {_BLOCK_SIZE}"
        )
    configure_executors(docs.sparkSession)

    @arrow_udf("array<struct<hash: long, position: int>>")
    def winnow_texts(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(*(winnow(text.as_py(), gram, window) for text in texts))
        entries = pa.StructArray.from_arrays(
            [np.concatenate(hashes), np.concatenate(positions)], ["hash", "position"]
        )
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, hashes)]), entries)

    return docs.withColumn(output_col, winnow_texts(text_or_empty(text_col)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the start positions, in the left text, of the n-grams that appear in both fingerprints."""
    return evaluate_once(
        array_intersect(left["hash"], right["hash"]),
        lambda shared_hashes: F.filter(
            left, lambda entry: array_contains(shared_hashes, entry["hash"])
        )["position"],
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, ",")


def winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that winnowing selects from one text, and their positions."""
    gram = max(min(gram, len(text)), 1)
    window = max(min(window, len(text) - gram + 1), 1)
    hashes = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int32)]
    last_position = -1
    for start in range(0, len(text) - gram - window + 2, _BLOCK_SIZE):
        block_hashes = hash_ngrams(
            text[start : start + _BLOCK_SIZE + gram + window - 2], gram
        )
        selected = _sliding_window_argmin(block_hashes, window)
        selected = selected[selected > last_position - start]
        hashes.append(block_hashes[selected])
        positions.append((start + selected).astype(np.int32))
        last_position = start + selected[-1] if len(selected) else last_position
    return np.concatenate(hashes), np.concatenate(positions)


def hash_ngrams(text: str, gram: int) -> np.ndarray:
    """Compute the polynomial rolling hash of every n-gram from prefix sums, then mix it down to 48 bits."""
    prefix_sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(
        (to_code_points(text) + 1) * _powers(_HASH_BASE)[: len(text)],
        out=prefix_sums[1:],
    )
    rolling_hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * _powers(
        _HASH_BASE, -1
    )[: len(prefix_sums) - gram]
    return (mix64(rolling_hashes) >> _POSITION_BITS).view(np.int64)


def _sliding_window_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each window's rightmost minimum hash, doubling the covered width each pass."""
    inverted_positions = np.arange(
        _MAX_POSITIONS - 1, _MAX_POSITIONS - 1 - len(hashes), -1
    )
    minima = (hashes << _POSITION_BITS | inverted_positions).view(np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    minima = minima[np.append(True, minima[1:] != minima[:-1])]
    return (~minima % _MAX_POSITIONS).view(np.int64)


@cache
def _powers(base: int, exponent: int = 1) -> np.ndarray:
    """Return successive powers of ``base ** exponent`` modulo 2 ** 64, starting from the first power."""
    return np.cumprod(np.full(_MAX_POSITIONS, pow(base, exponent, 1 << 64), np.uint64))
