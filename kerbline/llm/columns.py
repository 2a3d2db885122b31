"""String and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SCAN_BLOCK_SIZE = 256


def text_or_empty(column_name: str = "text") -> Column:
    """Return the column with nulls replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of the pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points that match a regex character class. Fastest when matches are rare."""
    return length(array_join(find_matches(text, f"{character_class}+"), ""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` or its lambdas use it."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 cumulative results of an associative ``combine`` over n integers, starting from 0.

    Appending to an array copies it, so the scan runs in blocks to limit the cost on long arrays.
    """

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            array(initial),
            lambda acc, value: concat(acc, array(combine(element_at(acc, -1), value))),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), combine)
        )
        block_scans = zip_with(
            blocks,
            scan(block_totals, lit(0)),
            lambda block, initial: coalesce(
                F.slice(scan(block, initial), 1, size(block)), array(initial)
            ),
        )
        return flatten(block_scans)

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in the open interval (0, 1), deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)
