"""Normalise area names for joining crashes to population, and column names for consistency across releases."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lower, regexp_replace, when

from kerbline.functions.text import (
    fold_case,
    sql_string_literal,
    quoted,
    strip_sql,
    strip_whitespace,
)
from kerbline.schemas import UNKNOWN

# Suffixes that denote an area's legal type in crash data, and the state qualifier added in population data.
AREA_SUFFIXES = (" Aboriginal Shire", " Region", " Shire", " City", " Town")
STATE_QUALIFIER = " (Qld)"

# (pattern, replacement) pairs that convert a header to a column name, applied before lower-casing.
_HEADER_REWRITES = (
    (r"\+", "plus"),
    (r"[^A-Za-z0-9]+|(?<=[a-z0-9])(?=[A-Z])", "_"),
    (r"^_|_$", ""),
)


def is_known(column: str) -> Column:
    """Return a filter that keeps labels that are neither null nor 'Unknown'."""
    return col(column) != UNKNOWN


def area_match_name(column: str, suffixes: tuple[str, ...] = AREA_SUFFIXES) -> Column:
    """Build a crash area's join key by removing one suffix and case folding. Null for blank or 'Unknown'."""
    label = strip_whitespace(column)
    suffix_pattern = "(?:" + "|".join(map(re.escape, suffixes)) + r")\z"
    return when(
        ~label.isin("", UNKNOWN), fold_case(regexp_replace(label, suffix_pattern, ""))
    )


def population_match_name(column: str, qualifier: str = STATE_QUALIFIER) -> Column:
    """Build a population row's join key by removing the qualifier, trimming and case folding."""
    return fold_case(
        expr(strip_sql(f"replace({quoted(column)}, {sql_string_literal(qualifier)})"))
    )


def column_name(header: str) -> str:
    """Convert a header to a snake_case column name, e.g. 'Age 75+' to 'age_75plus'."""
    for pattern, replacement in _HEADER_REWRITES:
        header = re.sub(pattern, replacement, header)
    return header.lower()


def normalise_header(header: Column) -> Column:
    """Apply the same conversion as ``column_name`` to headers stored as column values."""
    for pattern, replacement in _HEADER_REWRITES:
        header = regexp_replace(header, pattern, replacement)
    return lower(header)
