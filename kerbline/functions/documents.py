"""Strict parsing of JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of payload"


def strict_json_object_keys(payload: str) -> Column:
    """Return the payload's keys if it is exactly one JSON object, otherwise null.

    Spark stops parsing after the first value, so it would accept an object with trailing content. Wrapping
    the payload in an array with a sentinel as the second element detects this.
    """
    wrapped = concat(lit("["), payload, lit(f', "{_END_SENTINEL}"]'))
    values = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return when(get(values, 1) == _END_SENTINEL, json_object_keys(payload))


def parse_json_elements(elements: Column, schema: StructType | str) -> Column:
    """Parse each JSON string in an array separately, so a malformed element does not affect the others."""
    return transform(elements, lambda element: from_json(element, schema))
