"""Numeric parsing, sums and ratios that return null instead of raising, with or without ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    log,
    try_divide,
    try_multiply,
)

from kerbline.functions.text import quoted

PERCENT = 100
PER_100K = 100_000

# ASCII digits with an optional sign and fractional part. Group 1 captures the integer part.
_NUMBER_PATTERN = r"^([+-]?[0-9]+)(?:\.[0-9]+)?\z"


def integer_sql(text: str) -> str:
    """Build SQL that parses trimmed text as an integer, truncating decimals. Null on invalid input or overflow."""
    return f"try_cast(regexp_extract({text}, r'{_NUMBER_PATTERN}', 1) AS BIGINT)"


def real_sql(text: str) -> str:
    """Build SQL that parses trimmed text as a double. Null on invalid input or overflow."""
    value = f"try_cast(regexp_extract({text}, r'{_NUMBER_PATTERN}', 0) AS DOUBLE)"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def row_sum(exprs: Iterable[str]) -> Column:
    """Sum SQL expressions row-wise, returning null if any is null."""
    return F.expr(" + ".join(f"({expr})" for expr in exprs))


def row_sum_ignore_nulls(exprs: Sequence[str]) -> Column:
    """Sum the non-null SQL expressions row-wise, returning null only if all are null."""
    coalesced_sum = " + ".join(f"coalesce({expr}, 0)" for expr in exprs)
    return F.expr(f"if(coalesce({', '.join(exprs)}) IS NULL, NULL, {coalesced_sum})")


def sum_aggregates(*columns: str, **named_exprs: str) -> list[Column]:
    """Build sum aggregates, aliasing each column to its own name and each SQL expression to its keyword."""
    exprs_by_alias = {name: quoted(name) for name in columns} | named_exprs
    return [
        F.expr(f"sum({expr}) AS {quoted(name)}")
        for name, expr in exprs_by_alias.items()
    ]


def total(value: Column | str) -> Column:
    """Sum over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_ratio(
    numerator: Column | str, denominator: Column | str, per: int = 1
) -> Column:
    """Return ``per * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(try_multiply(numerator, lit(float(per))), denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, per: int, digits: int = 2
) -> Column:
    """Return ``safe_ratio`` rounded half away from zero."""
    return F.round(safe_ratio(numerator, denominator, per), digits)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def log_gamma(x: Column) -> Column:
    """Compute log-gamma for positive x using Stirling's series at x + 12 and the gamma recurrence relation."""
    z = x + 12.0
    rising_factorial = math.prod(x + float(offset) for offset in range(12))
    correction = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + correction
        - log(rising_factorial)
    )


def round_estimate(estimate: Column) -> Column:
    """Round an estimate to remove floating-point noise caused by non-deterministic aggregation order."""
    return F.round(estimate, 6)
