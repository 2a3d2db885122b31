"""Declarative data quality checks."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, count_distinct, count_if, lit

from kerbline.functions.numbers import total
from kerbline.operators.execution import map_concurrently
from kerbline.operators.joins import repeated_keys


@dataclass(frozen=True, eq=False)
class Expectation:
    """An aggregate over a DataFrame and its expected value. A null aggregate always fails."""

    rows: DataFrame
    observed: Column
    expected: int | str = 0


@dataclass(frozen=True)
class CheckResult:
    """The pass/fail status and observed value of a check."""

    check_id: str
    description: str
    passed: bool
    observed: str | None


@dataclass(frozen=True, eq=False)
class Check:
    """A named expectation."""

    check_id: str
    description: str
    expectation: Expectation

    def outcome(self, observed: Any) -> CheckResult:
        passed = observed == self.expectation.expected
        return CheckResult(
            self.check_id,
            self.description,
            passed,
            None if observed is None else str(observed),
        )


def expect_row_count(df: DataFrame, expected: int) -> Expectation:
    """Expect the row count to equal ``expected``."""
    return Expectation(df, count("*"), expected)


def expect_no_rows_where(df: DataFrame, condition: Column) -> Expectation:
    """Expect no rows to match ``condition``. Reports the number of matching rows."""
    return Expectation(df, count_if(condition))


def expect_unique_key(df: DataFrame, key: str) -> Expectation:
    """Expect a unique key. Reports the row count minus the distinct key count, so null keys also fail."""
    return Expectation(df.select(key), count("*") - count_distinct(key))


def expect_unique_composite_key(df: DataFrame, keys: Sequence[str]) -> Expectation:
    """Expect a unique composite key. Reports the number of duplicated keys, ignoring keys that contain a null."""
    return Expectation(repeated_keys(df, keys), count("*"))


def expect_range(
    df: DataFrame, column: str, expected_min: int, expected_max: int
) -> Expectation:
    """Expect the column's minimum and maximum to equal the given values. Reports them as 'min-max'."""
    observed_range = concat(
        F.min(column).cast("string"), lit("-"), F.max(column).cast("string")
    )
    return Expectation(df, observed_range, f"{expected_min}-{expected_max}")


def expect_referential_integrity(
    df: DataFrame, dimension: DataFrame, key: str, weight: str | None = None
) -> Expectation:
    """Expect every key to exist in ``dimension``. Reports the count, or total ``weight``, of orphan rows.

    Rows are pre-aggregated so that only one row per key is joined.
    """
    key_counts = df.groupBy(key).agg(F.sum(weight or lit(1)).alias("count"))
    return Expectation(
        key_counts.join(dimension.select(key), key, "left_anti"), total("count")
    )


def run_checks(checks: Sequence[Check]) -> list[CheckResult]:
    """Return check results in input order. Checks on the same DataFrame share a scan, and scans run concurrently."""
    if len({check.check_id for check in checks}) < len(checks):
        raise ValueError("every check needs its own check_id")
    if not checks:
        return []
    checks_by_df: dict[int, list[Check]] = defaultdict(list)
    for check in checks:
        checks_by_df[id(check.expectation.rows)].append(check)
    observed_by_df = map_concurrently(
        checks[0].expectation.rows.sparkSession,
        lambda _, group: _compute_observed_values(group),
        checks_by_df,
    )
    observed = ChainMap(*observed_by_df.values())
    return [check.outcome(observed[check.check_id]) for check in checks]


def _compute_observed_values(checks: list[Check]) -> dict[str, Any]:
    """Compute the observed values of checks on the same DataFrame in a single aggregation."""
    values = (
        checks[0]
        .expectation.rows.agg(*(check.expectation.observed for check in checks))
        .first()
    )
    return {check.check_id: value for check, value in zip(checks, values)}
