"""Clean and cast raw published tables. Each step is a single projection, so Spark can prune unused columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbline.errors import RejectedDataError
from kerbline.functions.names import column_name
from kerbline.functions.numbers import integer_sql, real_sql
from kerbline.functions.text import clean_sql, split_codegen_sql, quoted, strip_sql

# Missing-value markers in the published CSV files. They are matched before whitespace is stripped.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_PARSERS = {"bigint": integer_sql, "double": real_sql}
# With more string columns than this, the generated cleaning code is too large to inline into one method.
_MAX_INLINED_COLUMNS = 14


def missing_as_null_sql(text: str) -> str:
    """Build a SQL expression that replaces missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_VALUES)
    return f"if({text} IN ({markers}), NULL, {text})"


def _nan_as_null_sql(number: str) -> str:
    return f"nanvl({number}, NULL)"


def _transform_columns_by_type(
    rows: DataFrame,
    transforms: Mapping[str, Callable[[str], str]],
    only: Collection[str] | None = None,
) -> DataFrame:
    def build_select_expr(name: str, data_type: str) -> str:
        if data_type in transforms and (only is None or name in only):
            return f"{transforms[data_type](quoted(name))} AS {quoted(name)}"
        return quoted(name)

    return rows.selectExpr(
        *(build_select_expr(name, data_type) for name, data_type in rows.dtypes)
    )


def normalise_column_names(rows: DataFrame) -> DataFrame:
    """Rename every column to snake case. Raises ``RejectedDataError`` if two headers normalise to the same name."""
    names = [column_name(header) for header in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise RejectedDataError(f"several headers stand for {', '.join(duplicates)}")
    return rows.toDF(*names)


def replace_missing_with_null(rows: DataFrame) -> DataFrame:
    """Replace missing-value markers in string columns with null."""
    return _transform_columns_by_type(rows, {"string": missing_as_null_sql})


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN in double columns with null."""
    return _transform_columns_by_type(rows, {"double": _nan_as_null_sql})


def clean_values(rows: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Strip Unicode whitespace and replace blank strings and NaN with null, in all columns or those in ``only``."""
    is_wide = (
        sum(data_type == "string" for _, data_type in rows.dtypes)
        > _MAX_INLINED_COLUMNS
    )

    def clean_text(text: str) -> str:
        return split_codegen_sql(clean_sql(text)) if is_wide else clean_sql(text)

    return _transform_columns_by_type(
        rows, {"string": clean_text, "double": _nan_as_null_sql}, only
    )


def safe_cast_sql(name: str, source_type: str | None, target_type: str) -> str:
    """Build a SQL cast to ``target_type`` that yields null for invalid values, or if ``source_type`` is None."""
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if source_type == "string" and target_type in _NUMBER_PARSERS:
        return _NUMBER_PARSERS[target_type](strip_sql(quoted(name)))
    return f"try_cast({quoted(name)} AS {target_type})"


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns and values that cannot be cast become null."""
    source_types = dict(rows.dtypes)
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    return rows.selectExpr(
        *(
            f"{safe_cast_sql(name, source_types.get(name), data_type)} AS {quoted(name)}"
            for name, data_type in target_types.items()
        )
    )
