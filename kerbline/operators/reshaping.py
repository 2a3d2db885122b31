"""Union, unpivot and cube helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    grouping,
    inline,
    lit,
    named_struct,
    when,
)

from kerbline.functions.text import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name as a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_variants(
    label_col: str, variants: Mapping[str, Mapping[str, Column | str]]
) -> Column:
    """Return a generator for ``select`` that emits one row per variant: its name in ``label_col``, then its columns."""

    def to_struct(name: str, columns: Mapping[str, Column | str]) -> Column:
        fields = {label_col: lit(name), **columns}
        return named_struct(
            *(arg for alias, value in fields.items() for arg in (lit(alias), value))
        )

    return inline(
        array(*(to_struct(name, columns) for name, columns in variants.items()))
    )


def unpivot_years(
    wide_df: DataFrame, prefix: str, year_col: str, value_col: str
) -> DataFrame:
    """Unpivot the columns named ``<prefix><year>`` into one row per year, keeping null values."""
    unpivot_cols = [name for name in wide_df.columns if name.startswith(prefix)]
    id_cols = [quoted(name) for name in wide_df.columns if name not in unpivot_cols]
    map_entries = ", ".join(
        f"{int(name.removeprefix(prefix))}L, {quoted(name)}" for name in unpivot_cols
    )
    return wide_df.selectExpr(
        *id_cols,
        f"explode(map({map_entries})) AS ({quoted(year_col)}, {quoted(value_col)})",
    )


def grouped_by(dimensions: Sequence[str]) -> Column:
    """Return the comma-separated dimensions in a cube row's grouping set, or 'none' for the grand total."""
    names = concat_ws(",", *(when(grouping(name) == 0, name) for name in dimensions))
    return when(names == "", "none").otherwise(names)
