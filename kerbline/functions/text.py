"""String expressions.

The ``*_sql`` functions take and return SQL expression strings. Wide projections use them because one
``selectExpr`` call is far cheaper to build than hundreds of Column calls.
"""

from __future__ import annotations

import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    str_to_map,
    translate,
    try_element_at,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_END_OF_CASED_PLANES = 0x20000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_trimmed_sql(expr: str) -> str:
    """Build a fast-path check on the first and last byte that lets most values skip the much slower trim."""
    last_byte = f"substring(binary({expr}), -1)"
    return f"{expr} > '!' AND {expr} < '~' AND contains(binary('{string.ascii_letters}{string.digits}'), {last_byte})"


def strip_sql(expr: str) -> str:
    """Build SQL that trims Unicode whitespace."""
    return f"if({_is_trimmed_sql(expr)}, {expr}, btrim({expr}, '{WHITE_SPACE}'))"


def clean_sql(expr: str) -> str:
    """Build SQL that trims Unicode whitespace and converts blank strings to null."""
    return f"if({_is_trimmed_sql(expr)}, {expr}, nullif(btrim({expr}, '{WHITE_SPACE}'), ''))"


def split_codegen_sql(expr: str) -> str:
    """Wrap an expression so that Spark's codegen emits it as a separate method, without changing its value.

    Spark inlines a whole projection into one method, and the JVM does not JIT-compile methods over 8000 bytes.
    Subexpression elimination evaluates a repeated expression once, in its own method, which makes wide
    projections about three times as fast.
    """
    return f"greatest({expr}, {expr})"


def strip_whitespace(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace from the column."""
    return F.expr(strip_sql(quoted(column)))


def strip_to_null(column: str) -> Column:
    """Trim the column and convert blank strings to null."""
    return F.expr(clean_sql(quoted(column)))


def ascii_lower(column: str) -> Column:
    """Lower-case A to Z and leave all other characters unchanged."""
    quoted_column = quoted(column)
    translate_expr = f"translate({quoted_column}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return F.expr(
        f"if(length({quoted_column}) = octet_length({quoted_column}), lower({quoted_column}), {translate_expr})"
    )


@cache
def _build_case_fold_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build the single-character and multi-character mappings for full Unicode case folding."""
    folds = {
        char: char.casefold()
        for char in map(chr, range(_END_OF_CASED_PLANES))
        if char.casefold() != char
    }
    single_char_folds = {
        char: folded for char, folded in folds.items() if len(folded) == 1
    }
    return single_char_folds, {
        char: folded for char, folded in folds.items() if char not in single_char_folds
    }


def fold_case(text: Column) -> Column:
    """Apply full Unicode case folding. Unlike ``lower``, this maps a sharp s to 'ss'."""
    single_char_folds, multi_char_folds = _build_case_fold_maps()
    expansion_map = str_to_map(
        lit(",".join(f"{char}:{folded}" for char, folded in multi_char_folds.items()))
    )
    unicode_folded = aggregate(
        regexp_extract_all(
            text, lit(rf"(?=\P{{ASCII}})[{''.join(multi_char_folds)}]"), 0
        ),
        translate(
            text, "".join(single_char_folds), "".join(single_char_folds.values())
        ),
        lambda acc, char: replace(acc, char, try_element_at(expansion_map, char)),
    )
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        unicode_folded
    )
