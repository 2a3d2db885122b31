"""UTC timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_replace

from kerbline.functions.text import quoted


def _to_utc_ntz(column: str) -> Column:
    return expr(
        f"timestampadd(MICROSECOND, unix_micros({quoted(column)}), TIMESTAMP_NTZ '1970-01-01')"
    )


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(column).cast("date")


def format_utc_timestamp(column: str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, truncated to seconds, e.g. 2026-01-31T09:05:00+00:00."""
    iso_seconds = regexp_replace(
        _to_utc_ntz(column).cast("string"), r" (\d\d:\d\d:\d\d).*", "T$1"
    )
    return concat(iso_seconds, lit("+00:00"))
