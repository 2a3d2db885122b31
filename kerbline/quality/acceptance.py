"""Acceptance checks that compare a crash release with the publisher's announced counts and the known revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    count,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from kerbline import storage
from kerbline.config import DEFAULTS, Settings
from kerbline.functions.numbers import total
from kerbline.ingest.releases import COMPARED_COLUMNS
from kerbline.operators.cleaning import clean_values
from kerbline.operators.execution import materialise
from kerbline.schemas import CRASH_REF
from kerbline.sources.stored import VersionedFolder
from kerbline.warehouse.build import write_crash_fact
from kerbline.warehouse.revisions import is_after_cutoff, get_latest_revisions

REPORT_FILE = "acceptance.json"


def cut_off(notices: DataFrame) -> int | None:
    """Return the latest ``cut_at`` in a release's notices, in microseconds since the epoch."""
    return notices.agg(F.max(unix_micros("cut_at"))).first()[0]


def accept_release(
    raw_crashes: DataFrame,
    announced_counts: DataFrame,
    root: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the crash fact table and a report, and publish them if the row count and year range are as announced.

    ``announced_counts`` has a ``record_count`` per ``crash_year``. Returns announced and loaded row counts per year.
    """
    versions = VersionedFolder(raw_crashes.sparkSession, root)
    folder = versions.new_folder()
    loaded_df = write_crash_fact(raw_crashes, folder, settings).select(
        col("year_key").alias("crash_year"), lit(1).alias("loaded")
    )
    yearly_counts = materialise(
        loaded_df.unionByName(
            announced_counts.select("crash_year", "record_count"),
            allowMissingColumns=True,
        )
        .groupBy("crash_year")
        .agg(
            total("record_count").alias("announced_rows"),
            count("loaded").alias("loaded_rows"),
        )
    )

    def summarise_counts(count_column: str) -> Column:
        year = when(col(count_column) > 0, col("crash_year"))
        year_range = concat(
            F.min(year).cast("string"), lit(" to "), F.max(year).cast("string")
        )
        return struct(
            total(count_column).alias("row_count"), year_range.alias("year_range")
        )

    summaries = yearly_counts.agg(
        summarise_counts("announced_rows"), summarise_counts("loaded_rows")
    ).first()
    expected, observed = (summary.asDict() for summary in summaries)
    results = {
        f"{name}_passed": value is not None and value == observed[name]
        for name, value in expected.items()
    }
    results["accepted"] = all(results.values())
    report = {"expected": expected, "observed": observed, **results}
    storage.write_json(raw_crashes.sparkSession, f"{folder}/{REPORT_FILE}", report)
    if results["accepted"]:
        versions.publish(folder)
    difference = col("loaded_rows") - col("announced_rows")
    return yearly_counts.withColumns(
        {
            "difference": difference,
            **{name: lit(value) for name, value in results.items()},
        }
    )


def find_unexplained_changes(
    old_release: DataFrame,
    raw_revisions: DataFrame,
    new_release: DataFrame,
    new_cutoff: int | None,
) -> DataFrame:
    """Return crashes where the new release differs from the old one after applying revisions up to ``new_cutoff``.

    The three inputs are unioned and aggregated rather than joined, so no crash reference becomes a hot key.
    """
    record_columns = [CRASH_REF, *COMPARED_COLUMNS]
    latest_revisions = get_latest_revisions(
        raw_revisions.filter(~is_after_cutoff(new_cutoff))
    )
    combined_df = latest_revisions.select(
        *record_columns, when(~col("withdrawn"), "revised").alias("side"), "revision_id"
    )
    for side, release in ("old", old_release), ("new", new_release):
        cleaned_df = (
            clean_values(release.select(*record_columns))
            .dropna(subset=CRASH_REF)
            .withColumn("side", lit(side))
        )
        combined_df = combined_df.unionByName(cleaned_df, allowMissingColumns=True)

    sides = ("old", "revised", "new")
    max_revision_id = F.max("revision_id").alias("revision_id")
    versions = combined_df.groupBy(*record_columns).agg(
        max_revision_id,
        *(bool_or(combined_df.side.eqNullSafe(side)).alias(side) for side in sides),
    )
    crashes = versions.groupBy(CRASH_REF).agg(
        max_revision_id,
        *(bool_or(side).alias(f"in_{side}") for side in sides),
        *(bool_and(col(side) == col("new")).alias(f"as_{side}") for side in sides[:2]),
    )
    is_revised = isnotnull("revision_id")

    def get_expected_flag(prefix: str) -> Column:
        return when(is_revised, col(f"{prefix}_revised")).otherwise(
            col(f"{prefix}_old")
        )

    finding = (
        when(~get_expected_flag("in"), "unexpected")
        .when(~col("in_new"), "lost")
        .otherwise("different")
    )
    revision_not_applied = (is_revised & col("as_old")).alias("revision_overlooked")
    return crashes.filter(~get_expected_flag("as")).select(
        CRASH_REF, finding.alias("finding"), "revision_id", revision_not_applied
    )
