"""Apply the additions, corrections and withdrawals that arrive between releases.

The latest revision of a crash, ordered by ``revised_at`` and then ``revision_id``, takes precedence. It is a
full record and replaces every released row with that crash reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnull,
    lit,
    timestamp_micros,
    when,
)

from kerbline.functions.measures import fatal_and_serious
from kerbline.functions.numbers import total
from kerbline.functions.text import strip_to_null
from kerbline.operators.cleaning import clean_values
from kerbline.operators.execution import (
    compute_content_digest,
    materialise,
    materialise_all,
    observe_digest,
    run_concurrently,
)
from kerbline.operators.joins import join_null_safe, join_skipping_null_keys
from kerbline.operators.ranking import first_per_group
from kerbline.schemas import AREA, CRASH_REF, CRASH_SCHEMA, LOCATION_COLUMNS
from kerbline.sources.stored import StoredTable, UpsertTable
from kerbline.warehouse.dimensions import dim_location, require_distinct_keys

VERSION_COLUMNS = ("revised_at", "revision_id")


def clean_revisions(raw_revisions: DataFrame) -> DataFrame:
    """Clean the revisions and default a null ``withdrawn`` to false."""
    return clean_values(raw_revisions).fillna(False, ["withdrawn"])


def get_latest_revisions(raw_revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each crash reference, including withdrawals."""
    keyed_revisions = clean_revisions(raw_revisions).dropna(subset=CRASH_REF)
    return first_per_group(
        keyed_revisions, [CRASH_REF], [desc(name) for name in VERSION_COLUMNS]
    )


def is_after_cutoff(cut_off: int | None) -> Column:
    """Return a predicate for revisions after ``cut_off`` (epoch microseconds). Always true without a cut-off."""
    return (
        lit(True)
        if cut_off is None
        else col("revised_at") > timestamp_micros(lit(cut_off))
    )


class CrashTable:
    """A merge-on-read table combining a persisted release with its revisions.

    The release is written once. Revisions are upserted into a much smaller table that overlays it at read time,
    so merge cost scales with the revisions and the release is never rewritten. Withdrawals are kept as
    tombstones, so a late-arriving older revision cannot restore a withdrawn crash. Revisions up to the
    release's cut-off are already included in the release and are ignored.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.release = StoredTable(spark, f"{root}/release")
        self.revised = UpsertTable(spark, f"{root}/revised", CRASH_REF, VERSION_COLUMNS)
        self.set_aside = UpsertTable(
            spark, f"{root}/without_reference", "revision_id", VERSION_COLUMNS
        )

    def store_release(
        self,
        raw_release: DataFrame,
        name: str | None = None,
        cut_off: int | None = None,
    ) -> None:
        """Clean and store the release in source order, unless it is already stored. Later revisions are retained.

        The release and its cut-off are committed atomically. Purging the older revisions does not affect results.
        """
        stored_metadata = self.release.notes()
        release_metadata = {"release_name": name, "cut_off": cut_off}
        # The digest requires a scan, so only compute it when the name and cut-off match the stored release.
        is_stored = (
            release_metadata.items() <= stored_metadata.items()
            and stored_metadata.get("source") == compute_content_digest(raw_release)
        )
        if not is_stored:
            cleaned_df, observation = observe_digest(raw_release, clean_values)
            self.release.replace(
                cleaned_df,
                **release_metadata,
                source=lambda: compute_content_digest(observation),
            )
        if cut_off is not None:
            self.revised.retain(is_after_cutoff(cut_off))
            self.set_aside.retain(is_after_cutoff(cut_off))

    def merge(self, raw_revisions: DataFrame) -> None:
        """Upsert revisions in a single commit. Those without a crash reference are quarantined unchanged."""
        raw_revisions = raw_revisions.filter(self._in_force())
        run_concurrently(
            self.spark,
            lambda: self.set_aside.upsert(
                raw_revisions.filter(strip_to_null(CRASH_REF).isNull())
            ),
            lambda: self.revised.upsert(
                clean_revisions(raw_revisions).dropna(subset=CRASH_REF)
            ),
        )

    def read(self) -> DataFrame:
        """Return the current crashes with the source columns and ``revision_id``, which is null if unrevised."""
        released = self.release.read().withColumn("revision_id", lit(None).cast("long"))
        if not self.revised.exists():
            return released
        columns = [*CRASH_SCHEMA.names, "revision_id"]
        after_cutoff = self._in_force()
        unrevised = join_skipping_null_keys(
            released, self.revised.keys(after_cutoff), CRASH_REF, "left_anti"
        ).select(*columns)
        return unrevised.union(
            self.revised.read()
            .filter(after_cutoff & ~col("withdrawn"))
            .select(*columns)
        )

    def _in_force(self) -> Column:
        return is_after_cutoff(self.release.notes().get("cut_off"))


class LocationDimension:
    """A persisted location dimension that is append-only, so that published keys remain valid."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = StoredTable(spark, root)

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, cleaned_df: DataFrame) -> None:
        """Insert the locations from these crashes or revisions that are not yet in the dimension."""
        new_locations = dim_location(cleaned_df)
        if self._table.exists():
            existing = self.read()
            new_locations = join_null_safe(
                new_locations, existing, LOCATION_COLUMNS, "left_anti"
            ).withColumn("_new", lit(True))
            with_existing_keys = new_locations.unionByName(
                existing.select("location_key"), allowMissingColumns=True
            )
            new_locations = (
                require_distinct_keys(with_existing_keys).filter("_new").drop("_new")
            )
        self._table.append(new_locations)

    def add_revisions(self, raw_revisions: DataFrame) -> DataFrame:
        """Add the locations of revisions other than withdrawals. Return the dimension with each row's previous key."""
        previous = self.read().withColumnRenamed("location_key", "key_before")
        self.add(clean_revisions(raw_revisions).filter(~col("withdrawn")))
        return join_null_safe(self.read(), previous, LOCATION_COLUMNS, "left").select(
            "location_key",
            "key_before",
            isnull("key_before").alias("is_new"),
            *LOCATION_COLUMNS,
        )


def orphans(
    raw_revisions: DataFrame, years: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the revisions, excluding withdrawals, whose year or location is missing from the given dimensions."""
    years, locations = materialise_all(years.select("year_key"), locations)
    incoming = clean_revisions(raw_revisions).filter(~col("withdrawn"))
    return (
        join_null_safe(incoming, locations, LOCATION_COLUMNS, "left")
        .join(years, col("crash_year") == col("year_key"), "left")
        .select(
            "revision_id",
            CRASH_REF,
            isnull("year_key").alias("year_missing"),
            isnull("location_key").alias("location_missing"),
        )
        .filter(col("year_missing") | col("location_missing"))
        .distinct()
    )


def select_contributions(cleaned_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each crash's or revision's contribution to the area-year totals: ``year_key``, ``lga`` and ``fsi``."""
    return cleaned_df.select(
        CRASH_REF,
        col("crash_year").alias("year_key"),
        col(AREA).alias("lga"),
        coalesce(fatal_and_serious(), lit(0)).alias("fsi"),
        *extra_columns,
    )


def compute_restatement(raw_release: DataFrame, raw_revisions: DataFrame) -> DataFrame:
    """Return the area-years whose crash count or FSI is changed by revisions. One join yields before and after totals."""
    latest_revisions = materialise(
        select_contributions(get_latest_revisions(raw_revisions), "withdrawn")
    )
    flagged = join_skipping_null_keys(
        select_contributions(clean_values(raw_release)),
        latest_revisions.select(CRASH_REF, "withdrawn"),
        CRASH_REF,
    )
    released = flagged.withColumns({"before": lit(True), "after": isnull("withdrawn")})
    revised = latest_revisions.withColumns(
        {"before": lit(False), "after": ~col("withdrawn")}
    )
    states = ("before", "after")
    return (
        released.unionByName(revised)
        .groupBy("year_key", "lga")
        .agg(
            *(count_if(state).alias(f"crashes_{state}") for state in states),
            *(
                total(when(col(state), col("fsi"))).alias(f"fsi_{state}")
                for state in states
            ),
        )
        .withColumn("fsi_change", col("fsi_after") - col("fsi_before"))
        .filter(
            (col("fsi_change") != 0) | (col("crashes_before") != col("crashes_after"))
        )
    )
