"""Find the records, keys and labels that caused a build or check to fail, for reporting to the publisher."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from kerbline.config import DEFAULTS, Settings
from kerbline.functions import rules
from kerbline.functions.names import area_match_name, is_known
from kerbline.functions.text import strip_to_null
from kerbline.operators.cleaning import clean_values
from kerbline.operators.execution import materialise
from kerbline.operators.joins import (
    join_lookup,
    join_skipping_null_keys,
    count_versions_per_key,
    repeated_keys,
)
from kerbline.operators.ranking import row_number_by
from kerbline.operators.reshaping import union_with_label
from kerbline.schemas import (
    CASUALTY_TOTAL,
    CRASH_REF,
    ESTIMATE,
    LATITUDE,
    LONGITUDE,
    MATCH_NAME,
)


def find_grain_violations(raw_crashes: DataFrame, population: DataFrame) -> DataFrame:
    """Return duplicate keys in either fact table. One distinct version means exact duplicates; more means a conflict."""
    keyed_crashes = raw_crashes.withColumn(CRASH_REF, strip_to_null(CRASH_REF))
    # Filter to duplicate keys first, so only those few rows are fully cleaned and shuffled with all their columns.
    duplicates_df = join_lookup(
        keyed_crashes,
        repeated_keys(keyed_crashes, [CRASH_REF]),
        [CRASH_REF],
        "left_semi",
    )
    crash_key_counts = count_versions_per_key(
        clean_values(duplicates_df), [CRASH_REF]
    ).select(CRASH_REF, lit(None).cast("long"), "row_count", "distinct_versions")
    population_key = [MATCH_NAME, "population_year"]
    population_key_counts = count_versions_per_key(
        population.select(*population_key, ESTIMATE).dropna(subset=MATCH_NAME),
        population_key,
    )

    columns = ("key_value", "key_year", "row_count", "distinct_versions")
    tables = {
        "fact_crash": crash_key_counts.toDF(*columns),
        "fact_lga_population": population_key_counts.toDF(*columns),
    }
    return union_with_label(tables, "table_name").filter(col("row_count") > 1)


def find_rule_violations(
    crashes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per crash and failed row-level check."""
    failure_conditions = {
        "crash_key_unique": isnull(CRASH_REF) | isnotnull("row_count"),
        "year_fk": isnull("year_key"),
        "coordinate_range": rules.stray_coordinates(settings.bounds),
        "nonnegative_counts": rules.negative_counts(),
        "casualty_component_reconciliation": rules.has_total_mismatch(),
    }
    check_ids = explode(
        array(
            *(
                when(condition, check_id)
                for check_id, condition in failure_conditions.items()
            )
        )
    )
    return (
        join_skipping_null_keys(
            crashes, materialise(repeated_keys(crashes, [CRASH_REF])), CRASH_REF
        )
        .select(
            check_ids.alias("check_id"),
            CRASH_REF,
            col("year_key").alias("crash_year"),
            LONGITUDE,
            LATITUDE,
            CASUALTY_TOTAL,
            rules.component_sum().alias("component_sum"),
        )
        .dropna(subset="check_id")
    )


def find_population_match_gaps(
    crashes: DataFrame, population: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return match names where crash areas and population rows do not join one-to-one, or an estimate is unusable."""
    label_stats = (
        crashes.filter(is_known("lga"))
        .groupBy("lga")
        .count()
        .groupBy(area_match_name("lga").alias(MATCH_NAME))
        .agg(count("*").alias("label_count"), F.sum("count").alias("crash_count"))
    )
    is_unusable = settings.period.covers("population_year") & (
        coalesce(ESTIMATE, lit(0)) <= 0
    )
    population_stats = (
        population.dropna(subset=MATCH_NAME)
        .groupBy(MATCH_NAME)
        .agg(
            count_distinct("lga_code_2025").alias("population_rows"),
            bool_or(is_unusable).alias("unusable"),
        )
    )
    problem = (
        when(col("population_rows") == 0, "no_population")
        .when(col("population_rows") > 1, "ambiguous_population")
        .when(col("label_count") == 0, "no_crashes")
        .when(col("label_count") > 1, "shared_population")
        .when(col("unusable"), "unusable_estimate")
    )
    return (
        label_stats.join(population_stats, MATCH_NAME, "full")
        .fillna(0)
        .select(
            MATCH_NAME,
            problem.alias("problem"),
            "label_count",
            "crash_count",
            "population_rows",
        )
        .dropna(subset="problem")
    )


def find_boundary_conflicts(crashes: DataFrame) -> DataFrame:
    """Return suburbs whose crashes are recorded under more than one area, with one row per suburb and area."""
    suburb_key = ("loc_suburb", "loc_post_code")
    return (
        crashes.filter(
            is_known("loc_suburb") & is_known("loc_post_code") & is_known("lga")
        )
        .groupBy(*suburb_key, "lga")
        .agg(
            count("*").alias("crash_count"),
            F.min("year_key").alias("first_year"),
            F.max("year_key").alias("last_year"),
        )
        .withColumns(
            {
                "area_count": count("*").over(Window.partitionBy(*suburb_key)),
                "is_main_area": row_number_by([desc("crash_count"), "lga"], *suburb_key)
                == 1,
            }
        )
        .filter(col("area_count") > 1)
    )
