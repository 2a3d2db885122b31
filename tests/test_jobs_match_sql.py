"""Compare each exact job with its DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from kerbline.cli import find_jobs
from kerbline.plans import quality_sql, updates_sql, warehousing, warehousing_sql
from tests.compare import assert_matches_sql

JOBS = find_jobs()

# Approximate and ML jobs have no exact reference result; their properties are tested separately.
APPROXIMATE_JOBS = {
    "approx_column_cardinality",
    "approx_frequent_streets",
    "approx_map_extent",
    "area_peer_groups",
    "expected_area_burden",
    "map_point_sample",
    "rank_stability",
    "severity_mix_model",
    "shrunken_area_rates",
    "unknown_area_imputation",
}


def job_without_columns(name, *columns):
    return lambda spark, data_dir: JOBS[name](spark, data_dir).drop(*columns)


def fact_with_locations(spark, data_dir):
    fact_df = warehousing.fact_crash_build(spark, data_dir)
    locations_df = warehousing.dim_location_build(spark, data_dir)
    return fact_df.join(locations_df, "location_key").drop("location_key")


CASE_OVERRIDES = {
    "adhoc_view_sql": (warehousing.adhoc_view_sql, warehousing_sql.LATEST_YEAR_REVIEW),
    "dim_location_build": (
        job_without_columns("dim_location_build", "location_key"),
        warehousing_sql.LOCATIONS_WITHOUT_KEY,
    ),
    "dim_location_upsert": (
        job_without_columns("dim_location_upsert", "location_key", "key_before"),
        updates_sql.GROWN_LOCATIONS,
    ),
    "fact_crash_build": (
        fact_with_locations,
        warehousing_sql.CRASH_FACT_WITH_LOCATIONS,
    ),
    "warehouse_validate": (
        job_without_columns("warehouse_validate", "description"),
        quality_sql.CHECK_OUTCOMES,
    ),
}
CASES = {
    name: CASE_OVERRIDES.get(name)
    or (job, getattr(import_module(f"{job.__module__}_sql"), name.upper()))
    for name, job in JOBS.items()
    if name not in APPROXIMATE_JOBS
}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield a future per selected job for one dataset. Jobs run concurrently because one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}

    def compare(job, query):
        assert_matches_sql(job(spark.newSession(), data_dir), query, data_dir)

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare, *case)
        for name, case in CASES.items()
        if f"test_job_matches_its_sql[{request.param}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_its_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", sorted(APPROXIMATE_JOBS - {"approx_column_cardinality"})
)
def test_approximate_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
