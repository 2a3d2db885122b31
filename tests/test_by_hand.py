"""Test jobs on a small synthetic dataset against hand-calculated results."""

import math

import pytest

from kerbline.plans import (
    estimates,
    factors,
    ingestion,
    places,
    priorities,
    quality,
    trends,
)
from kerbline.schemas import FSI
from tests.builders import (
    area,
    make_catalogue_response,
    crash,
    make_catalogue_entries,
    expected_resources,
    response,
    url,
    write_tables,
)
from tests.compare import collect_as_dict, records, values

ALDER = "Alder City"
BIRCH = "Birch Shire"
CEDAR = "Cedar Town"
WARNING = "Preliminary/incomplete year - do not compare with full years"
NORTH = {"loc_transport_region": "North", "loc_police_region": "North"}
OAKS = {"loc_suburb": "Oaks", "loc_post_code": "0870"}

# In 2020-2024 there are six crashes: Alder has 30 FSI, Birch 10, Cedar 0, and one crash has no area and a null FSI.
CRASHES = [
    crash(
        ALDER,
        2023,
        (2, 18, 0, 0),
        crash_street="Mill Rd",
        crash_month="March",
        **NORTH,
        **OAKS,
    ),
    crash(
        ALDER,
        2024,
        (0, 4, 1, 0),
        crash_street="MILL RD",
        crash_month="January",
        count_unit_bicycle=2,
        **NORTH,
    ),
    crash(
        ALDER,
        2024,
        (1, 5, 0, 1),
        crash_month="June",
        crash_longitude=150.5,
        crash_latitude=-24.5,
        **NORTH,
    ),
    crash(
        BIRCH,
        2024,
        (0, 10, 0, 0),
        count_unit_bicycle=1,
        count_unit_pedestrian=1,
        **NORTH,
        **OAKS,
    ),
    crash(CEDAR, 2020, (0, 0, 0, 1), crash_longitude=0.0, crash_speed_limit="100"),
    crash(None, 2020, (None, 3, 0, 0), crash_latitude=-25.5),
    crash(BIRCH, 2019, (0, 50, 0, 0), **OAKS),
    crash("Elm Town", 2025, (0, 1, 0, 0), crash_month="February"),
]


def make_aggregate_row(year=2024, **columns):
    return {"crash_year": year, "crash_police_region": "North", **columns}


def casualties(count, age_group, restraint_use, year=2024):
    defaults = {
        "casualty_severity": "Fatal",
        "casualty_gender": "Male",
        "casualty_road_user_type": "Driver",
    }
    return make_aggregate_row(
        year,
        casualty_count=count,
        casualty_age_group=age_group,
        casualty_restraint_helmet_use=restraint_use,
        **defaults,
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    casualty_rows = [
        casualties(1, "Young", "Worn"),
        casualties(2, " Young", "Worn"),
        casualties(1, None, "Unknown"),
    ]
    casualty_rows.append(casualties(50, "Young", "Worn", year=2019))
    header = "Crash Ref Number,Crash Year,Crash Longitude,Count Casualty Total\n"
    files = [(entry["url"], "A\n1\n") for entry in make_catalogue_entries()[1:]]
    files += [(url("crash_locations"), header + "a,2020,150,0\n")]
    files += [
        (url("crash_locations", "v2"), header + " a,tbc,10,-1\n,2020,154,0\n")
    ] * 2
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        crash_locations=CRASHES,
        lga_population=[
            area("Alder", 50_000),
            area("Birch", 1000),
            area("Cedar", 99_000, erp_2021=0),
            area("Fir"),
        ],
        road_casualties=casualty_rows,
        restraint_helmet_use=casualty_rows,
        vehicle_types=[
            make_aggregate_row(count_crashes=1, involving_truck="Yes"),
            make_aggregate_row(count_crashes=3, involving_truck="yes"),
        ],
        expected_resources=expected_resources(),
        catalog_responses=[
            response("one", 0, make_catalogue_response(make_catalogue_entries())),
            response(
                "two",
                1,
                make_catalogue_response(
                    [*make_catalogue_entries(), make_catalogue_entries("v2")[0]]
                ),
            ),
        ],
        source_files=[
            {"file_id": i, "url": file_url, "content": content}
            for i, (file_url, content) in enumerate(files)
        ],
    )
    return lambda job: job(spark, data_dir)


def test_rolling_windows_drop_oldest_year(run):
    windows_df = run(priorities.rolling_priority).filter("end_year >= 2023")
    columns = (
        "end_year",
        "lga",
        FSI,
        "years_in_highest_burden_quintile",
        "burden_rank",
        "previous_rank",
    )
    assert values(windows_df, *columns) == [
        (2023, ALDER, 20, 1, 2, None),
        (2023, BIRCH, 50, 1, 1, 1),
        (2023, CEDAR, 0, 1, 3, 2),
        (2024, ALDER, 30, 2, 1, 2),
        (2024, BIRCH, 10, 0, 2, 1),
        (2024, CEDAR, 0, 1, 3, 3),
    ]


def test_area_at_median_is_not_classified_as_high(run):
    assert values(run(priorities.burden_rate_quadrant)) == [
        (ALDER, 30, 30.0, 10.0, 30.0, "burden_only", True),
        (BIRCH, 10, 1000.0, 10.0, 30.0, "rate_only", True),
        (CEDAR, 0, 0.0, 10.0, 30.0, "neither", True),
    ]


def test_computes_cumulative_share_per_region(run):
    columns = (
        "transport_region",
        "lga",
        "position",
        "crash_count",
        FSI,
        "region_fsi",
        "cumulative_share_pct",
    )
    assert values(run(priorities.transport_region_priorities), *columns) == [
        (None, None, 1, 1, 0, 0, None),
        (None, CEDAR, 2, 1, 0, 0, None),
        ("North", ALDER, 1, 3, 30, 40, 75.0),
        ("North", BIRCH, 2, 1, 10, 40, 100.0),
    ]


def test_area_profile_ranks_most_overrepresented_circumstance_first(run):
    cedar_df = run(factors.area_vs_state_profile).filter(f"lga = '{CEDAR}'")
    assert values(
        cedar_df,
        "position",
        "dimension",
        "category",
        "area_share_pct",
        "difference_points",
    )[:3] == [
        (1, "crash_speed_limit", "100", 100.0, pytest.approx(500 / 6)),
        (2, "vulnerable_user", "No", 100.0, pytest.approx(200 / 6)),
        (3, "crash_dca_group_description", None, 100.0, 0.0),
    ]


def test_crash_counts_toward_each_vulnerable_user_type_involved(run):
    columns = (
        "lga",
        "user_type",
        "crash_count",
        "units",
        FSI,
        "crash_share_pct",
        "burden_rank",
    )
    assert values(run(factors.vulnerable_user_burden), *columns) == [
        (ALDER, "bicycle", 1, 2, 4, pytest.approx(100 / 3), 2),
        (BIRCH, "bicycle", 1, 1, 10, 100.0, 1),
        (BIRCH, "pedestrian", 1, 1, 10, 100.0, 1),
    ]


def test_corridor_ranking_is_case_insensitive_and_uses_area_total_for_share(run):
    columns = (
        "lga",
        "position",
        "street",
        "crash_count",
        FSI,
        "years_with_fsi",
        "area_share_pct",
    )
    assert values(run(places.corridor_ranking), *columns) == [
        (ALDER, 1, "mill rd", 2, 24, 2, 80.0)
    ]


def test_grid_floors_negative_latitudes_and_excludes_out_of_bounds_points(run):
    grid_df = run(places.coordinate_grid)
    assert values(grid_df.filter("cells_per_degree = 1")) == [
        (1, 150, -26, 1, None, 150.0, -25.5),
        (1, 150, -25, 4, 40, 150.125, -24.875),
    ]
    fine_cells = values(
        grid_df.filter("cells_per_degree = 8"), "cell_x", "cell_y", "crash_count"
    )
    assert fine_cells == [(1200, -204, 1), (1200, -200, 3), (1204, -196, 1)]


def test_cube_sums_each_count_column_before_deriving_totals(run):
    cube_rows = records(run(trends.measure_cube))
    (grand_total,) = (
        list(row.values())[5:] for row in cube_rows if row["grouped_by"] == "none"
    )
    assert grand_total == [
        8,
        3,
        91,
        94,
        97,
        20 * 3 + 5 * 91 + 2 * 1 + 2,
        4,
        12,
        pytest.approx(1 / 3),
        None,
    ]
    assert {
        (row["year_key"], row["warning"]) for row in cube_rows if row["warning"]
    } == {(2025, WARNING)}
    assert len({row["grouped_by"] for row in cube_rows}) == 16


def test_period_kpis_include_non_null_counts_from_partially_null_rows(run):
    assert values(run(trends.period_kpis)) == [(6, 3, 40, 43, 3)]


def test_year_over_year_change_requires_previous_calendar_year(run):
    assert values(run(trends.complete_year_trend)) == [
        (2019, 1, 50, 5000.0, None, None, True),
        (2020, 2, 0, 0.0, -50, -100.0, True),
        (2023, 1, 20, 2000.0, None, None, True),
        (2024, 3, 20, 666.67, 0, 0.0, True),
    ]


def test_pre_aggregated_rows_are_summed_not_counted(run):
    age_groups_df = run(factors.casualty_demographics).filter(
        "dimension = 'casualty_age_group'"
    )
    columns = ("category", "casualties", "group_casualties", "share_pct")
    assert values(age_groups_df, *columns) == [
        (None, 1, 4, 25.0),
        ("Young", 3, 4, 75.0),
    ]
    assert values(run(factors.restraint_profile)) == [
        ("North", "Driver", "Unknown", 1, 4, 25.0),
        ("North", "Driver", "Worn", 3, 4, 75.0),
    ]


def test_involvement_flag_requires_case_sensitive_yes(run):
    assert values(
        run(factors.vehicle_driver_involvement),
        "flag",
        "crash_count",
        "involved_crashes",
        "share_pct",
    ) == [
        ("involving_bus", 4, 0, 0.0),
        ("involving_motorcycle_moped", 4, 0, 0.0),
        ("involving_truck", 4, 1, 25.0),
    ]


def test_verdict_compares_confidence_interval_with_pooled_rate(run):
    rows = values(
        run(estimates.rate_confidence_intervals),
        "lga",
        "lower_per_100k",
        "pooled_rate",
        "verdict",
    )
    assert rows == [
        (ALDER, pytest.approx((math.sqrt(30.9604) - 0.98) ** 2), 20.0, "above"),
        (BIRCH, pytest.approx(100 * (math.sqrt(10.9604) - 0.98) ** 2), 20.0, "above"),
        (CEDAR, 0.0, 20.0, "below"),
    ]


def test_year_coverage_compares_same_months_of_previous_year(run):
    assert values(run(quality.year_coverage))[1:] == [
        (2020, 1, 2, 0, 0, None, None, None),
        (2023, 1, 1, 1, 1, 3, None, None),
        (2024, 1, 3, 2, 2, 6, 1, None),
        (2025, 0, 1, 1, 1, 2, 1, WARNING),
    ]


def test_population_match_gaps_are_classified_by_problem(run):
    columns = (
        "lga_match_name",
        "problem",
        "label_count",
        "crash_count",
        "population_rows",
    )
    assert values(run(quality.population_match_gaps), *columns) == [
        ("cedar", "unusable_estimate", 1, 1, 1),
        ("elm", "no_population", 1, 1, 0),
        ("fir", "no_crashes", 0, 0, 1),
    ]


def test_primary_area_of_suburb_has_most_crashes(run):
    assert values(run(quality.area_boundary_conflicts)) == [
        ("Oaks", "0870", ALDER, 1, 2023, 2023, 2, False),
        ("Oaks", "0870", BIRCH, 2, 2019, 2024, 2, True),
    ]


def test_reconciles_published_totals_with_crash_records(run):
    north_df = run(quality.reconcile_published_totals).filter(
        "year_key = 2024 AND police_region = 'North'"
    )
    assert values(
        north_df,
        "logical_name",
        "published_total",
        "crash_level_total",
        "difference",
        "difference_pct",
    ) == [
        ("crash_factors", 0, 3, -3, -100.0),
        ("driver_demographics", 0, 3, -3, -100.0),
        ("road_casualties", 4, 22, -18, pytest.approx(-1800 / 22)),
        ("vehicle_types", 4, 3, 1, pytest.approx(100 / 3)),
    ]


def test_change_log_counts_distinct_file_contents(run):
    second_retrieval_df = run(ingestion.source_change_log).filter(
        "retrieval_id = 'two'"
    )
    assert (
        collect_as_dict(second_retrieval_df, "logical_name", "status")["vehicle_types"]
        == "unchanged"
    )
    columns = (
        "logical_name",
        "previous_retrieval_id",
        "file_count",
        "total_bytes",
        "new_contents",
        "dropped_contents",
    )
    assert values(second_retrieval_df.filter("status = 'changed'"), *columns) == [
        ("crash_locations", "one", 2, 180, 1, 1)
    ]


def test_quality_history_counts_violations_per_snapshot(run):
    assert values(run(ingestion.snapshot_quality_history)) == [
        ("one", 1, 0, 0, 0, 0, 0, True),
        ("two", 4, 3, 2, 2, 2, 0, False),
    ]
