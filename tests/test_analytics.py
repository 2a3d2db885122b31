"""Test analytics functions against hand-calculated results, including with non-default settings."""

from kerbline import Period, Settings, SeverityWeights
from kerbline.analytics import (
    burden,
    circumstances,
    maps,
    priority,
    report_measures,
    roads,
)
from kerbline.schemas import FSI
from tests.builders import area, crash, make_crashes_df, make_population_df
from tests.compare import collect_as_dict, records, values


def crash_with_casualties(lga, casualty_count, year=2022, **columns):
    return crash(lga, year, (0, casualty_count, 0, 0), **columns)


def test_ties_share_a_rank_but_not_a_tile(spark):
    crashes_df = make_crashes_df(
        spark,
        [
            crash_with_casualties(lga, count)
            for lga, count in zip("BACDE", (9, 9, 5, 3, None))
        ],
    )
    area_years_df = burden.compute_area_year_metrics(
        crashes_df, make_population_df(spark, [area("D"), area("A", 0)])
    )
    assert collect_as_dict(
        priority.assign_burden_tiles(area_years_df), "lga", "burden_quintile"
    ) == dict(zip("ABCDE", (1, 2, 3, 4, 5)))
    ranks = values(
        priority.rank_areas(area_years_df),
        "lga",
        priority.BURDEN_RANK_COLUMN,
        "population_normalised_rank",
    )
    assert ranks == [("A", 1, 2), ("B", 1, 2), ("C", 3, 2), ("D", 4, 1), ("E", 5, 2)]


def test_rate_denominator_uses_crash_years_in_rankings_and_all_years_in_report(spark):
    crashes_df = make_crashes_df(spark, [crash(year=2020), crash(year=2023)])
    population_df = make_population_df(spark, [area("Alder")])
    assert values(
        priority.rank_areas(
            burden.compute_area_year_metrics(crashes_df, population_df)
        ),
        priority.ANNUAL_RATE_COLUMN,
    ) == [(100.0,)]
    grand_total_df = report_measures.build_population_rate_cube(
        crashes_df, population_df
    ).filter("grouped_by = 'none'")
    assert values(grand_total_df, "fsi_per_100k_residents") == [(40.0,)]


def test_location_filter_applies_to_casualties_but_not_population(spark):
    crashes_df = make_crashes_df(
        spark,
        [
            crash_with_casualties("A", 3, loc_suburb="Dale"),
            crash_with_casualties("A", 5),
            crash_with_casualties("B", 7),
        ],
    )
    population_df = make_population_df(spark, [area("A"), area("B")])
    cube_df = report_measures.build_population_rate_cube(
        crashes_df, population_df, crash_filter="loc_suburb = 'Dale'"
    )
    assert values(
        cube_df.filter("grouped_by = 'none'"), FSI, "estimated_resident_population"
    ) == [(3, 10_000)]


def test_null_lga_counts_toward_state_totals_and_unknown_lga_is_kept_as_area(spark):
    crashes_df = make_crashes_df(
        spark, [crash(None), crash("Unknown"), crash(year=2025), crash(year=None)]
    )
    state_years_df = burden.aggregate_state_by_year(crashes_df)
    assert values(state_years_df, "year_key", "is_complete_year", "crash_count") == [
        (2022, 1, 2),
        (2025, 0, 1),
    ]
    area_years_df = burden.compute_area_year_metrics(
        crashes_df, make_population_df(spark, [area("Unknown")])
    )
    assert values(area_years_df, "lga", "estimated_resident_population") == [
        ("Unknown", None)
    ]


def test_shortlists_respect_custom_settings(spark):
    settings = Settings(period=Period(2010, 2011), shortlist_size=1, min_fsi=3, tiles=3)
    rows = [
        crash_with_casualties("Big", 5, 2010),
        crash_with_casualties("Big", 4, 2011),
        crash_with_casualties("Small", 3, 2010),
    ]
    rows += [crash_with_casualties("Tiny", 2, 2011), crash_with_casualties("Tiny", 99)]
    population_df = make_population_df(
        spark, [area("Big", 90_000), area("Small", 1000), area("Tiny", 10)]
    )
    area_years_df = burden.compute_area_year_metrics(
        make_crashes_df(spark, rows), population_df, settings
    )
    shortlist_df = priority.combine_shortlists(
        priority.rank_areas(area_years_df, settings), settings
    )
    tracks = values(shortlist_df, "lga", "track", "rate_per_100k")
    assert tracks == [("Big", "burden", 5.0), ("Small", "diagnostic", 300.0)]
    assert values(priority.find_persistent_areas(area_years_df, settings), "lga") == [
        ("Big",)
    ]
    assert priority.pivot_by_year(area_years_df, settings).columns == [
        "lga",
        "fsi_2010",
        "fsi_2011",
        "top_2010",
        "top_2011",
    ]


def test_alternative_severity_weights_change_ranking(spark):
    crashes_df = make_crashes_df(
        spark,
        [crash("A", casualties=(1, 0, 0, 0)), crash("B", casualties=(0, 0, 0, 3))],
    )
    scenarios_df = priority.rank_by_severity_scenario(
        crashes_df, alternatives={"heads": SeverityWeights(1, 1, 1, 1)}
    )
    assert collect_as_dict(
        scenarios_df.filter("scenario = 'heads'"), "lga", "rank_gain"
    ) == {"A": -1, "B": 1}


def test_headline_compares_latest_year_with_first_year_of_period(spark):
    rows = [
        crash_with_casualties("Old", 900, 2016),
        crash_with_casualties("B", 80, 2020),
        crash_with_casualties("A", 80, 2023),
    ]
    rows += [crash_with_casualties(None, 1, 2023), crash_with_casualties("C", 99, 2025)]
    assert values(burden.headline(make_crashes_df(spark, rows))) == [
        (2023, 81, 80, 1.3, 2, 1, 100.0, "A")
    ]


def test_linear_trend_slope_equals_annual_increase(spark):
    crashes_df = make_crashes_df(
        spark, [crash_with_casualties("A", 2 * step, 2020 + step) for step in (1, 2)]
    )
    settings = Settings(trend_period=Period(2020, 2022))
    assert values(burden.fit_area_trends(crashes_df, settings)) == [
        ("A", 6, 2.0, 100.0, 2, 2022)
    ]


def test_top_contexts_filters_by_lga(spark):
    rows = [
        crash_with_casualties("A", 1, crash_speed_limit="60"),
        crash_with_casualties("A", 2, crash_speed_limit="80"),
        crash_with_casualties("B", 9),
    ]
    top_df = circumstances.top_contexts(
        circumstances.aggregate_by_circumstance(make_crashes_df(spark, rows)),
        k=1,
        lga="A",
    )
    assert values(top_df, "lga", "crash_speed_limit") == [("A", "80")]


def test_warns_only_when_all_years_in_group_are_incomplete(spark):
    crashes_df = make_crashes_df(
        spark,
        [
            crash("Mixed", 2024),
            crash("Mixed", 2025),
            crash("New", 2025, (1, None, 0, 0)),
        ],
    )
    mixed_row, incomplete_row = records(
        report_measures.aggregate_measures(crashes_df, ["lga"]).orderBy("lga")
    )
    assert mixed_row["warning"] is None
    assert (
        incomplete_row["warning"].startswith("Preliminary") and incomplete_row[FSI] == 1
    )


def test_intersection_key_ignores_street_order_and_case(spark):
    street_pairs = [
        ("Ash St", "Bay Rd"),
        ("BAY RD", "ash st"),
        ("Ash St", "ASH ST"),
        ("Ash St", None),
    ]
    crashes_df = make_crashes_df(
        spark,
        [
            crash(crash_street=street, crash_street_intersecting=cross_street)
            for street, cross_street in street_pairs
        ],
    )
    assert values(roads.rank_intersections(crashes_df)) == [
        ("Alder City", None, "ash st", "bay rd", 2, 2, 1, 1)
    ]


def test_networks_exclude_zero_fsi_edges_and_do_not_cross_lga_boundaries(spark):
    edges = [
        ("A", 1, "c", "b"),
        ("A", 2, "c", "d"),
        ("A", 0, "d", "e"),
        ("B", 4, "d", "a"),
    ]
    rows = [
        crash_with_casualties(
            lga, count, crash_street=src, crash_street_intersecting=dst
        )
        for lga, count, src, dst in edges
    ]
    assert values(roads.find_high_injury_networks(make_crashes_df(spark, rows))) == [
        *(("A", street, "b", 3, 2, 3) for street in "bcd"),
        *(("B", street, "a", 2, 1, 4) for street in "ad"),
    ]


def test_hotspots_merge_diagonally_but_not_across_below_threshold_cells(spark):
    cells = {(0, 1): 2, (1, 0): 3, (2, 0): 1, (3, 0): 2}
    rows = [
        crash_with_casualties(
            "A", n, crash_longitude=140.5 + x, crash_latitude=-19.5 + y
        )
        for (x, y), n in cells.items()
    ]
    assert values(
        maps.find_hotspots(make_crashes_df(spark, rows), cells_per_degree=1)
    ) == [
        (140, -19, 2, 2, 5, 141, -20, -19),
        (143, -20, 1, 1, 2, 143, -20, -20),
    ]


def test_statewide_chain_of_cells_forms_single_hotspot(spark):
    rows = [
        crash_with_casualties(
            "A", 2, crash_longitude=138 + step / 128, crash_latitude=-10 - step / 128
        )
        for step in range(2000)
    ]
    assert values(
        maps.find_hotspots(make_crashes_df(spark, rows)), "anchor_x", "cell_count"
    ) == [(138 * 128, 2000)]
