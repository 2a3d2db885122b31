"""Validate approximate and ML jobs against brute-force results, error bounds or holdout years."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from kerbline.analytics import burden
from kerbline.models import forecast, peers, placement, rates, severity
from kerbline.operators.execution import create_local_df
from kerbline.plans import estimates, places, quality
from kerbline.plans.inputs_sql import CRASHES_CTE, IN_STATE_FILTER, ascii_lower_sql
from kerbline.schemas import FSI, PERSON_YEARS, RELEASE_SCHEMAS
from tests.builders import crash, make_crashes_df
from tests.compare import (
    assert_matches_sql,
    collect_as_dict,
    records,
    run_duckdb,
    values,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(query, data_dir):
    return [
        tuple(row.values())
        for row in run_duckdb(f"{CRASHES_CTE} {query}", data_dir).to_pylist()
    ]


def test_approx_cardinality_is_within_five_percent(spark, data_dir):
    tables = {
        name: run_duckdb(f"FROM {name}", data_dir).to_pandas()
        for name in RELEASE_SCHEMAS
    }
    actual = values(quality.approx_column_cardinality(spark, data_dir))
    assert len(actual) == sum(map(len, RELEASE_SCHEMAS.values()))
    for name, column, non_null_count, estimate in actual:
        assert estimate <= non_null_count == tables[name][column].count()
        assert estimate == pytest.approx(
            tables[name][column].nunique(), rel=0.05, abs=2
        )


def test_frequent_street_counts_are_within_error_bound(spark, data_dir):
    query = f"SELECT {ascii_lower_sql('crash_street')} AS s, count(*) FROM crashes WHERE s > '' GROUP BY s"
    counts = dict(query_exact_rows(query, data_dir))
    total = sum(counts.values())
    actual = values(places.approx_frequent_streets(spark, data_dir))
    assert {street for street, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for street, estimate, reported_total in actual:
        assert reported_total == total
        assert abs(estimate - counts[street]) <= 0.001 * total <= counts[street]


def test_map_extent_percentiles_are_within_rank_error(spark, data_dir):
    points = query_exact_rows(
        """SELECT lga, {'longitude': list(crash_longitude), 'latitude': list(crash_latitude)} FROM crashes
           WHERE lga IS NOT NULL AND isfinite(crash_longitude) AND isfinite(crash_latitude) GROUP BY lga""",
        data_dir,
    )
    actual = values(places.approx_map_extent(spark, data_dir))
    assert len(actual) == 6 * len(points)
    for lga, axis, percentile, count, coordinate in actual:
        sorted_coords = np.sort(dict(points)[lga][axis])
        assert count == len(sorted_coords)
        assert (
            np.abs(
                np.flatnonzero(sorted_coords == coordinate)
                + 1
                - percentile * count / 100
            ).min()
            <= 0.01 * count + 1
        )


def test_point_sample_keeps_all_fatal_crashes_and_weights_non_fatal(spark, data_dir):
    columns = "lga, crash_ref_number, crash_longitude, crash_latitude, coalesce(killed > 0, false)"
    points = query_exact_rows(
        f"SELECT {columns} FROM recent WHERE {IN_STATE_FILTER}", data_dir
    )
    sample = values(places.map_point_sample(spark, data_dir))
    assert Counter(row[:5] for row in sample) <= Counter(points)
    for (lga, is_fatal), count in Counter((row[0], row[4]) for row in points).items():
        sample_size = count if is_fatal else min(count, 50)
        assert [row[5] for row in sample if (row[0], row[4]) == (lga, is_fatal)] == [
            count / sample_size
        ] * sample_size


def test_shortlist_probabilities_match_per_crash_poisson_bootstrap(spark, data_dir):
    fsi_by_area = query_exact_rows(
        "SELECT lga, list(coalesce(fsi, 0)) FROM placed GROUP BY lga ORDER BY lga",
        data_dir,
    )
    rng = np.random.default_rng(5)
    bootstrap_totals = np.stack(
        [rng.poisson(1, (1500, len(fsi))) @ np.array(fsi) for _, fsi in fsi_by_area]
    )
    expected_probabilities = (
        bootstrap_totals >= np.sort(bootstrap_totals, axis=0)[-20]
    ).mean(axis=1)

    actual = values(estimates.rank_stability(spark, data_dir))
    fsi_totals = {lga: sum(fsi) for lga, fsi in fsi_by_area}
    expected_ranks = [
        (lga, total, 1 + sum(n > total for n in fsi_totals.values()))
        for lga, total in fsi_totals.items()
    ]
    assert [row[:3] for row in actual] == expected_ranks
    errors = np.abs(np.array([row[3] for row in actual]) - expected_probabilities)
    assert errors.max() < 0.1 and errors.mean() < 0.02
    assert actual == values(estimates.rank_stability(spark, data_dir))


def test_tied_areas_share_a_pareto_layer(spark):
    points = [
        ("a", 9, 1.0),
        ("b", 9, 1.0),
        ("c", 1, 9.0),
        ("d", 9, 0.5),
        ("e", 1, 1.0),
        ("f", 0, 0.0),
    ]
    layers_df = peers.compute_pareto_layers(
        create_local_df(spark, points, f"lga string, {FSI} long, rate_per_100k double")
    )
    assert [row[3:] for row in values(layers_df)] == [
        (1, 0),
        (1, 0),
        (1, 0),
        (2, 2),
        (2, 3),
        (3, 5),
    ]


def test_fitted_prior_locally_maximises_likelihood(spark, data_dir):
    actual = values(estimates.shrunken_area_rates(spark, data_dir))
    ((rate, shape),) = {row[3:5] for row in actual}

    def log_likelihood(rate, shape):
        counts_and_means = [
            (count, rate * person_years / 100_000)
            for _, count, person_years, *_ in actual
        ]
        return sum(
            math.lgamma(count + shape)
            - math.lgamma(shape)
            + shape * math.log(shape / (shape + mean))
            + count * math.log(mean / (shape + mean))
            for count, mean in counts_and_means
        )

    scale_factors = itertools.product((0.1, 0.5, 0.999, 1, 1.001, 2, 10), repeat=2)
    assert max(
        log_likelihood(rate * a, shape * b) for a, b in scale_factors
    ) == log_likelihood(rate, shape)
    for _, count, person_years, _, _, shrunken_rate in actual:
        assert shrunken_rate == pytest.approx(
            (count + shape) / (person_years / 100_000 + shape / rate)
        )


@pytest.mark.parametrize("count", [0, 7])
def test_shrinkage_leaves_identical_rates_unchanged(spark, count):
    rows = [("a", count, 100_000), ("b", 2 * count, 200_000)]
    areas_df = create_local_df(
        spark, rows, f"lga string, {FSI} long, {PERSON_YEARS} long"
    )
    for row in records(rates.compute_empirical_bayes_rates(areas_df)):
        assert row["prior_rate"] == pytest.approx(count) == row["shrunken_rate"]
        assert 9000 < row["prior_shape"] <= 10_000


def test_peer_groups_match_brute_force_optimal_clustering(spark):
    shares = np.random.default_rng(3).random((8, 4)) * [1, 0.01, 1, 0]
    shares[7] = shares[0]
    schema = "lga long, " + ", ".join(
        f"{name} double" for name in peers.PROFILE_SHARE_COLUMNS
    )
    profiles_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(shares)], schema
    )
    points = shares[:, :3] / shares[:, :3].std(axis=0)

    def inertia(labels):
        return sum(
            points[labels == group].var(axis=0).sum() * (labels == group).sum()
            for group in set(labels)
        )

    labels = np.array(
        [row[-1] for row in values(peers.assign_peer_groups(profiles_df, groups=3))]
    )
    assert set(labels) == {1, 2, 3} and labels[7] == labels[0]
    assert inertia(labels) == pytest.approx(
        min(
            inertia(np.array(candidate))
            for candidate in itertools.product(range(3), repeat=8)
        )
    )
    assert values(
        peers.assign_peer_groups(profiles_df.where("lga IN (0, 7)")), "peer_group"
    ) == [(1,), (1,)]


def test_peer_groups_cover_known_areas_and_are_deterministic(spark, data_dir):
    groups_df = estimates.area_peer_groups(spark, data_dir)
    profiles_sql = f"""{CRASHES_CTE}
        SELECT lga, count(*) AS crash_count,
               count(*) FILTER (killed > 0 OR hospitalised > 0) / count(*) AS serious_share,
               count(*) FILTER (count_unit_motorcycle_moped > 0 OR count_unit_bicycle > 0 OR count_unit_pedestrian > 0)
                   / count(*) AS vulnerable_share,
               count(*) FILTER (count_unit_truck > 0) / count(*) AS truck_share,
               count(crash_street_intersecting) / count(*) AS junction_share
        FROM crashes WHERE crash_year <= 2024 AND lga <> 'Unknown' GROUP BY lga HAVING count(*) >= 20"""
    assert_matches_sql(groups_df.drop("peer_group"), profiles_sql, data_dir)
    group_by_lga = collect_as_dict(groups_df, "lga", "peer_group")
    assert set(group_by_lga.values()) == {1, 2, 3, 4, 5}
    assert group_by_lga == collect_as_dict(
        peers.assign_peer_groups(groups_df.drop("peer_group").repartition(3)),
        "lga",
        "peer_group",
    )


@pytest.mark.parametrize(
    "folder, least_accuracy", [("small_dir", 0.8), ("medium_dir", 0.95)]
)
def test_area_imputation_meets_accuracy_threshold_on_holdout_year(
    spark, request, folder, least_accuracy
):
    data_dir = request.getfixturevalue(folder)
    imputed_df = estimates.unknown_area_imputation(spark, data_dir)
    expected_sql = f"""{CRASHES_CTE}
        SELECT crash_ref_number, crash_longitude, crash_latitude, if(lga <> 'Unknown', 'test', 'impute') AS purpose,
               lga AS recorded_lga
        FROM crashes WHERE {IN_STATE_FILTER} AND (purpose = 'impute' OR crash_year = 2024)"""
    assert_matches_sql(imputed_df.drop("predicted_lga"), expected_sql, data_dir)
    rows = imputed_df.collect()
    assert all(row.predicted_lga not in (None, "Unknown") for row in rows)
    assert (
        np.mean(
            [
                row.predicted_lga == row.recorded_lga
                for row in rows
                if row.purpose == "test"
            ]
        )
        >= least_accuracy
    )


def test_area_imputation_does_not_train_on_holdout_year(spark):
    distant_training_row = crash(
        "Learned", 2023, crash_longitude=137.0, crash_latitude=-9.0
    )
    non_training_rows = [
        crash("Held out", 2024),
        crash("Later", 2025),
        crash(None, None),
    ]
    imputed_df = placement.impute_areas(
        make_crashes_df(spark, [distant_training_row, *non_training_rows])
    )
    assert values(imputed_df, "predicted_lga") == [("Learned",)] * 2
    assert (
        values(
            placement.impute_areas(make_crashes_df(spark, non_training_rows)),
            "predicted_lga",
        )
        == [(None,)] * 2
    )


def test_severity_model_beats_base_rate_on_holdout_years(spark, medium_dir):
    predictions = estimates.severity_mix_model(spark, medium_dir).toPandas()
    ((base_rate,),) = query_exact_rows(
        "SELECT avg((fsi > 0)::INT) FROM crashes WHERE crash_year <= 2022", medium_dir
    )
    holdout_sql = "SELECT count(fsi), count(*) FILTER (fsi > 0) FROM crashes WHERE crash_year IN (2023, 2024)"
    holdout_counts = query_exact_rows(holdout_sql, medium_dir)

    def log_loss(share):
        non_serious_crashes = predictions.crash_count - predictions.serious_crashes
        return -(
            predictions.serious_crashes * np.log(share)
            + non_serious_crashes * np.log(1 - share)
        ).sum()

    assert [
        (predictions.crash_count.sum(), predictions.serious_crashes.sum())
    ] == holdout_counts
    assert log_loss(predictions.predicted_share) <= 0.95 * log_loss(base_rate)


@pytest.mark.parametrize("history", [0, 500])
def test_severity_model_predicts_unseen_contexts_without_label_leakage(spark, history):
    holdout_rows = [
        crash(
            year=2024,
            casualties=(0, hospitalised, 0, 0),
            crash_speed_limit=str(hospitalised),
        )
        for hospitalised in (0, 1)
    ]
    (first_share,), (second_share,) = values(
        severity.predict_severity_mix(
            make_crashes_df(spark, [crash()] * history + holdout_rows)
        ),
        "predicted_share",
    )
    assert 0 < first_share < 1 and first_share == pytest.approx(second_share)


def test_burden_forecast_beats_previous_year_baseline(spark, large_dir):
    areas = estimates.expected_area_burden(spark, large_dir).toPandas()
    assert (areas.expected_fsi >= 0).all()
    assert (
        areas.excess_fsi.abs().mean()
        < (areas.observed_fsi - areas.previous_fsi).abs().mean()
    )
    assert areas.expected_fsi.sum() == pytest.approx(areas.observed_fsi.sum(), rel=0.1)


def test_burden_forecast_does_not_train_on_target_year(spark):
    training_rows = [crash("Level", year, (0, 4, 0, 0)) for year in range(2015, 2024)]
    training_rows.append(crash("Void", 2010, (None, 0, 0, 0)))
    holdout_rows = [crash("Level", 2024, (0, 50, 0, 0)), crash("New", 2024)]
    forecast_df = forecast.forecast_burden(
        burden.aggregate_by_area_year(
            make_crashes_df(spark, training_rows + holdout_rows)
        )
    )
    assert values(forecast_df) == [
        ("Level", 50, 4, pytest.approx(4), pytest.approx(46)),
        ("Void", 0, 0, 0.0, 0.0),
    ]
