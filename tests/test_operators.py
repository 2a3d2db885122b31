"""Test generic DataFrame operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, spark_partition_id

from kerbline.errors import TooManyRowsError
from kerbline.operators import checks
from kerbline.operators.components import connected_components
from kerbline.operators.execution import (
    collect_summary,
    create_local_df,
    run_concurrently,
)
from kerbline.operators.frontier import with_pareto_layers
from kerbline.operators.joins import (
    join_null_safe,
    join_salted,
    count_versions_per_key,
    repeated_keys,
)
from kerbline.operators.ranges import (
    range_partition_id,
    with_next_row,
    with_row_numbers,
)
from kerbline.operators.ranking import top_k, top_k_per_group, with_ranks
from kerbline.operators.sampling import sample_per_group
from tests.compare import values


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 50 + [None] * 40 + ["unmatched"] * 40 + ["a", "b", "b"]
    df = create_local_df(spark, list(enumerate(keys)) * 2, "id long, key string")
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("b", 4), ("c", 5)],
        "key string, value long",
    )
    assert values(join_salted(df, lookup_df, "key", "id", how)) == values(
        join_null_safe(df, lookup_df, ["key"], how)
    )
    assert join_salted(df.limit(0), lookup_df, "key", "id", how).collect() == []


def test_salted_join_distributes_skewed_key_without_aqe_or_broadcast(spark):
    session = spark.newSession()
    spark_conf = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
    }
    for name, value in spark_conf.items():
        session.conf.set(f"spark.sql.{name}", value)
    df = session.range(6000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    joined_df = join_salted(df, session.range(6000).toDF("key"), "key", salt="id")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 6000
    assert max(partition_sizes.values()) < 600


def test_histogram_ranks_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["a", "a", "b", None]), rng.randrange(-2, 9)) for i in range(300)
    ]
    df = create_local_df(spark, rows, "id long, team string, score long")
    ranked_rows = values(with_ranks(df, "score", {"overall": [], "in_team": ["team"]}))
    assert [row[:3] for row in ranked_rows] == rows
    for _, team, score, overall_rank, team_rank in ranked_rows:
        higher_score_teams = [
            other_team for _, other_team, other_score in rows if other_score > score
        ]
        assert (overall_rank, team_rank) == (
            1 + len(higher_score_teams),
            1 + higher_score_teams.count(team),
        )


def test_top_k_overall_and_per_group(spark):
    df = create_local_df(
        spark, [("a", 1), ("a", 5), ("a", 3), (None, 4)], "team string, score long"
    )
    assert values(top_k(df, [desc("score")], 2)) == [(1, "a", 5), (2, None, 4)]
    assert values(top_k_per_group(df, ["team"], [desc("score")], 2)) == [
        (None, 4, 1),
        ("a", 3, 2),
        ("a", 5, 1),
    ]


def test_null_safe_join_distinguishes_null_position_in_composite_key(spark):
    left_df = create_local_df(
        spark, [(None, "a"), ("a", None), (None, None)], "x string, y string"
    )
    right_df = create_local_df(
        spark, [(None, "a", 1), (None, None, 2)], "x string, y string, id long"
    )
    joined_df = join_null_safe(left_df, right_df, ["x", "y"], "left")
    assert values(joined_df) == [(None, None, 2), (None, "a", 1), ("a", None, None)]


def test_duplicate_detection_ignores_null_keys_and_counts_distinct_versions(spark):
    df = create_local_df(
        spark,
        [("a", 1), ("a", 1), ("b", 1), ("b", None), (None, 1), (None, 1)],
        "key string, x long",
    )
    assert values(repeated_keys(df, ["key"])) == [("a", 2), ("b", 2)]
    assert values(count_versions_per_key(df.dropna(subset="key"), ["key"])) == [
        ("a", 2, 1),
        ("b", 2, 2),
    ]


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited, components = set(neighbours), set()
    while unvisited:
        members = frontier = {unvisited.pop()}
        while frontier := set().union(*map(neighbours.get, frontier)) - members:
            members = members | frontier
        unvisited -= members
        components.add(frozenset(members))
    return components


@pytest.mark.parametrize("edges_per_task", [100_000, 150])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(2)
    edges = [("chain", i, i + 1) for i in range(400)] + [("loop", 1, 1)]
    edges += [("hub", 150, leaf) for leaf in range(300)] * 2
    edges += [("random", rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges = [(f"{graph} {src:03}", f"{graph} {dst:03}") for graph, src, dst in edges]

    labels = values(
        connected_components(
            create_local_df(spark, edges, "src string, dst string"), edges_per_task
        )
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)
    assert len(labels) == sum(map(len, reference_connected_components(edges)))
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_connected_components_with_one_edge_per_task(spark):
    edges_df = create_local_df(
        spark, [(1, 2), (2, 3), (2**60, 2**60 + 1)], "src long, dst long"
    )
    sizes_df = (
        connected_components(edges_df, edges_per_task=1).groupBy("component").count()
    )
    assert values(sizes_df, "count") == [(2,), (3,)]
    assert values(connected_components(edges_df.limit(0))) == []


def test_range_partition_id_follows_lower_bounds(spark):
    df = spark.range(-1, 9).select("id", range_partition_id(col("id"), [0, 2, 3, 7]))
    assert [partition_id for _, partition_id in values(df)] == [
        0,
        0,
        0,
        1,
        2,
        2,
        2,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 57])
def test_with_next_row_adds_successor_and_wraps_around(spark, size):
    keys = sorted(random.Random(3).sample(range(-(2**61), 2**61), size))
    df = create_local_df(
        spark, [(key, str(key)) for key in reversed(keys)], "id long, range string"
    )
    expected = [
        (key, str(key), str(next_key))
        for key, next_key in zip(keys, keys[1:] + keys[:1])
    ]
    assert values(with_next_row(df, "id"), "id", "range", "next.range") == expected


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_numbers(
        session.range(100).selectExpr("id", "id < 90 AS large"), [desc("id")], "large"
    )
    assert values(numbered_df, "id", "position") == [
        (n, 90 - n if n < 90 else 100 - n) for n in range(100)
    ]


def test_range_partitioned_pareto_layers_match_brute_force(spark):
    rng = random.Random(5)
    points = sorted((rng.randrange(15), rng.randrange(15)) for _ in range(150))
    layers, expected = {}, []
    for x, y in reversed(points):
        dominators = [
            other
            for other in points
            if other != (x, y) and other[0] >= x and other[1] >= y
        ]
        layers[x, y] = 1 + max(map(layers.get, dominators), default=0)
        expected.append((x, y, layers[x, y], len(dominators)))
    assert (
        values(
            with_pareto_layers(
                create_local_df(spark, points, "x long, y long"), "x", "y", 25
            )
        )
        == expected[::-1]
    )


def test_sample_per_group_has_expected_size_regardless_of_partitioning(spark):
    rows = [("big", i % 70) for i in range(200)] + [(None, 1), (None, 1), ("one", None)]
    df = create_local_df(spark, rows, "team string, x long")
    sample = values(sample_per_group(df, ["team"], 10))
    assert Counter(team for team, _ in sample) == {"big": 10, None: 2, "one": 1}
    assert Counter(sample) <= Counter(rows)
    assert sample == values(sample_per_group(df.repartition(7), ["team"], 10))
    assert sample != values(sample_per_group(df, ["team"], 10, seed=1))


def test_duplicate_rows_are_sampled_like_distinct_rows(spark):
    # In each of the 1000 groups, 20 of the 60 rows are identical.
    df = spark.range(60_000).selectExpr(
        "id div 60 AS team", "greatest(id % 60, 19) AS x"
    )
    duplicate_counts_df = (
        sample_per_group(df, ["team"], 12)
        .groupBy("team")
        .agg(count_if(col("x") == 19).alias("n"))
    )
    mean, variance = duplicate_counts_df.agg(avg("n"), F.variance("n")).first()
    assert mean == pytest.approx(12 / 3, abs=0.2)
    assert variance == pytest.approx(12 * (1 / 3) * (2 / 3) * 48 / 59, rel=0.2)


def test_checks_report_status_and_observed_value(spark):
    df = create_local_df(
        spark, [("a", 1), ("a", 3), (None, None)], "key string, n long"
    )
    expectations = {
        "count": checks.expect_row_count(df, 3),
        "fault": checks.expect_no_rows_where(df, col("n") < 0),
        "grain": checks.expect_unique_composite_key(df, ["key", "n"]),
        "no range": checks.expect_range(df.limit(0), "n", 1, 3),
        "orphans": checks.expect_referential_integrity(df, df.filter("n = 3"), "n"),
        "range": checks.expect_range(df, "n", 1, 3),
        "unique": checks.expect_unique_key(df, "key"),
    }
    results = checks.run_checks(
        [
            checks.Check(name, "", expectation)
            for name, expectation in expectations.items()
        ]
    )
    assert [
        (result.check_id, result.passed, result.observed) for result in results
    ] == [
        ("count", True, "3"),
        ("fault", True, "0"),
        ("grain", True, "0"),
        ("no range", False, None),
        ("orphans", False, "2"),
        ("range", True, "1-3"),
        ("unique", False, "2"),
    ]


def test_collect_summary_raises_above_max_rows(spark):
    assert len(collect_summary(spark.range(3), max_rows=3)) == 3
    with pytest.raises(TooManyRowsError):
        collect_summary(spark.range(4), max_rows=3)


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
