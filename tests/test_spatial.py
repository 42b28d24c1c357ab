"""Test spatial joins, clustering and diameters against brute-force pairwise results."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from lotledger.functions.geometry import DEGREES, KILOMETRES, point
from lotledger.operators import spatial, tally
from lotledger.operators.components import connected_components
from lotledger.operators.diameter import (
    compute_diameters,
    convex_hull,
    convex_polygon_diameter,
)
from lotledger.operators.linkage import single_linkage
from lotledger.sources.results import create_result_table
from tests.support import great_circle_km, collect_sorted_tuples


def generate_random_points(seed, n, centre, spread_degrees):
    rng = random.Random(seed)
    points = [
        [coord + rng.uniform(-spread_degrees, spread_degrees) for coord in centre]
        for _ in range(n)
    ]
    return [(min(lat, 90.0), (lon + 180) % 360 - 180) for lat, lon in points]


def generate_edge_case_points(seed):
    """Generate sparse, dense and duplicate points, plus points near the antimeridian and pole."""
    rng = random.Random(seed)
    return [
        *generate_random_points(seed, 120, (47, -140), 0.01),
        *generate_random_points(seed, 200, (47, -140), 0.0001),
        *[(47.002, -140.002)] * 10,
        *generate_random_points(seed, 20, (0, 180), 0.003),
        *((90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)) for _ in range(20)),
    ]


def create_points_df(spark, points, id_col, point_col):
    rows = [(i, *coords) for i, coords in enumerate(points)]
    df = create_result_table(spark, rows, f"{id_col} int, lat double, lon double")
    return df.select(id_col, point().alias(point_col))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


@pytest.mark.usefixtures("any_size")
def test_radius_join_returns_each_matching_pair_once(spark):
    homes = generate_edge_case_points(1)
    stops = generate_edge_case_points(2)[::3]
    pairs_df = spatial.join_within_radius(
        create_points_df(spark, homes, "home", "place"),
        create_points_df(spark, stops, "stop", "target"),
        0.3,
        KILOMETRES,
    )
    assert collect_sorted_tuples(pairs_df, "home", "stop") == [
        (i, j)
        for i, home in enumerate(homes)
        for j, stop in enumerate(stops)
        if great_circle_km(home, stop) <= 0.3
    ]


def test_k_nearest_within_radius_breaks_ties_by_lowest_target_id(spark):
    homes = [*generate_edge_case_points(3), (-30.0, 20.0)]
    stops = generate_edge_case_points(4)
    result_df = spatial.with_k_nearest_targets(
        create_points_df(spark, homes, "home", "place"),
        create_points_df(spark, stops, "stop", "target"),
        3,
        0.2,
        KILOMETRES,
    )

    def find_nearest_stops(home):
        ranked = sorted(
            (great_circle_km(home, stop), j) for j, stop in enumerate(stops)
        )
        return [j for distance, j in ranked[:3] if distance <= 0.2]

    assert collect_sorted_tuples(result_df, "home", "nearest.stop") == list(
        enumerate(map(find_nearest_stops, homes))
    )


def test_radius_counts_are_exact_in_and_around_dense_cells(spark, monkeypatch):
    monkeypatch.setattr(tally, "CROWDED_CELL", 20)
    homes = [
        *generate_edge_case_points(3),
        *generate_random_points(3, 60, (47.0027, -140), 0.0005),
    ]
    stops = [
        *generate_random_points(4, 150, (47, -140), 0.001),
        *generate_edge_case_points(4)[-60:],
    ] * 2
    result_df = tally.count_within_radius(
        create_points_df(spark, homes, "home", "place"),
        create_points_df(spark, stops, "stop", "target"),
        "stop",
        0.3,
        KILOMETRES,
    )
    expected = []
    for i, home in enumerate(homes):
        ranked = sorted(
            (great_circle_km(home, stop), j) for j, stop in enumerate(stops)
        )
        within_radius = [j for distance, j in ranked if distance <= 0.3]
        expected.append(
            (i, len(within_radius), within_radius[0] if within_radius else None)
        )
    assert (
        collect_sorted_tuples(result_df, "home", "in_reach", "nearest.stop") == expected
    )


@pytest.mark.parametrize(
    ("metric", "distance", "few"),
    [
        (DEGREES, math.dist, True),
        (KILOMETRES, great_circle_km, True),
        (DEGREES, math.dist, False),
    ],
)
def test_finds_nearest_target_at_any_distance(
    spark, monkeypatch, metric, distance, few
):
    if not few:
        monkeypatch.setattr(spatial, "FEW_TARGETS", 10)
    homes = [
        *generate_random_points(5, 400, (47, -140), 0.6),
        (50.0, -130.0),
        (50.0, -130.0),
    ]
    if few:
        homes += [
            *generate_random_points(6, 300, (47, -140), 5),
            *generate_random_points(7, 300, (0, 100), 90),
            (90.0, 0.0),
        ]
    stops = [
        *generate_random_points(6, 80, (47, -140), 0.5),
        *generate_random_points(7, 80, (47, -140), 0.001),
    ]
    invalid_points = [(None, 1.0), (math.nan, 1.0), (1.0, math.inf)]
    result_df = spatial.with_nearest_target(
        create_points_df(spark, homes + invalid_points, "home", "place"),
        create_points_df(spark, stops + invalid_points, "stop", "target"),
        metric,
    )
    expected = [
        min(range(len(stops)), key=lambda j: distance(home, stops[j])) for home in homes
    ]
    assert collect_sorted_tuples(result_df, "home", "nearest.stop") == list(
        enumerate(expected + [None] * 3)
    )


@pytest.mark.parametrize(("stops", "expected"), [([], None), ([(3.0, 4.0)], 5.0)])
def test_nearest_target_handles_zero_or_one_target(spark, stops, expected):
    home_df = create_points_df(spark, [(0.0, 0.0)], "home", "place")
    result_df = spatial.with_nearest_target(
        home_df, create_points_df(spark, stops, "stop", "target"), DEGREES
    )
    assert collect_sorted_tuples(result_df, "nearest.distance") == [(expected,)]


def test_single_linkage_handles_sparse_points_and_dense_clusters_near_threshold(spark):
    threshold_degrees = 0.06 / KILOMETRES.per_degree
    cluster_centres = [
        (47.1, -140),
        (47.1 + 1.17 * threshold_degrees, -140),
        (47.1 + 2.38 * threshold_degrees, -140),
    ]
    points = generate_edge_case_points(8) + [
        coords
        for i, centre in enumerate(cluster_centres)
        for coords in generate_random_points(i, 150, centre, threshold_degrees / 10)
    ]
    clustered_df = single_linkage(
        create_points_df(spark, points, "home", "place"), 0.06, KILOMETRES
    )
    homes_by_cluster = {}
    for row in clustered_df.collect():
        homes_by_cluster.setdefault(row.cluster, set()).add(row.home)
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(points), 2)
        if great_circle_km(a, b) <= 0.06
    )
    expected = find_connected_components(range(len(points)), edges)
    assert set(map(frozenset, homes_by_cluster.values())) == expected
    assert {150, 300} <= set(map(len, expected))


@pytest.mark.usefixtures("any_size")
def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(9)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 260)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)),
        (500, 500),
    ]
    edges_df = create_result_table(spark, [*edges, (None, 1)], "a int, b int")
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    )
    assert collect_sorted_tuples(connected_components(edges_df, "a", "b")) == expected


SHAPES = {
    "one": [(1.0, 1.0), (1.0, 1.0)],
    "two": [(0.0, 4.0), (3.0, 0.0)],
    "line": [(47 + i * 0.1, -140 + i * 0.3) for i in range(9)],
    "square": [(float(x), float(y)) for x in range(4) for y in range(4)],
    "circle": [(math.cos(i), math.sin(i)) for i in range(200)],
    "cloud": generate_random_points(10, 300, (47, -140), 0.01),
}


def brute_force_diameter(points):
    return max(math.dist(a, b) for a, b in combinations(points, 2))


def test_diameters_match_brute_force(spark):
    rows = [(name, *coords) for name, shape in SHAPES.items() for coords in shape]
    rows.append(("two", None, 9.0))
    points_df = create_result_table(spark, rows, "shape string, lat double, lon double")
    assert collect_sorted_tuples(compute_diameters(points_df, ["shape"])) == [
        (name, len(set(shape)), pytest.approx(brute_force_diameter(shape)))
        for name, shape in sorted(SHAPES.items())
    ]


def test_random_convex_polygon_diameters_match_brute_force():
    rng = np.random.default_rng(11)
    for _ in range(500):
        points = rng.integers(0, 6, (rng.integers(2, 12), 2)) * rng.choice(
            [1.0, 0.1, 1e-7], 2
        )
        diameter = convex_polygon_diameter(points[convex_hull(points)])
        assert diameter == pytest.approx(
            brute_force_diameter(points.tolist()), rel=1e-12, abs=0
        )
