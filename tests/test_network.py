import random

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows_equal,
    dataset,
    create_df,
    collect_sorted_rows,
    trip,
    create_trips_df,
)
from tripmill.operators import graph
from tripmill.plans.network import flows, queries
from tripmill.schemas import DROPOFF, PICKUP

ENDPOINT_COLUMNS = ["pulocationid", "dolocationid"]


def reference_flow_rank(trips: pd.DataFrame) -> list[tuple]:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    routes = trips[ENDPOINT_COLUMNS].dropna().astype("int64").to_numpy()
    zones, zone_indices = np.unique(routes, return_inverse=True)
    num_zones = len(zones)
    counts = np.zeros((num_zones, num_zones), dtype="int64")
    np.add.at(counts, tuple(zone_indices.T), 1)
    pickups = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        pickups > 0, counts / np.maximum(pickups, 1), 1 / num_zones
    )
    ranks = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    return list(
        zip(*(x.tolist() for x in (zones, pickups[:, 0], counts.sum(axis=0), ranks)))
    )


def floyd_warshall(trips: pd.DataFrame) -> list[tuple]:
    """Compute all-pairs shortest paths, encoding the hop count in the low digits of the cost."""
    timed_trips = trips.assign(
        seconds=(trips[DROPOFF] - trips[PICKUP]).dt.total_seconds() // 1
    )
    timed_trips = timed_trips.dropna(subset=ENDPOINT_COLUMNS).query(
        "seconds > 0 and pulocationid != dolocationid"
    )
    edges = timed_trips.groupby(ENDPOINT_COLUMNS).seconds.quantile(
        0.5, interpolation="lower"
    )
    zones = sorted({int(zone) for route in edges.index for zone in route})
    scale = 2 * len(zones)
    costs = np.full((len(zones), len(zones)), np.inf)
    for (source, target), seconds in edges.items():
        costs[zones.index(source), zones.index(target)] = seconds * scale + 1
    for via in range(len(zones)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    reachable_pairs = np.argwhere(np.isfinite(costs))
    return [
        (zones[i], zones[j], *divmod(int(costs[i, j]), scale))
        for i, j in reachable_pairs
        if i != j
    ]


def make_route_trip(source, target, seconds=60):
    dropoff = pd.Timestamp("2023-01-01") + pd.Timedelta(seconds=seconds)
    return trip(
        "2023-01-01", dropoff.isoformat(), pulocationid=source, dolocationid=target
    )


def test_flow_rank_matches_reference_pagerank(spark):
    trips = pd.read_parquet(f"{dataset('sf0.01')}/trips.parquet")
    assert_rows_equal(
        queries.zone_flow_rank(spark, dataset("sf0.01")), reference_flow_rank(trips)
    )


def test_flow_rank_handles_dangling_nodes_self_loops_and_unreachable_zones(spark):
    routes = [(1, 2), (1, 2), (1, 1), (2, 3), (-4, 1), (2, 1), (None, 1), (5, None)]
    trips_df = create_trips_df(spark, [make_route_trip(*route) for route in routes])
    assert_rows_equal(
        flows.compute_flow_rank(trips_df), reference_flow_rank(trips_df.toPandas())
    )


def test_travel_times_match_floyd_warshall(spark):
    trips = pd.read_parquet(f"{dataset('sf0.01')}/trips.parquet")
    assert_rows_equal(
        queries.zone_travel_times(spark, dataset("sf0.01")), floyd_warshall(trips)
    )


def test_travel_times_use_lower_median_and_break_ties_by_fewest_hops(spark):
    valid_routes = [
        (1, 2, 10.9),
        (1, 2, 30),
        (2, 3, 10),
        (1, 3, 20),
        (3, 4, 5),
        (1, 4, 99),
    ]
    invalid_routes = [(4, 1, 0.5), (4, 2, -5), (4, 4, 10), (None, 1, 10)]
    assert_rows_equal(
        flows.compute_travel_times(
            create_trips_df(
                spark,
                [make_route_trip(*route) for route in valid_routes + invalid_routes],
            )
        ),
        [
            (1, 2, 10, 1),
            (1, 3, 20, 1),
            (1, 4, 25, 2),
            (2, 3, 10, 1),
            (2, 4, 15, 2),
            (3, 4, 5, 1),
        ],
    )


@pytest.mark.parametrize(
    "successors",
    [
        {node: node + 1 if node < 70 else None for node in range(71)},
        {node: (node + 1) % 37 for node in range(37)},
        {
            n: random.Random(n).choice([None, *range(60)] if n % 4 else [None])
            for n in range(60)
        },
    ],
    ids=["long chain", "long cycle", "forest"],
)
def test_connected_components_match_union_find(spark, successors):
    expected_components = {node: frozenset([node]) for node in successors}
    for node, successor in successors.items():
        if successor is not None:
            merged = expected_components[node] | expected_components[successor]
            expected_components.update(dict.fromkeys(merged, merged))

    nodes_df = create_df(spark, "node long, successor long", successors.items())
    actual_components = {}
    for node, _, component in collect_sorted_rows(graph.successor_components(nodes_df)):
        actual_components.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual_components.values())) == set(
        expected_components.values()
    )
