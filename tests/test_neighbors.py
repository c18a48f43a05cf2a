"""Tests comparing nearest neighbors and connected components with brute-force implementations."""

import math
import random

import pyarrow as pa
import pytest
from hindscore.operators.components import find_connected_components
from tests.support import collect_sorted_tuples


def haversine_km(zone_a, zone_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, zone[2:]) for zone in (zone_a, zone_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))),
        6,
    )


def brute_force_neighbors(zones):
    neighbors = []
    for zone in zones:
        candidates = sorted(
            (haversine_km(zone, other), other[0])
            for other in zones
            if other[1] != zone[1]
        )
        neighbors += [
            (zone[0], name, rank)
            for rank, (distance_km, name) in enumerate(candidates[:3], start=1)
            if distance_km <= 50
        ]
    return sorted(neighbors)


def generate_cluster(rng, size, lat, lon, spread, stations):
    """Generate ``size`` locations around a point, each with a station sampled from ``stations``."""
    points = [
        (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
        for _ in range(size)
    ]
    return [
        (rng.choice(stations), point_lat, (point_lon + 180) % 360 - 180)
        for point_lat, point_lon in points
    ]


def create_zones_df(spark, zones):
    return spark.createDataFrame(
        pa.table(list(zip(*zones)), ["zone", "icao", "lat", "lon"])
    )


def assign_zone_names(rng, locations):
    rng.shuffle(locations)
    return [(f"Z{index}", *location) for index, location in enumerate(locations)]


def test_connected_components_on_long_chain_star_and_random_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1400, 1600) if leaf != 1500),
    ]
    edges += [rng.sample(range(2000, 2300), 2) for _ in range(170)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(
        pa.table({"node": list(map(max, edges)), "smaller": list(map(min, edges))})
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert collect_sorted_tuples(find_connected_components(edges_df)) == expected
