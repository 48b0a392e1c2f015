"""Carrier pairs found by sketches against comparing every pair of route sets."""

import itertools
import random
from collections import defaultdict

import pytest

from plain_flights import table
from table_rows import data_dir
from tardyjet.operators.sketches import airline_route_overlap_sketch
from tardyjet.plans import folder_queries as fq


def _check(found, routes, min_similarity):
    got = {(a, b): j for a, b, j in found}
    assert len(got) == len(found)
    exact = {}
    for a, b in itertools.combinations(sorted(routes), 2):
        exact[a, b] = len(routes[a] & routes[b]) / len(routes[a] | routes[b])
    assert all(abs(exact[pair] - j) <= 0.02 and exact[pair] >= min_similarity - 0.02 for pair, j in got.items())
    assert {p for p, j in exact.items() if j >= min_similarity + 0.02} <= set(got)
    return len(got)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_delivered_flights(spark, scale):
    folder, routes = data_dir(scale), defaultdict(set)
    for r in table(folder, "flight_records"):
        carrier, route = r["op_carrier_airline_id"], (r["origin_airport_id"], r["dest_airport_id"])
        if carrier is not None and None not in route and route[0] != route[1]:
            routes[carrier].add(route)
    assert _check(fq.airline_route_overlap_sketch(spark, folder).collect(), routes, 0.05) > 0


def test_small_and_large_sets(spark):
    rng = random.Random(9)
    routes = {i: {(rng.randrange(9), 10 + rng.randrange(9)) for _ in range(rng.randrange(1, 30))} for i in range(60)}
    routes |= {100 + i: {(a, b) for a in range(1000, 1000 + 10 * i, 1) for b in range(1, 400)} for i in range(1, 13)}
    rows = [(c, a, b) for c, flown in routes.items() for a, b in flown]
    kind = "OP_CARRIER_AIRLINE_ID long, ORIGIN_AIRPORT_ID long, DEST_AIRPORT_ID long"
    flights = spark.createDataFrame(rows + [(None, 1, 2), (1, None, 2), (1, 5, 5)] + rows[:50], kind)
    for min_similarity in (0.05, 0.4):
        assert _check(airline_route_overlap_sketch(flights, min_similarity).collect(), routes, min_similarity) > 10
