"""Route-network algorithms against plain-Python versions; sketches within their bounds;
models meet their quality floors on held-out months."""

import math
from collections import defaultdict, deque

import numpy as np
import pytest

from table_rows import duck_rows
from tardyjet.operators import network
from tardyjet.plans import folder_queries as fq
from tardyjet.sources import tables


@pytest.fixture(scope="module")
def graph(spark, sf001):
    edges = network.route_edges(tables.read_flights(spark, sf001)).collect()
    return {(r.src, r.dst): r.weight for r in edges}


def test_components(spark, sf001, graph):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in graph:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.Airport: (r.Component, r.Size) for r in fq.airport_route_components(spark, sf001).collect()}
    assert got == expected


def test_hop_distance_and_two_leg_reach(spark, sf001, graph):
    out = defaultdict(set)
    for a, b in graph:
        out[a].add(b)
    start = network.busiest_origin(tables.read_flights(spark, sf001))
    dist, queue = {start: 0}, deque([start])
    while queue:
        n = queue.popleft()
        for m in out.get(n, ()):
            if m not in dist:
                dist[m] = dist[n] + 1
                queue.append(m)
    got = {r.Airport: r.Hops for r in fq.airport_hop_distance(spark, sf001).collect()}
    assert got == dist
    reach = {}
    for a in [k for k, v in out.items() if v]:
        two = set(out[a])
        for b in out[a]:
            two |= out.get(b, set())
        two.discard(a)
        reach[a] = (len(out[a]), len(two))
    got = {r.Airport: (r.Direct, r.WithinTwo) for r in fq.two_leg_reach(spark, sf001).collect()}
    assert got == reach


def test_pagerank_fixed_point(spark, sf001, graph):
    nodes = sorted({n for e in graph for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_w = defaultdict(float)
    for (a, _), w in graph.items():
        out_w[a] += w
    m = np.zeros((n, n))
    for (a, b), w in graph.items():
        m[idx[b], idx[a]] = w / out_w[a]
    dangling = np.array([out_w[x] == 0 for x in nodes])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).max() < 1e-16:
            break
        r = new
    got = {row.Airport: row.Rank for row in fq.airport_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert all(math.isclose(got[x], r[idx[x]], rel_tol=1e-6) for x in nodes)


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    exact = dict(duck_rows(sf001, """SELECT op_carrier_airline_id, COUNT(DISTINCT (origin_airport_id, dest_airport_id))
        FROM flight_records WHERE op_carrier_airline_id IS NOT NULL AND origin_airport_id IS NOT NULL
        AND dest_airport_id IS NOT NULL GROUP BY 1"""))
    got = {r.OP_CARRIER_AIRLINE_ID: r.ApproxRoutes for r in fq.approx_distinct_routes(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    exact = dict(duck_rows(sf001, """SELECT origin_airport_id, COUNT(DISTINCT (op_carrier_airline_id, op_carrier_fl_num))
        FROM flight_records WHERE op_carrier_airline_id IS NOT NULL AND origin_airport_id IS NOT NULL
        AND op_carrier_fl_num IS NOT NULL GROUP BY 1"""))
    got = {r.ORIGIN_AIRPORT_ID: r.ApproxFlightNumbers for r in fq.approx_distinct_flight_numbers(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_percentiles_rank_bound(spark, sf001):
    values = defaultdict(list)
    for r in fq.flights_normalize(spark, sf001).collect():
        if r.IsCancelled is not True and r.ArrivalDelay is not None:
            values[r.OP_CARRIER_AIRLINE_ID].append(r.ArrivalDelay)
    for row in fq.approx_delay_percentiles(spark, sf001).collect():
        xs = values[row.OP_CARRIER_AIRLINE_ID]
        assert row.N == len(xs)
        for p, v in ((0.5, row.P50), (0.9, row.P90), (0.99, row.P99)):
            below = sum(x < v for x in xs)
            at_most = sum(x <= v for x in xs)
            assert v in xs
            assert below - 0.01 * len(xs) <= p * len(xs) <= at_most + 0.01 * len(xs)


def test_heavy_hitters(spark, sf001):
    routes = duck_rows(sf001, """SELECT origin_airport_id, dest_airport_id, COUNT(*) FROM flight_records
        WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL GROUP BY 1, 2""")
    total = sum(n for _, _, n in routes)
    got = {(r.ORIGIN_AIRPORT_ID, r.DEST_AIRPORT_ID): r.ApproxFlights for r in fq.heavy_hitter_routes(spark, sf001).collect()}
    exact = {(o, d): n for o, d, n in routes}
    assert all((o, d) in got for (o, d), n in exact.items() if n >= 0.005 * total)
    assert all(exact[k] >= 0.0025 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_models_meet_quality_floors(spark, sf001):
    counts = duck_rows(sf001, """SELECT COUNT(*) FILTER (WHERE fl_date < DATE '2026-10-01'), COUNT(*) FILTER (WHERE fl_date >= DATE '2026-10-01')
        FROM flight_records WHERE (cancelled IS NULL OR isnan(cancelled) OR abs(cancelled) < 1)
        AND arr_delay IS NOT NULL AND NOT isnan(arr_delay) AND TRY_CAST(trunc(arr_delay) AS INTEGER) IS NOT NULL""")[0]
    clf = fq.late_arrival_classifier(spark, sf001).first()
    assert (clf.TrainRows, clf.TestRows) == counts and clf.TestAUC >= 0.85
    reg = fq.arrival_delay_regression(spark, sf001).first()
    assert (reg.TrainRows, reg.TestRows) == counts and reg.TestRMSE <= 0.5 * reg.BaselineRMSE
    clusters = fq.airline_profile_clusters(spark, sf001).collect()
    assert clusters and {r.Cluster for r in clusters} <= set(range(4))
