"""Queries over schedule and records against plain-Python loops, and the plans that make them scale."""

import contextlib
import datetime
import io
import random
import re
from collections import defaultdict

import pytest

from plain_flights import FLIGHT, PLANNED, key, latest, minutes, table, whole
from table_rows import _norm, assert_same_rows, data_dir, rows_of_spark
from tardyjet.operators import schedule
from tardyjet.plans import folder_queries as fq
from test_plans import _plan


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    return folder, table(folder, "flight_schedule"), table(folder, "flight_records")


def _normal(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def test_missed_connections(spark, odd):
    folder, plans, records = odd
    best = latest(records, PLANNED, ("cancelled", "dep_delay", "arr_delay"))
    flights, leaving = [], defaultdict(list)
    for p in {tuple(p.items()): p for p in plans}.values():
        r = best.get(key(p, PLANNED))
        if r is None or p["crs_dep_time"] is None or p["crs_elapsed_time"] is None:
            continue
        departs = minutes(p["fl_date"], p["crs_dep_time"])
        delays = [whole(r[c]) or 0 for c in ("cancelled", "dep_delay", "arr_delay")]
        flight = (p, departs, departs + p["crs_elapsed_time"], *delays)
        flights.append(flight)
        leaving[p["op_carrier_airline_id"], p["origin_airport_id"]].append(flight)
    counts = defaultdict(lambda: [0, 0])
    for a, _, arrives, off, _, late in flights:
        hub = (a["op_carrier_airline_id"], a["dest_airport_id"])
        for b, departs, _, b_off, b_late, _ in leaving[hub]:
            if b["dest_airport_id"] != a["origin_airport_id"] and 45 <= departs - arrives <= 180:
                counts[hub][0] += 1
                counts[hub][1] += bool(off or b_off or departs + b_late - arrives - late < 30)
    assert len(counts) > 50
    assert_same_rows(rows_of_spark(fq.missed_connections(spark, folder)), _normal((*k, n, m, m / n) for k, (n, m) in counts.items()))


def test_connection_past_midnight_with_repeated_plans_and_records(spark):
    night, morning, known = datetime.datetime(2026, 3, 1), datetime.datetime(2026, 3, 2), datetime.datetime(2026, 4, 1)
    first, second = (night, 7, 11, 1, 2), (morning, 7, 12, 2, 3)
    plans = [(*first, 2230, 60.0, 400.0)] * 2 + [(*second, 30, 90.0, None), (*second, None, 90.0, None)]
    nan = float("nan")
    records = [(*first, "B", "b.csv", known, nan, None, None), (*first, "B", "a.csv", known, 0.0, 0.0, 90.0)]
    records += [(*second, "C", "a.csv", known, nan, nan, 0.0)] * 2 + [(morning, 7, None, 2, 3, "C", "a.csv", known, 0.0, 0.0, 1.0)]
    key_ddl = "fl_date timestamp_ntz, op_carrier_airline_id long, op_carrier_fl_num int, origin_airport_id long, dest_airport_id long"
    schedules = spark.createDataFrame(plans, f"{key_ddl}, crs_dep_time int, crs_elapsed_time double, distance double")
    measures = "dest_city_name string, source_file string, loaded_at timestamp, dep_delay double, arr_delay double, cancelled double"
    flights = spark.createDataFrame(records, f"{key_ddl}, {measures}")
    assert rows_of_spark(schedule.missed_connections(schedules, flights)) == [(7, 2, 1, 0, 0.0)]
    assert rows_of_spark(schedule.missed_connections(schedules, flights.where("source_file = 'a.csv'"))) == [(7, 2, 1, 1, 1.0)]
    assert rows_of_spark(schedule.missed_connections(schedules, flights.limit(0))) == []


def test_connections_shuffle_plans_and_records_once(spark, odd):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = _plan(fq.missed_connections(spark, odd[0]))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    steps = re.findall(r"^\(\d+\) (Scan parquet|Exchange|ReusedExchange)", plan, re.M)
    assert steps.count("Scan parquet") == 2 and steps.count("ReusedExchange") == 2


def test_moments_and_spans_meet_once(spark):
    rng = random.Random(1)
    moments = [(rng.randrange(2), rng.randrange(-500, 500)) for _ in range(300)]
    spans = [(rng.randrange(2), s, s + rng.randrange(-5, 200)) for s in (rng.randrange(-500, 500) for _ in range(200))]
    a = spark.createDataFrame(moments, "hub int, at int")
    b = spark.createDataFrame(spans, "hub int, low int, high int")
    expected = [(h, t, low, high) for h, t in moments for g, low, high in spans if h == g and low <= t <= high]
    for slot in (7, 1000):
        got = schedule.join_within(a, b, ["hub"], "at", "low", "high", slot).select("hub", "at", "low", "high")
        assert_same_rows(rows_of_spark(got), expected)


def test_schedule_reconciliation(spark, odd):
    folder, plans, records = odd
    planned, counts = {key(p, PLANNED) for p in plans}, defaultdict(int)
    for r in records:
        counts[key(r, PLANNED)] += 1
    expected = [(*k, "missing", 0) for k in planned - set(counts)]
    expected += [(*k, "incomplete" if None in k else "unplanned", n) for k, n in counts.items() if k not in planned]
    assert {r[5] for r in expected} == {"missing", "incomplete", "unplanned"}
    assert_same_rows(rows_of_spark(fq.schedule_reconciliation(spark, folder)), expected)


def test_route_service_periods(spark, odd):
    folder, _, records = odd
    days = defaultdict(lambda: defaultdict(int))
    for r in records:
        route = key(r, ("op_carrier_airline_id", "origin_airport_id", "dest_airport_id"))
        if None not in route and not whole(r["cancelled"]):
            days[route][r["fl_date"].date()] += 1
    expected = []
    for route, flown in days.items():
        periods = []
        for day in sorted(flown):
            if not periods or (day - periods[-1][-1]).days > 30:
                periods.append([])
            periods[-1].append(day)
        expected += [(*route, i, p[0], p[-1], len(p), sum(flown[d] for d in p)) for i, p in enumerate(periods, 1)]
    assert max(r[3] for r in expected) > 2
    assert_same_rows(rows_of_spark(fq.route_service_periods(spark, folder)), expected)


def test_published_figures_restatement(spark, odd):
    folder, _, records = odd
    states = []
    for early in (True, False):
        known = []
        for r in records:
            month = r["fl_date"].replace(day=1)
            if not early or r["loaded_at"] <= (month + datetime.timedelta(32)).replace(day=1) + datetime.timedelta(14):
                known.append(r)
        states.append(latest(known, FLIGHT, ("cancelled", "dep_delay")))
    figures = defaultdict(lambda: [[], []])
    for which, state in enumerate(states):
        for (date, carrier, *_), r in state.items():
            late = figures[date.date().replace(day=1), carrier][which]
            if not whole(r["cancelled"]):
                late.append((whole(r["dep_delay"]) or 0) > 0)
    expected = []
    for group, (first, last) in figures.items():
        a, b = (sum(x) / len(x) if x else None for x in (first, last))
        expected.append((*group, len(first), a, len(last), b, None if a is None or b is None else b - a))
    assert_same_rows(rows_of_spark(fq.published_figures_restatement(spark, folder)), _normal(expected))


def test_measures_that_need_the_plan(spark, odd):
    folder, plans, records = odd
    plan = {key(p, PLANNED): p for p in plans}
    hours, miles = defaultdict(list), defaultdict(list)
    for r in records:
        if whole(r["cancelled"]):
            continue
        p = plan.get(key(r, PLANNED), {"crs_dep_time": None, "distance": None})
        hour = None if p["crs_dep_time"] is None else p["crs_dep_time"] // 100
        hours[r["origin_airport_id"], hour].append(whole(r["dep_delay"]))
        if whole(r["arr_delay"]) is not None and p["distance"] is not None:
            miles[r["op_carrier_airline_id"]].append((p["distance"], max(whole(r["arr_delay"]), 0)))
    expected = []
    for group, delays in hours.items():
        known = [max(d, 0) for d in delays if d is not None]
        mean = sum(known) / len(known) if known else None
        expected.append((*group, len(delays), sum((d or 0) > 0 for d in delays) / len(delays), mean))
    assert_same_rows(rows_of_spark(fq.departure_hour_punctuality(spark, folder)), _normal(expected))
    expected = []
    for carrier, flown in miles.items():
        distance, late = (sum(x) for x in zip(*flown))
        expected.append((carrier, len(flown), distance, late, late / distance if distance else None))
    assert_same_rows(rows_of_spark(fq.delay_per_mile_by_airline(spark, folder)), _normal(expected))


def test_stored_buckets_join_without_a_shuffle(spark, odd):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            fq.departure_hour_punctuality(spark, odd[0]).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    above, join, below = text.getvalue().partition("SortMergeJoin")
    assert join and above.count("Exchange") == 1 and "Exchange" not in below
