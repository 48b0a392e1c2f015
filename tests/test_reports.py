"""Report lines and rankings: exact two-decimal text, null handling, ties and top-k."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from tardyjet.functions.report import two_decimals
from tardyjet.operators import metrics, quality, rankings, reports
from tardyjet.sources import tables


def _half_up(x):
    return str(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_two_decimals_rounds_half_up_from_binary_value(spark):
    values = [0.125, 1.005, 2.675, 0.0, 0.005, 0.015, 12.235294117647058, 100.0, 72.0, 61.5, 1e-9, 33.333333333333336]
    values += [k / n * 100 for n in range(1, 60) for k in range(n + 1)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.x: r.s for r in df.select("x", two_decimals("x").alias("s")).collect()}
    assert got[0.125] == "0.13" and got[1.005] == "1.00"
    assert all(got[v] == _half_up(v) for v in values)
    assert df.select(two_decimals(F.lit(None).cast("double"))).first()[0] is None


def _flights(spark, rows):
    return spark.createDataFrame(
        rows,
        "FL_DATE timestamp_ntz, OP_CARRIER_AIRLINE_ID bigint, AirlineDesc string, OP_CARRIER_FL_NUM int, "
        "ORIGIN_AIRPORT_ID bigint, OriginAirportDesc string, DEST_AIRPORT_ID bigint, DestAirportDesc string, "
        "DEST_CITY_NAME string, DepartureDelay int, ArrivalDelay int, IsCancelled boolean",
    )


def test_only_flown_departures_after_schedule_are_late(spark):
    # made up: one carrier early, one late, one on time once and cancelled once
    import datetime as dt

    def row(carrier, delay, cancelled=False):
        return (dt.datetime(2026, 8, 8), ord(carrier), carrier, 5, 1, "West Pier", 2, "East Pier", "East", delay, delay, cancelled)

    flights = _flights(spark, [row("E", -7), row("L", 1), row("L", 90), row("T", 0), row("T", None, True)])
    shares = {r.AirlineDesc: r.DeparturesWithDelayPerc for r in metrics.delay_rate_by_airline(metrics.exclude_cancelled(flights)).collect()}
    assert shares == {"E": 0.0, "L": 1.0, "T": 0.0}
    worst = rankings.worst_airline_airport_pairs(flights, 1).first()
    assert (worst.AirlineDesc, worst.AvgDelayTime) == ("L", 45.5)
    assert metrics.flights_to_city_by_airline(flights, "West").count() == 0


def test_null_rules(spark):
    # Made-up flights exercising the null policies: unknown flag flies, null delay is on time,
    # null arrival is skipped and an all-null group has a null mean.
    import datetime as dt

    d = dt.datetime(2026, 1, 1)
    rows = [
        (d, 1, "A", 7, 1, "o", 2, "New York, NY: X", "c", 5, 10, None),
        (d, 1, "A", 7, 1, "o", 2, "New York, NY: X", "c", 0, -4, False),
        (d, 1, "A", None, 1, "o", 2, "New York, NY: X", "c", -3, None, False),
        (d, 1, "A", 8, 1, "o", 2, "New York, NY: X", "c", None, None, True),
        (d, 1, "A", 9, 1, "o", 2, "New York, NY: X", "c", None, None, None),
        (d, 2, "A", 1, 1, "o", 3, None, "c", 1, None, False),
        (d, None, None, 1, 1, "o", 3, "new york", "c", 1, None, False),
    ]
    flights = _flights(spark, rows)
    shares = {(r.OP_CARRIER_AIRLINE_ID, r.AirlineDesc): r.DeparturesWithDelayPerc
              for r in metrics.airline_delay_shares(flights).collect()}
    assert shares[(1, "A")] == 0.25 and shares[(2, "A")] == 1.0 and shares[(None, None)] == 1.0
    counts = {r.AirlineDesc: r.FlightsCount for r in metrics.flights_to_city_by_airline(flights).collect()}
    assert counts == {"A": 3}
    means = {(r.AirlineDesc, r.DestAirportDesc): r.AvgDelayTime for r in metrics.arrival_delay_by_airline_airport(flights).collect()}
    assert means[("A", "New York, NY: X")] == 5.0 and means[("A", None)] is None
    lines = {r.Line for r in reports.report_lines(flights, "New York").collect()}
    assert "null: 100.00% delays" in lines and None in lines


def test_ties_break_by_name(spark):
    # Made-up carriers with equal shares: the first three by name win.
    import datetime as dt

    d = dt.datetime(2026, 1, 1)
    rows = [(d, i, name, 1, 1, "o", 2, "d", "c", 5, 5, False) for i, name in enumerate(["D", "B", "A", "C"])]
    top = rankings.top_punctual_airlines(_flights(spark, rows), 3).collect()
    assert [(r.Rank, r.AirlineDesc) for r in top] == [(1, "A"), (2, "B"), (3, "C")]


def test_validation_splits_flights_into_failing_and_passing(spark, sf001):
    flights, carriers, airports = tables.read_flights(spark, sf001), tables.read_carriers(spark, sf001), tables.read_airports(spark, sf001)
    failing = quality.flight_record_validation(flights, carriers, airports).drop("Reasons")
    passing = quality.passing_flights(flights, carriers, airports)
    assert passing.count() > 0 and failing.count() > 0
    both = passing.unionByName(failing)
    raw = flights.select(*both.columns)
    assert both.exceptAll(raw).isEmpty() and raw.exceptAll(both).isEmpty()
