"""The overdue flight reports against a plain-Python reading, with many batches and a restart."""

import datetime
import os
import random
import tempfile

from plain_flights import PLANNED
from table_rows import assert_same_rows, rows_of_spark
from tardyjet.streaming.jobs import read_flight_stream
from tardyjet.streaming.missing_flights import read_missing_flights, streaming_missing_flights

KIND = "fl_date timestamp_ntz, op_carrier_airline_id long, op_carrier_fl_num int, origin_airport_id long, dest_airport_id long"
DAY = datetime.timedelta(days=1)


def _made_up(rng):
    """Invented plans, some listed twice, and records that land in time, too late or never."""
    plans = [(datetime.datetime(2026, 1, 1) + rng.randrange(60) * DAY, rng.randrange(3), i, 5, 6) for i in range(300)]
    plans = sorted(plans + plans[:20])
    records = []
    for plan in sorted(set(plans)):
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            records.append((*plan, plan[0] + rng.choice([3, 20, 35, 90]) * DAY + datetime.timedelta(seconds=rng.randrange(9))))
    records += [(plan[0], None, plan[2], 5, 6, plan[0] + 5 * DAY) for plan in plans[:9]]
    return plans, sorted(records, key=lambda r: r[-1])


def _overdue(plans, records, lateness_days):
    newest, landed = max(r[-1] for r in records), {}
    for *flight, at in records:
        landed[tuple(flight)] = min(at, landed.get(tuple(flight), at))
    due = {p: p[0] + (1 + lateness_days) * DAY for p in plans}
    return [(*p, at) for p, at in due.items() if at < newest and not (p in landed and landed[p] <= at)]


def test_reports_each_overdue_flight_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plans, records = _made_up(random.Random(2))
    planned, landed = [], []

    def arrive(part, parts):
        """The next part of both tables, in the order in which they come."""
        for rows, seen, name, kind in (
            (plans, planned, "flight_schedule", KIND),
            (records, landed, "flight_records", f"{KIND}, loaded_at timestamp"),
        ):
            new = rows[len(rows) * part // parts : len(rows) * (part + 1) // parts]
            seen += new
            spark.createDataFrame(new, kind).coalesce(1).write.parquet(os.path.join(work, f"{name}_{part}.parquet"))

    def watch():
        streams = (read_flight_stream(spark, work, f"{name}*.parquet", 1) for name in ("flight_schedule", "flight_records"))
        streaming_missing_flights(*streams, f"{work}/reports", f"{work}/progress", lateness_days=25)
        return rows_of_spark(read_missing_flights(spark, f"{work}/reports"))

    arrive(0, 4)
    arrive(1, 4)
    first = _overdue(planned, landed, 25)
    assert 0 < len(first)
    assert_same_rows(watch(), first)
    assert_same_rows(watch(), first)
    arrive(2, 4)
    arrive(3, 4)
    last = _overdue(plans, records, 25)
    assert set(first) < set(last) and len(PLANNED) == 5
    assert_same_rows(watch(), last)


def test_a_plan_that_comes_after_its_flight_was_due_is_reported(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = datetime.datetime(2026, 1, 1)
    flown, lost, tardy = ((day, 1, number, 5, 6) for number in (1, 2, 3))

    def watch(part, plans, records):
        """Both tables grow by the given rows, invented for this test."""
        spark.createDataFrame(plans, KIND).write.parquet(f"{work}/flight_schedule_{part}.parquet")
        spark.createDataFrame(records, f"{KIND}, loaded_at timestamp").write.parquet(f"{work}/flight_records_{part}.parquet")
        streams = (read_flight_stream(spark, work, f"{name}*.parquet") for name in ("flight_schedule", "flight_records"))
        streaming_missing_flights(*streams, f"{work}/reports", f"{work}/progress", lateness_days=25)
        return rows_of_spark(read_missing_flights(spark, f"{work}/reports"))

    due = day + 26 * DAY
    # the newest record without a destination counts for the time, though it is no planned flight's
    first = watch(0, [lost], [(*flown, day + DAY), (*tardy, due + DAY), (day, 1, 4, 5, None, due + 2 * DAY)])
    assert_same_rows(first, [(*lost, due)])
    assert_same_rows(watch(1, [flown, lost, tardy], []), [(*lost, due), (*tardy, due)])


def test_reports_of_a_day_are_in_few_files(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = datetime.datetime(2026, 1, 1)
    spark.createDataFrame([(day, 1, number, 5, 6) for number in range(500)], KIND).write.parquet(f"{work}/flight_schedule.parquet")
    record = [(day + 60 * DAY, 1, 1, 5, 6, day + 90 * DAY)]
    spark.createDataFrame(record, f"{KIND}, loaded_at timestamp").write.parquet(f"{work}/flight_records.parquet")
    streams = (read_flight_stream(spark, work, f"{name}*.parquet") for name in ("flight_schedule", "flight_records"))
    streaming_missing_flights(*streams, f"{work}/reports", f"{work}/progress")
    reports = read_missing_flights(spark, f"{work}/reports")
    assert reports.count() == 500 and len(reports.inputFiles()) == 1
