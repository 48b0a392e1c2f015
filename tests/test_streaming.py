"""Streaming jobs end with the same rows as their batch counterparts, and survive restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from table_rows import assert_same_rows, duck_rows, rows_of_spark
from pyspark.sql import functions as F

from tardyjet.plans import folder_queries as fq
from tardyjet.sources import tables
from tardyjet.streaming import jobs as streams


def test_enrichment_stream_equals_batch(spark, sf001):
    assert_same_rows(rows_of_spark(fq.streaming_flight_enrichment(spark, sf001)), rows_of_spark(fq.flight_enrichment(spark, sf001)))


def test_dedup_stream_keeps_each_distinct_row_once(spark, sf001):
    got = rows_of_spark(fq.streaming_dedup(spark, sf001))
    assert_same_rows(got, rows_of_spark(tables.read_flights(spark, sf001).distinct()))


def test_running_delay_rate_equals_batch(spark, sf001):
    got = rows_of_spark(fq.streaming_airline_delay_rate(spark, sf001))
    expected = duck_rows(sf001, """
        SELECT op_carrier_airline_id, COUNT(*)::BIGINT,
               COUNT(CASE WHEN TRY_CAST(trunc(dep_delay) AS INTEGER) > 0 AND NOT isnan(dep_delay) THEN 1 END)::BIGINT,
               COUNT(CASE WHEN TRY_CAST(trunc(dep_delay) AS INTEGER) > 0 AND NOT isnan(dep_delay) THEN 1 END)::DOUBLE / COUNT(*)
        FROM flight_records WHERE cancelled IS NULL OR isnan(cancelled) OR abs(cancelled) < 1
        GROUP BY 1""")
    assert_same_rows(got, expected)


def test_daily_counts_equal_batch(spark, sf001):
    got = rows_of_spark(fq.streaming_daily_counts(spark, sf001))
    expected = duck_rows(sf001, """
        WITH r AS (
          SELECT fl_date, epoch_us(loaded_at) <= epoch_us(CAST(fl_date AS TIMESTAMP)) + 46 * 86400000000 AS in_time,
                 CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) >= 1 END AS c
          FROM flight_records)
        SELECT fl_date, COUNT(CASE WHEN in_time THEN 1 END)::BIGINT, COUNT(CASE WHEN in_time AND c THEN 1 END)::BIGINT,
               COUNT(CASE WHEN NOT in_time THEN 1 END)::BIGINT
        FROM r GROUP BY 1""")
    assert_same_rows(got, expected)


def test_daily_counts_close_each_day_once_and_count_late_rows(spark):
    # Made-up landings: day 1 has two timely rows; later a row for day 20 lands after day 1
    # has closed (45 days of lateness), then a late row for day 1 arrives.
    import datetime as dt

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    schema = (
        "fl_date timestamp_ntz, op_carrier_airline_id bigint, op_carrier_fl_num int, origin_airport_id bigint, "
        "dest_airport_id bigint, dest_city_name string, dep_delay double, arr_delay double, cancelled double, "
        "source_file string, loaded_at timestamp"
    )
    day1, day20 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 20)
    utc = dt.timezone.utc

    def row(day, cancelled, loaded):
        return (day, 1, 1, 10, 11, "X, Y", 1.0, 1.0, cancelled, "f.csv", loaded)

    batches = [
        [row(day1, 0.0, dt.datetime(2026, 1, 5, tzinfo=utc)), row(day1, 1.0, dt.datetime(2026, 1, 6, tzinfo=utc))],
        [row(day20, 0.0, dt.datetime(2026, 2, 20, tzinfo=utc))],
        [row(day1, 0.0, dt.datetime(2026, 3, 1, tzinfo=utc))],
    ]
    table, closed, checkpoint = (os.path.join(work, p) for p in ("table", "closed", "checkpoint"))
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(work, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(work, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(work, f"part{i}", src), os.path.join(landing, f"flight_records-{i}.parquet"))
        streams.streaming_daily_counts(streams.read_flight_stream(spark, landing), table, closed, checkpoint)
        if i == 0:
            assert not os.path.exists(closed) or spark.read.parquet(closed).count() == 0
    final = {r.FL_DATE: (r.Flights, r.Cancelled, r.DroppedLate) for r in spark.read.parquet(table).collect()}
    assert final == {day1: (2, 1, 1), day20: (1, 0, 0)}
    closed_days = [r.FL_DATE for r in spark.read.parquet(closed).collect()]
    assert closed_days == [day1]


def test_dedup_keeps_rows_that_land_out_of_order_in_a_folder_of_files(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/flight_records.parquet").repartition(3)
    rows.orderBy(F.desc("loaded_at")).write.parquet(str(tmp_path / "flight_records.parquet"))
    sink = str(tmp_path / "sink")
    stream = streams.read_flight_stream(spark, str(tmp_path), max_files_per_trigger=1)
    streams.streaming_dedup(stream, sink, str(tmp_path / "progress"))
    assert spark.read.parquet(sink).count() == rows.distinct().count()
