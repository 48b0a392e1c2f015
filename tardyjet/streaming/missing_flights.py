"""Planned flights whose record is overdue, found by watching two streams: the schedule and the records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardyjet.operators.corrections import PLAN_KEY, all_present
from tardyjet.operators.grouping import dealt_by
from tardyjet.sources import store
from tardyjet.streaming.jobs import run_stream

_KEY_DDL = "fl_date timestamp_ntz, op_carrier_airline_id bigint, op_carrier_fl_num int, origin_airport_id bigint, dest_airport_id bigint"
_REPORT_DDL = f"{_KEY_DDL}, DueBy timestamp, due_on date"
_ARRIVAL_DDL = f"{_KEY_DDL}, loaded_at timestamp, planned boolean"
_DAY_MICROS = 86_400_000_000


def overdue_flights(arrivals: DataFrame, lateness_days: int = 45) -> DataFrame:
    """Distinct planned flights without a record ``lateness_days`` days after the end of their day (UTC).

    ``arrivals`` holds plans and records together, told apart by ``planned``. They are grouped by the
    columns that name a flight, so that none meets another; a null in a record matches nothing.
    """
    due = F.timestamp_micros((_day() + 1 + lateness_days) * _DAY_MICROS)
    flights = (
        dealt_by(arrivals.where(F.col("planned") | all_present(PLAN_KEY)), *PLAN_KEY)
        .groupBy(*PLAN_KEY)
        .agg(F.max("planned").alias("planned"), F.min("loaded_at").alias("landed"))
        .withColumn("DueBy", due)
    )
    return flights.where(F.col("planned") & F.coalesce(F.col("landed") > F.col("DueBy"), F.lit(True))).select(*PLAN_KEY, "DueBy")


def streaming_missing_flights(
    schedule: DataFrame, flights: DataFrame, table: str, checkpoint: str, lateness_days: int = 45, until_done: bool = True
) -> StreamingQuery:
    """Appends each overdue flight to ``table`` once, as soon as the records' landing times show it is overdue.

    Records must come in the order in which they landed; plans may come at any time. What has arrived is kept
    next to ``table``, not in memory, and each batch reads the days that have fallen due since the one before
    and those for which it brought late plans. A flight that the schedule lists twice is reported once, and a
    replayed batch adds nothing.
    """
    arrived, progress = f"{table}-arrivals", f"{table}-progress"

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store.append_parquet(batch, arrived)
        before = _newest(spark, progress)
        checked = None if before is None else _last_due_day(before, lateness_days)
        late = F.col("planned") & (_day() <= F.lit(checked).cast("long"))
        landed, late_days = batch.agg(F.unix_micros(F.max("loaded_at")), F.collect_set(F.when(late, _day()))).first()
        newest = max((n for n in (before, landed) if n is not None), default=None)
        if newest is None:
            return
        fallen_due = F.col("fl_date") < _midnight(_last_due_day(newest, lateness_days) + 1)
        if checked is not None:
            fallen_due = fallen_due & ((F.col("fl_date") >= _midnight(checked + 1)) | _day().isin(late_days))
        overdue = overdue_flights(spark.read.schema(_ARRIVAL_DDL).parquet(arrived).where(fallen_due), lateness_days)
        if store.path_exists(spark, table):
            known = _reports(spark, table).where(fallen_due)
            overdue = overdue.join(known, [overdue[c].eqNullSafe(known[c]) for c in PLAN_KEY], "left_anti")
        # few files for each day
        overdue = overdue.withColumn("due_on", F.to_date("DueBy")).hint("rebalance", "due_on")
        overdue.write.mode("append").partitionBy("due_on").parquet(table)
        # only now: a batch that was stopped earlier looks at the same days again
        store.append_parquet(spark.range(1).select(F.lit(newest).alias("newest")), progress)

    plans = schedule.select(*PLAN_KEY, F.lit(None).cast("timestamp").alias("loaded_at"), F.lit(True).alias("planned"))
    records = flights.select(*PLAN_KEY, "loaded_at", F.lit(False).alias("planned"))
    both = plans.unionByName(records)
    return run_stream(both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(report), until_done)


def _day() -> Column:
    """Days from 1970 to the flight's."""
    return F.unix_date(F.col("fl_date").cast("date")).cast("long")


def _midnight(day: int) -> Column:
    return F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz")


def _last_due_day(newest: int, lateness_days: int) -> int:
    """The last day whose flights were due before ``newest``, a time in microseconds."""
    return -(-newest // _DAY_MICROS) - 2 - lateness_days


def _newest(spark: SparkSession, progress: str) -> int | None:
    """The newest landing time up to which flights have been reported."""
    if not store.path_exists(spark, progress):
        return None
    return spark.read.schema("newest bigint").parquet(progress).agg(F.max("newest")).first()[0]


def _reports(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(_REPORT_DDL).parquet(table)


def read_missing_flights(spark: SparkSession, table: str) -> DataFrame:
    """The flights reported so far."""
    return _reports(spark, table).drop("due_on")
