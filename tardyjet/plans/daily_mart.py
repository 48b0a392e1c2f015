"""Stored daily punctuality per carrier that takes back what a corrected flight counted before.

The mart is a folder of loads. Each load holds what its deliveries changed: the flight versions that
became current, with the difference that each made to its day, and these differences summed per day
and carrier. The mart's figures are the sums over all loads, so a correction is a small load of its own
and nothing that was stored before is rewritten.

A load is written aside and moved in by one rename, together with the names of its deliveries. A job that
stops earlier leaves the mart as it was, and one that runs again finds nothing left to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardyjet.functions.measures import arrival_lateness, is_flown, whole_minutes
from tardyjet.operators.corrections import FLIGHT_KEY, all_present, precedence
from tardyjet.operators.grouping import dealt_by
from tardyjet.operators.quality import DEALT_COLUMNS, RAW_COLUMNS
from tardyjet.plans.stores import MONTH, RAW_SCHEMA_DDL, delivered_files
from tardyjet.sources import store

# What is counted, as stored and as reported.
FIGURES = {
    "n_flights": "Flights",
    "n_cancelled": "Cancelled",
    "n_late_departures": "LateDepartures",
    "lateness_minutes": "LatenessMinutes",
}
_MEASURES = ["cancelled", "dep_delay", "arr_delay"]
_VERSION = [*FLIGHT_KEY, "loaded_at", "source_file", *_MEASURES]

_FIGURES_DDL = ", ".join(f"{c} bigint" for c in FIGURES)
_PARTS = {
    "versions": "fl_date timestamp_ntz, op_carrier_airline_id bigint, op_carrier_fl_num int, origin_airport_id bigint, "
    f"loaded_at timestamp, source_file string, cancelled double, dep_delay double, arr_delay double, {_FIGURES_DDL}",
    "incomplete": f"{RAW_SCHEMA_DDL}, {_FIGURES_DDL}",
    "daily": f"fl_date timestamp_ntz, op_carrier_airline_id bigint, {_FIGURES_DDL}",
    "deliveries": "source_file string",
}


def _read(spark: SparkSession, path: str, part: str, months: list | None = None) -> DataFrame:
    """One part of all loads; only its files are read, and with ``months`` only these months'."""
    schema = _PARTS[part]
    if not store.table_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, part string, {MONTH} date").parquet(path).where(F.col("part") == part)
    return (df if months is None else df.where(F.col(MONTH).isin(months))).drop("load", "part", MONTH)


def read_daily_mart(spark: SparkSession, path: str) -> DataFrame:
    """One row per flight date and carrier with its current figures."""
    sums = _read(spark, path, "daily").groupBy(
        F.col("fl_date").alias("FL_DATE"), F.col("op_carrier_airline_id").alias("OP_CARRIER_AIRLINE_ID")
    )
    return sums.agg(*[F.sum(c).alias(name) for c, name in FIGURES.items()])


def _counts(record: str) -> dict[str, Column]:
    """What a record adds to its day; nothing if there is none."""
    there, flown = F.col(record).isNotNull(), is_flown(f"{record}.cancelled")
    lateness = F.coalesce(arrival_lateness(whole_minutes(f"{record}.arr_delay")), F.lit(0))
    amounts = {
        "n_flights": F.lit(1),
        "n_cancelled": (~flown).cast("int"),
        "n_late_departures": (flown & F.coalesce(whole_minutes(f"{record}.dep_delay") > 0, F.lit(False))).cast("int"),
        "lateness_minutes": F.when(flown, lateness).otherwise(0),
    }
    return {name: F.when(there, amount).otherwise(0).cast("long") for name, amount in amounts.items()}


def _new_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Versions that replace the stored one of their flight, and by how much they change its day."""
    record = precedence(_MEASURES)
    rows = incoming.where(all_present(FLIGHT_KEY)).select(*_VERSION, F.lit(True).alias("new"))
    rows = rows.unionByName(stored.select(*_VERSION, F.lit(False).alias("new")))
    flights = dealt_by(rows, *FLIGHT_KEY).groupBy(*FLIGHT_KEY).agg(F.max(F.when(F.col("new"), record)).alias("now"), F.max(F.when(~F.col("new"), record)).alias("before"))
    changed = flights.where(F.col("now").isNotNull() & (F.col("before").isNull() | (F.col("now") > F.col("before"))))
    now, before = _counts("now"), _counts("before")
    return changed.select(*FLIGHT_KEY, "now.*", *[(now[c] - before[c]).alias(c) for c in FIGURES])


def _new_incomplete(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows with a null in the flight's key that aren't stored yet; they are never corrected."""
    rows = incoming.where(~all_present(FLIGHT_KEY)).select(*RAW_COLUMNS, F.lit(False).alias("known"))
    rows = rows.unionByName(stored.select(*RAW_COLUMNS, F.lit(True).alias("known")))
    new = dealt_by(rows, *DEALT_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.max("known").alias("known")).where("not known").withColumn("row", F.struct(*_MEASURES))
    return new.select(*RAW_COLUMNS, *[amount.alias(c) for c, amount in _counts("row").items()])


def _write_load(spark: SparkSession, folder: str, versions: DataFrame, incomplete: DataFrame, deliveries: DataFrame) -> None:
    month = F.trunc(F.col("fl_date").cast("date"), "month")

    def write(part: str, rows: DataFrame) -> DataFrame:
        rows.write.partitionBy(MONTH).parquet(f"{folder}/part={part}")
        return spark.read.schema(_PARTS[part]).parquet(f"{folder}/part={part}")

    changes = [
        write(part, rows.withColumn(MONTH, month)).select("fl_date", "op_carrier_airline_id", *FIGURES)
        for part, rows in (("versions", versions), ("incomplete", incomplete))
    ]
    daily = changes[0].unionByName(changes[1]).groupBy("fl_date", "op_carrier_airline_id").agg(*[F.sum(c).alias(c) for c in FIGURES])
    write("daily", daily.withColumn(MONTH, month))
    write("deliveries", deliveries.withColumn(MONTH, F.lit(None).cast("date")))


def update_daily_mart(spark: SparkSession, delivered: DataFrame, path: str) -> None:
    """Adds the deliveries in ``delivered`` (raw flight rows) to the mart at ``path``.

    Only versions of the months that they touch are read. Deliveries may come in any order; one that the
    mart knows already changes nothing.
    """
    known = _read(spark, path, "deliveries").distinct()
    waiting = delivered.join(known, "source_file", "left_anti")
    months = [r[0] for r in waiting.select(F.trunc(F.col("fl_date").cast("date"), "month")).distinct().collect()]
    if not months:
        return
    versions = _new_versions(waiting, _read(spark, path, "versions", months))
    incomplete = _new_incomplete(waiting, _read(spark, path, "incomplete", months))
    load = f"load={uuid.uuid4().hex}"
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    _write_load(spark, f"{staging}/{load}", versions, incomplete, waiting.select("source_file").distinct())
    store.move_partitions(spark, staging, path)
    store.delete_own(spark, staging)


def load_waiting_deliveries(spark: SparkSession, flights: DataFrame, path: str, at_once: int = 12) -> None:
    """Brings the mart up to date with every delivery in ``flights``, in landing order, some files at a time."""
    known = {r.source_file for r in _read(spark, path, "deliveries").distinct().collect()}
    waiting = [name for name in delivered_files(flights) if name not in known]
    for i in range(0, len(waiting), at_once):
        update_daily_mart(spark, flights.where(F.col("source_file").isin(waiting[i : i + at_once])), path)


def compact_daily_mart(spark: SparkSession, path: str) -> None:
    """Merges all loads into one that holds only current versions; the figures stay as they are."""
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    versions, incomplete = (_read(spark, path, part) for part in ("versions", "incomplete"))
    nothing = spark.createDataFrame([], _PARTS["versions"])
    _write_load(
        spark,
        f"{staging}/load={uuid.uuid4().hex}",
        _new_versions(versions, nothing),
        incomplete,
        _read(spark, path, "deliveries").distinct(),
    )
    store.swap_in(spark, staging, path)
