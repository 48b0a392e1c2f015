"""Flights as later deliveries correct them: which record of a flight counts, and what corrections change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardyjet.functions.measures import is_flown, late_departure, whole_minutes
from tardyjet.operators.grouping import dealt_by

# What a delivered flight is known by, and with its destination what it has in common with its plan.
FLIGHT_KEY = ["fl_date", "op_carrier_airline_id", "op_carrier_fl_num", "origin_airport_id"]
PLAN_KEY = [*FLIGHT_KEY, "dest_airport_id"]


def all_present(columns: Sequence[str]) -> Column:
    """True for rows in which none of the columns is null."""
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return present


def precedence(values: Sequence[str]) -> Column:
    """A struct whose greatest value is the record that counts: the last to land, then by file and ``values``.

    In each place null is lowest and NaN highest, so the choice doesn't depend on the order of rows.
    """
    return F.struct("loaded_at", "source_file", *values)


def latest_records(flights: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``keys`` and ``values`` of the record that counts for each key; rows with a null in the key are left out.

    Few records are superseded, so they are dealt to tasks by key before they are compared.
    """
    latest = dealt_by(flights.where(all_present(keys)), *keys).groupBy(*keys).agg(F.max(precedence(values)).alias("latest"))
    return latest.select(*keys, *[f"latest.{v}" for v in values])


def published_figures_restatement(flights: DataFrame, grace_days: int = 14) -> DataFrame:
    """Each carrier's monthly late-departure share as first published and after all corrections.

    What had landed ``grace_days`` after the month's end (midnight UTC) was published. Both states of a
    flight come from one aggregation: its record among those that were there by then, and among all.
    """
    month = F.trunc(F.col("fl_date").cast("date"), "month")
    closes = (F.unix_date(F.add_months(month, 1)).cast("long") + grace_days) * 86_400_000_000
    record = precedence(["cancelled", "dep_delay"])
    states = (
        dealt_by(flights.where(all_present(FLIGHT_KEY)), *FLIGHT_KEY)
        .withColumn("Month", month)
        .groupBy("Month", *FLIGHT_KEY)
        .agg(F.max(F.when(F.unix_micros("loaded_at") <= closes, record)).alias("Published"), F.max(record).alias("Revised"))
    )
    figures = []
    for state in ("Published", "Revised"):
        flown = F.col(state).isNotNull() & is_flown(f"{state}.cancelled")
        figures.append(F.count_if(flown).alias(f"{state}Flights"))
        figures.append(F.avg(F.when(flown, late_departure(whole_minutes(f"{state}.dep_delay")))).alias(f"{state}LateShare"))
    return (
        states.groupBy("Month", F.col("op_carrier_airline_id").alias("OP_CARRIER_AIRLINE_ID"))
        .agg(*figures)
        .withColumn("Change", F.col("RevisedLateShare") - F.col("PublishedLateShare"))
    )
