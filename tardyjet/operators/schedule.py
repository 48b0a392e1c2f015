"""The published schedule next to what was flown: gaps in either, connections, and measures that need the plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardyjet.functions.measures import arrival_lateness, cancelled_flag, is_flown, late_departure, whole_minutes
from tardyjet.operators.corrections import PLAN_KEY, all_present, latest_records
from tardyjet.operators.grouping import dealt_by, ratio


def clock_minutes(reading: str | Column) -> Column:
    """Minutes since midnight of a clock reading hhmm: 5 is 00:05, 1545 is 15:45."""
    c = F.col(reading) if isinstance(reading, str) else reading
    return F.floor(c / 100) * 60 + c % 100


def schedule_reconciliation(schedule: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights that are only in the schedule or only in the records, with their number of records.

    Both tables are grouped together by the five columns that name a flight. Groups take null for equal
    to null, and no flight meets another.
    """
    planned = schedule.select(*PLAN_KEY, F.lit(True).alias("planned"), F.lit(0).alias("record"))
    recorded = flights.select(*PLAN_KEY, F.lit(False).alias("planned"), F.lit(1).alias("record"))
    both = dealt_by(planned.unionByName(recorded), *PLAN_KEY).groupBy(*PLAN_KEY)
    both = both.agg(F.max("planned").alias("planned"), F.sum("record").alias("Records"))
    status = F.when(F.col("planned"), "missing").when(all_present(PLAN_KEY), "unplanned").otherwise("incomplete")
    return both.where(F.col("planned") == (F.col("Records") == 0)).select(*PLAN_KEY, status.alias("Status"), "Records")


def join_within(
    moments: DataFrame, spans: DataFrame, on: Sequence[str], at: str, start: str | Column, end: str | Column, slot: int
) -> DataFrame:
    """Pairs of rows equal in ``on`` where ``at`` of ``moments`` lies from ``start`` to ``end`` of ``spans``.

    Time is divided into slots of ``slot`` units. A span is dealt to each slot that it touches and a moment
    to its own, so rows meet only if they are close in time, and a busy key spreads over as many tasks as
    it has slots. Choose ``slot`` at least as long as most spans. Each pair comes once. ``start`` and ``end``
    can be worked out from columns of ``spans``; then only these are shuffled.
    """
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    moments = moments.withColumn("slot", F.floor(F.col(at) / slot))
    slots = F.sequence(F.floor(start / slot), F.floor(end / slot))
    spans = spans.where(start <= end).withColumn("slot", F.explode(slots))
    return moments.join(spans, [*on, "slot"]).where(F.col(at).between(start, end)).drop("slot")


def missed_connections(
    schedule: DataFrame, flights: DataFrame, min_transfer: int = 45, max_transfer: int = 180, needed: int = 30
) -> DataFrame:
    """Planned connections between a carrier's flights at each airport, and how many of them were missed.

    Two flights connect if the second is planned to leave ``min_transfer`` to ``max_transfer`` minutes after
    the first arrives and doesn't go back to where the first came from. The connection is missed if either
    is cancelled or fewer than ``needed`` minutes remained. Flights without a plan, a planned time or a
    record are left out; of several records the latest counts.
    """
    measures = ["cancelled", "dep_delay", "arr_delay"]
    plans = schedule.where("crs_dep_time is not null and crs_elapsed_time is not null")
    # dealt like the records, so that neither side of the join is shuffled again
    plans = dealt_by(plans, *PLAN_KEY).distinct()
    known = plans.join(latest_records(flights, PLAN_KEY, measures), PLAN_KEY)
    departs = F.unix_date(F.col("fl_date").cast("date")) * 1440 + clock_minutes("crs_dep_time")
    known = known.select(
        F.col("op_carrier_airline_id").alias("OP_CARRIER_AIRLINE_ID"),
        "origin_airport_id",
        "dest_airport_id",
        departs.cast("double").alias("departs"),
        (departs + F.col("crs_elapsed_time")).cast("double").alias("arrives"),
        F.coalesce(cancelled_flag("cancelled"), F.lit(False)).alias("off"),
        F.coalesce(whole_minutes("dep_delay"), F.lit(0)).alias("dep"),
        F.coalesce(whole_minutes("arr_delay"), F.lit(0)).alias("arr"),
    )
    # one row for each end of a flight; both sides of the join below then read the same shuffled plans and records
    departure = [F.lit(True), "origin_airport_id", "dest_airport_id", "departs", "dep"]
    arrival = [F.lit(False), "dest_airport_id", "origin_airport_id", "arrives", "arr"]
    ends = F.stack(F.lit(2), *departure, *arrival).alias("leaves", "AIRPORT_ID", "other_end", "planned", "delay")
    ends = known.select("OP_CARRIER_AIRLINE_ID", "off", ends)
    keys = ["OP_CARRIER_AIRLINE_ID", "AIRPORT_ID"]
    second = ends.where("leaves").select(
        *keys,
        F.col("planned").alias("departs"),
        F.col("delay").alias("dep"),
        F.col("off").alias("second_off"),
        F.col("other_end").alias("bound_for"),
    )
    first = ends.where("not leaves").select(
        *keys,
        F.col("planned").alias("arrives"),
        F.col("delay").alias("arr"),
        F.col("off").alias("first_off"),
        F.col("other_end").alias("came_from"),
    )
    earliest, latest = F.col("arrives") + min_transfer, F.col("arrives") + max_transfer
    pairs = join_within(second, first, keys, "departs", earliest, latest, slot=max_transfer).where("bound_for <> came_from")
    remained = (F.col("departs") + F.col("dep")) - (F.col("arrives") + F.col("arr"))
    missed = F.col("first_off") | F.col("second_off") | (remained < needed)
    counted = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("Connections"), F.count_if(missed).alias("Missed"))
    return counted.withColumn("MissedShare", ratio("Missed", "Connections"))


def departure_hour_punctuality(planned_flights: DataFrame) -> DataFrame:
    """Punctuality by origin and planned departure hour, over flown records with their plan attached.

    ``planned_flights`` holds the raw flight columns and the plan's; records without a plan have a null hour.
    """
    minutes = whole_minutes("dep_delay")
    return (
        planned_flights.where(is_flown("cancelled"))
        .groupBy(F.col("origin_airport_id").alias("ORIGIN_AIRPORT_ID"), F.floor(F.col("crs_dep_time") / 100).cast("int").alias("Hour"))
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            F.avg(late_departure(minutes)).alias("LateShare"),
            F.avg(arrival_lateness(minutes)).alias("MeanLateness"),
        )
    )


def delay_per_mile_by_airline(planned_flights: DataFrame) -> DataFrame:
    """Minutes of arrival lateness per mile for each carrier, over flown records with a known arrival and distance."""
    minutes = whole_minutes("arr_delay")
    used = planned_flights.where(is_flown("cancelled") & minutes.isNotNull() & F.col("distance").isNotNull())
    return (
        used.groupBy(F.col("op_carrier_airline_id").alias("OP_CARRIER_AIRLINE_ID"))
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            F.sum("distance").alias("Miles"),
            F.sum(arrival_lateness(minutes)).alias("LatenessMinutes"),
        )
        .withColumn("DelayPerMile", ratio("LatenessMinutes", "Miles"))
    )


def route_service_periods(flights: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """The periods in which each carrier flew each route; a gap of more than ``max_gap_days`` days starts a new one.

    Flights are counted per day first, so a busy route brings one row a day to the window.
    """
    route = ["OP_CARRIER_AIRLINE_ID", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]
    days = (
        flights.where(is_flown("cancelled") & all_present([c.lower() for c in route]))
        .groupBy(*[F.col(c.lower()).alias(c) for c in route], F.col("fl_date").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_day = Window.partitionBy(*route).orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > max_gap_days, F.lit(True))
    return (
        days.withColumn("starts", starts.cast("int"))
        .withColumn("Period", F.sum("starts").over(by_day).cast("int"))
        .groupBy(*route, "Period")
        .agg(
            F.min("day").alias("FirstDate"),
            F.max("day").alias("LastDate"),
            F.count(F.lit(1)).alias("FlownDays"),
            F.sum("n").alias("Flights"),
        )
    )
