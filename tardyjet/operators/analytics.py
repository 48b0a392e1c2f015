"""Route, airport and calendar analytics over normalised flights.

Inputs are normalised flights (see ``enrich.flights_normalize``). Each report first
aggregates flight rows to its own grain with Spark's partial (map-side) aggregation,
so a carrier or hub holding a large share of all rows never lands whole in one task;
windows, self-joins and rollups then run over those aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tardyjet.functions.measures import arrival_lateness, is_flown_flag
from tardyjet.operators.grouping import dealt_by, ratio

CARRIER = "OP_CARRIER_AIRLINE_ID"
ORIGIN = "ORIGIN_AIRPORT_ID"
DEST = "DEST_AIRPORT_ID"
FLIGHT_NUM = "OP_CARRIER_FL_NUM"


def _flown(flights: DataFrame) -> DataFrame:
    return flights.filter(is_flown_flag("IsCancelled"))


def _lateness() -> Column:
    return arrival_lateness("ArrivalDelay")


def _late_departure() -> Column:
    return F.col("DepartureDelay") > 0


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def flight_month(col: str = "FL_DATE") -> Column:
    """First day of the flight's calendar month, as a date."""
    return F.trunc(F.col(col).cast("date"), "month")


def _mean_lateness_parts() -> dict[str, Column]:
    return {"LatenessSum": F.sum(_lateness()), "LatenessN": F.count(_lateness())}


def _agg(df: DataFrame, keys, parts: dict[str, Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*[e.alias(n) for n, e in parts.items()])


# --- routes -----------------------------------------------------------------------------


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """Per (origin, destination) over flown flights: mean arrival delay, lateness and late share."""
    arr = F.col("ArrivalDelay")
    stats = _agg(
        _flown(flights),
        [ORIGIN, DEST],
        {
            "Flights": F.count(F.lit(1)),
            "ArrSum": F.sum(arr.cast("long")),
            "ArrN": F.count(arr),
            "LatenessSum": F.sum(_lateness()),
            "LateArrivals": _count_if(arr > 0),
        },
    )
    return stats.select(
        ORIGIN,
        DEST,
        "Flights",
        ratio("ArrSum", "ArrN").alias("MeanArrivalDelay"),
        ratio("LatenessSum", "ArrN").alias("MeanLateness"),
        ratio("LateArrivals", "ArrN").alias("LateShare"),
    )


def busiest_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with most flown flights, with distinct carriers and mean lateness."""
    flown = _flown(flights).filter(F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull())
    routes = flown.groupBy(ORIGIN, DEST).agg(
        F.count(F.lit(1)).alias("Flights"),
        F.count_distinct(CARRIER).alias("Carriers"),
        F.avg(_lateness()).alias("MeanLateness"),
    )
    order = [F.desc("Flights"), F.asc(ORIGIN), F.asc(DEST)]
    top = routes.orderBy(*order).limit(k)
    ranked = top.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("Rank", ORIGIN, DEST, "Flights", "Carriers", "MeanLateness")


def route_direction_asymmetry(flights: DataFrame) -> DataFrame:
    """Arrival lateness in both directions of every airport pair flown both ways."""
    flown = _flown(flights).filter(
        F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull() & (F.col(ORIGIN) != F.col(DEST))
    )
    routes = _agg(flown, [ORIGIN, DEST], {"Flights": F.count(F.lit(1)), **_mean_lateness_parts()}).select(
        ORIGIN, DEST, "Flights", ratio("LatenessSum", "LatenessN").alias("Lateness")
    )
    ab = routes.filter(F.col(ORIGIN) < F.col(DEST)).select(
        F.col(ORIGIN).alias("AirportA"),
        F.col(DEST).alias("AirportB"),
        F.col("Flights").alias("FlightsAB"),
        F.col("Lateness").alias("LatenessAB"),
    )
    ba = routes.filter(F.col(ORIGIN) > F.col(DEST)).select(
        F.col(DEST).alias("AirportA"),
        F.col(ORIGIN).alias("AirportB"),
        F.col("Flights").alias("FlightsBA"),
        F.col("Lateness").alias("LatenessBA"),
    )
    both = ab.join(ba, ["AirportA", "AirportB"], "inner")
    return both.select(
        "AirportA",
        "AirportB",
        "FlightsAB",
        "FlightsBA",
        "LatenessAB",
        "LatenessBA",
        (F.col("LatenessAB") - F.col("LatenessBA")).alias("Gap"),
    )


def flight_number_route_spread(flights: DataFrame) -> DataFrame:
    """Per (carrier, flight number): rows, distinct routes and distinct days it is used on."""
    rows = flights.filter(F.col(CARRIER).isNotNull() & F.col(FLIGHT_NUM).isNotNull())
    route = F.when(F.col(ORIGIN).isNotNull() & F.col(DEST).isNotNull(), F.struct(ORIGIN, DEST))
    # a number has few routes and days, so one pass over its rows can gather both
    return dealt_by(rows, CARRIER, FLIGHT_NUM).groupBy(CARRIER, FLIGHT_NUM).agg(
        F.count(F.lit(1)).alias("Flights"),
        F.size(F.collect_set(route)).cast("long").alias("Routes"),
        F.size(F.collect_set("FL_DATE")).cast("long").alias("Days"),
    )


# --- airports ----------------------------------------------------------------------------


def airline_rank_by_airport(flights: DataFrame) -> DataFrame:
    """Airlines at each destination ranked by mean arrival lateness (1, 1, 3 on ties)."""
    flown = _flown(flights).filter(F.col(DEST).isNotNull() & F.col(CARRIER).isNotNull())
    per = flown.groupBy(DEST, CARRIER).agg(
        F.count(F.lit(1)).alias("Flights"), F.avg(_lateness()).alias("MeanLateness")
    )
    airport = Window.partitionBy(DEST)
    return per.select(
        DEST,
        CARRIER,
        "Flights",
        "MeanLateness",
        F.rank().over(airport.orderBy(F.asc_nulls_last("MeanLateness"))).cast("int").alias("Rank"),
        F.count(F.lit(1)).over(airport).alias("Airlines"),
    )


def airline_share_by_airport(flights: DataFrame) -> DataFrame:
    """Each airline's share of all departures (cancelled included) at every origin."""
    rows = flights.filter(F.col(ORIGIN).isNotNull() & F.col(CARRIER).isNotNull())
    per = rows.groupBy(ORIGIN, CARRIER).agg(F.count(F.lit(1)).alias("Departures"))
    total = F.sum("Departures").over(Window.partitionBy(ORIGIN))
    return per.select(ORIGIN, CARRIER, "Departures", (F.col("Departures") / total).alias("Share"))


def hub_concentration(flights: DataFrame) -> DataFrame:
    """Per carrier: departures, busiest origin (ties to the smallest code) and its share."""
    rows = flights.filter(F.col(CARRIER).isNotNull() & F.col(ORIGIN).isNotNull())
    per = rows.groupBy(CARRIER, ORIGIN).agg(F.count(F.lit(1)).alias("n"))
    hubs = per.groupBy(CARRIER).agg(
        F.sum("n").alias("Departures"),
        F.min_by(ORIGIN, F.struct(-F.col("n"), F.col(ORIGIN))).alias("Hub"),
        F.max("n").alias("HubRows"),
        F.count(F.lit(1)).alias("Origins"),
    )
    return hubs.select(
        CARRIER, "Departures", "Hub", (F.col("HubRows") / F.col("Departures")).alias("HubShare"), "Origins"
    )


def worst_days_per_airport(flights: DataFrame, n: int = 3) -> DataFrame:
    """For each origin, the n days with the highest mean departure delay (ties to earlier days)."""
    flown = _flown(flights).filter(F.col(ORIGIN).isNotNull() & F.col("DepartureDelay").isNotNull())
    days = flown.groupBy(ORIGIN, "FL_DATE").agg(
        F.count(F.lit(1)).alias("Flights"), F.avg("DepartureDelay").alias("MeanDepDelay")
    )
    w = Window.partitionBy(ORIGIN).orderBy(F.desc("MeanDepDelay"), F.asc("FL_DATE"))
    ranked = days.withColumn("Rank", F.row_number().over(w).cast("int")).filter(F.col("Rank") <= n)
    return ranked.select(ORIGIN, "FL_DATE", "Flights", "MeanDepDelay", "Rank")


def delay_anomaly_days(flights: DataFrame, min_flights: int = 20, sigmas: float = 3.0) -> DataFrame:
    """Airport days whose late-departure share exceeds the airport's mean by ``sigmas`` SDs.

    Mean and population SD are taken over the airport's days with at least
    ``min_flights`` flown rows; only such days can be flagged.
    """
    flown = _flown(flights).filter(F.col(ORIGIN).isNotNull())
    days = flown.groupBy(ORIGIN, "FL_DATE").agg(
        F.count(F.lit(1)).alias("Flights"), _count_if(_late_departure()).alias("Late")
    )
    busy = days.filter(F.col("Flights") >= min_flights).withColumn("LateShare", F.col("Late") / F.col("Flights"))
    airport = Window.partitionBy(ORIGIN)
    scored = busy.select(
        ORIGIN,
        "FL_DATE",
        "Flights",
        "LateShare",
        F.avg("LateShare").over(airport).alias("Mean"),
        F.stddev_pop("LateShare").over(airport).alias("SD"),
    )
    return scored.filter(F.col("LateShare") > F.col("Mean") + F.lit(sigmas) * F.col("SD"))


# --- airlines -----------------------------------------------------------------------------


def delay_recovery(flights: DataFrame) -> DataFrame:
    """Per carrier: late departures, how many still arrived on time, and minutes made up."""
    rows = _flown(flights).filter(
        F.col("DepartureDelay").isNotNull() & F.col("ArrivalDelay").isNotNull() & _late_departure()
    )
    per = rows.groupBy(CARRIER).agg(
        F.count(F.lit(1)).alias("LateDepartures"),
        _count_if(F.col("ArrivalDelay") <= 0).alias("Recovered"),
        F.avg(F.col("DepartureDelay").cast("long") - F.col("ArrivalDelay").cast("long")).alias("MeanGain"),
    )
    return per.select(
        CARRIER, "LateDepartures", "Recovered", ratio("Recovered", "LateDepartures").alias("RecoveredShare"), "MeanGain"
    )


def delay_histogram(flights: DataFrame, width: int = 15, low: int = -60, high: int = 180) -> DataFrame:
    """Arrival delays per carrier in ``width``-minute buckets, clamped to [low, high]."""
    arr = F.col("ArrivalDelay")
    rows = _flown(flights).filter(arr.isNotNull())
    bucket = F.floor(arr / F.lit(width)) * width
    clamped = F.least(F.greatest(bucket, F.lit(low)), F.lit(high)).cast("int")
    per = rows.groupBy(CARRIER, clamped.alias("Bucket")).agg(F.count(F.lit(1)).alias("Flights"))
    total = F.sum("Flights").over(Window.partitionBy(CARRIER))
    return per.select(CARRIER, "Bucket", "Flights", (F.col("Flights") / total).alias("Share"))


def exact_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Exact P50/P90/P99 of arrival delay per carrier (nearest rank: smallest x_i, i >= p*N).

    Rows are first counted per (carrier, delay value); whole minutes take few distinct
    values, so the cumulative window runs over a small table however many flights a
    carrier has.
    """
    arr = F.col("ArrivalDelay")
    rows = _flown(flights).filter(arr.isNotNull())
    per_value = rows.groupBy(CARRIER, arr.alias("Value")).agg(F.count(F.lit(1)).alias("n"))
    carrier = Window.partitionBy(CARRIER)
    cum = per_value.select(
        CARRIER,
        "Value",
        F.sum("n").over(carrier.orderBy("Value").rowsBetween(Window.unboundedPreceding, 0)).alias("Cum"),
        F.sum("n").over(carrier).alias("N"),
    )

    def nearest_rank(percent: int) -> Column:
        # ceil(percent/100 * N) in exact integer arithmetic, at least 1
        target = F.greatest(F.expr(f"(N * {percent} + 99) div 100"), F.lit(1))
        return F.min(F.when(F.col("Cum") >= target, F.col("Value"))).cast("int")

    return cum.groupBy(CARRIER).agg(
        F.first("N").alias("N"),
        nearest_rank(50).alias("P50"),
        nearest_rank(90).alias("P90"),
        nearest_rank(99).alias("P99"),
    )


# --- calendar -----------------------------------------------------------------------------


def flight_year_month(flights: DataFrame) -> DataFrame:
    """Rows per calendar (year, month) of the flight date."""
    day = F.col("FL_DATE").cast("date")
    return flights.groupBy(F.year(day).alias("Year"), F.month(day).alias("Month")).agg(
        F.count(F.lit(1)).alias("Flights")
    )


def daily_airline_ontime(flights: DataFrame) -> DataFrame:
    """Per (day, carrier): flights, cancellations, flown, late departures, mean lateness."""
    flown = is_flown_flag("IsCancelled")
    lateness = F.when(flown, _lateness())
    return flights.groupBy("FL_DATE", CARRIER).agg(
        F.count(F.lit(1)).alias("Flights"),
        _count_if(F.col("IsCancelled")).alias("Cancelled"),
        _count_if(flown).alias("Flown"),
        _count_if(flown & _late_departure()).alias("LateDepartures"),
        F.avg(lateness).alias("AvgArrivalLateness"),
    )


def weekday_delay(flights: DataFrame) -> DataFrame:
    """Per (carrier, ISO weekday 1=Monday): flights, cancellations and late-departure share."""
    flown = is_flown_flag("IsCancelled")
    weekday = (F.weekday(F.col("FL_DATE").cast("date")) + 1).cast("int")
    per = flights.groupBy(CARRIER, weekday.alias("Weekday")).agg(
        F.count(F.lit(1)).alias("Flights"),
        _count_if(F.col("IsCancelled")).alias("Cancelled"),
        _count_if(flown).alias("Flown"),
        _count_if(flown & _late_departure()).alias("Late"),
    )
    return per.select(CARRIER, "Weekday", "Flights", "Cancelled", ratio("Late", "Flown").alias("LateShare"))


def rolling_7day_late_rate(flights: DataFrame, days: int = 7) -> DataFrame:
    """Per carrier and flight day, the late share over that day and the ``days - 1`` before.

    Flights are first counted per (carrier, day); the range window then slides over at
    most one row per day and carrier.
    """
    flown = _flown(flights).filter(F.col(CARRIER).isNotNull())
    per_day = flown.groupBy(CARRIER, "FL_DATE").agg(
        F.count(F.lit(1)).alias("Flights"), _count_if(_late_departure()).alias("Late")
    )
    day_number = F.unix_date(F.col("FL_DATE").cast("date"))
    w = Window.partitionBy(CARRIER).orderBy(day_number).rangeBetween(-(days - 1), 0)
    rolled = per_day.select(
        CARRIER,
        "FL_DATE",
        F.sum("Flights").over(w).alias("Flights7"),
        F.sum("Late").over(w).alias("Late7"),
    )
    return rolled.withColumn("LateShare7", F.col("Late7") / F.col("Flights7"))


def month_over_month_delay(flights: DataFrame) -> DataFrame:
    """Each carrier's monthly late share next to its share in the calendar month before."""
    flown = _flown(flights).filter(F.col(CARRIER).isNotNull())
    monthly = flown.groupBy(CARRIER, flight_month().alias("Month")).agg(
        F.count(F.lit(1)).alias("Flights"), _count_if(_late_departure()).alias("Late")
    ).withColumn("LateShare", F.col("Late") / F.col("Flights"))
    previous = monthly.select(
        CARRIER, F.add_months("Month", 1).alias("Month"), F.col("LateShare").alias("PrevLateShare")
    )
    joined = monthly.join(previous, [CARRIER, "Month"], "left")
    return joined.select(
        CARRIER,
        "Month",
        "Flights",
        "LateShare",
        "PrevLateShare",
        (F.col("LateShare") - F.col("PrevLateShare")).alias("Change"),
    )


# --- rollups ------------------------------------------------------------------------------


def monthly_rollup(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and late departures by (month, carrier, origin) with subtotals.

    Rows are summed at the finest level first; the rollup then expands those sums
    rather than every flight row.
    """
    flown = is_flown_flag("IsCancelled")
    base = flights.groupBy(flight_month().alias("Month"), CARRIER, ORIGIN).agg(
        F.count(F.lit(1)).alias("Flights"),
        _count_if(F.col("IsCancelled")).alias("Cancelled"),
        _count_if(flown & _late_departure()).alias("LateDepartures"),
    )
    rolled = base.rollup("Month", CARRIER, ORIGIN).agg(
        F.sum("Flights").alias("Flights"),
        F.sum("Cancelled").alias("Cancelled"),
        F.sum("LateDepartures").alias("LateDepartures"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "month_airline_origin")
        .when(F.col("gid") == 1, "month_airline")
        .when(F.col("gid") == 3, "month")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("Level"), "Month", CARRIER, ORIGIN, "Flights", "Cancelled", "LateDepartures"
    )


def delay_cube(flights: DataFrame) -> DataFrame:
    """Flown flights and mean lateness over every subset of (carrier, origin, destination).

    ``Mask`` spells the kept columns as 'a', 'o', 'd' and rolled-up ones as '-'.
    """
    base = _agg(_flown(flights), [CARRIER, ORIGIN, DEST], {"Flights": F.count(F.lit(1)), **_mean_lateness_parts()})
    cube = base.cube(CARRIER, ORIGIN, DEST).agg(
        F.sum("Flights").alias("Flights"),
        F.sum("LatenessSum").alias("LatenessSum"),
        F.sum("LatenessN").alias("LatenessN"),
        F.grouping(CARRIER).alias("ga"),
        F.grouping(ORIGIN).alias("go"),
        F.grouping(DEST).alias("gd"),
    )

    def letter(flag: str, ch: str) -> Column:
        return F.when(F.col(flag) == 0, F.lit(ch)).otherwise(F.lit("-"))

    mask = F.concat(letter("ga", "a"), letter("go", "o"), letter("gd", "d"))
    return cube.select(
        mask.alias("Mask"), CARRIER, ORIGIN, DEST, "Flights", ratio("LatenessSum", "LatenessN").alias("MeanLateness")
    )


def busiest_carrier_days(flights: DataFrame, n: int = 3) -> DataFrame:
    """For each carrier, the n days with most flown flights and that day's share of its year.

    Flights are counted per (carrier, day) first; the ranking window then sees at most
    one row per day and carrier. Ties go to the earlier day.
    """
    flown = _flown(flights).filter(F.col(CARRIER).isNotNull())
    days = flown.groupBy(CARRIER, "FL_DATE").agg(F.count(F.lit(1)).alias("Flights"))
    carrier = Window.partitionBy(CARRIER)
    ranked = days.select(
        CARRIER,
        "FL_DATE",
        "Flights",
        (F.col("Flights") / F.sum("Flights").over(carrier)).alias("ShareOfCarrier"),
        F.row_number().over(carrier.orderBy(F.desc("Flights"), F.asc("FL_DATE"))).cast("int").alias("Rank"),
    )
    return ranked.filter(F.col("Rank") <= n)


def busiest_origin_days(flights: DataFrame, n: int = 3) -> DataFrame:
    """For each origin airport, the n days with most departures (cancelled included) and
    the share of that day's departures known to be cancelled. Ties go to the earlier day.

    Rows are counted per (origin, day) first, so the hub's share of all rows never meets
    the ranking window as flight rows.
    """
    rows = flights.filter(F.col(ORIGIN).isNotNull())
    days = rows.groupBy(ORIGIN, "FL_DATE").agg(
        F.count(F.lit(1)).alias("Departures"), _count_if(F.col("IsCancelled")).alias("Cancelled")
    )
    w = Window.partitionBy(ORIGIN).orderBy(F.desc("Departures"), F.asc("FL_DATE"))
    ranked = days.select(
        ORIGIN,
        "FL_DATE",
        "Departures",
        (F.col("Cancelled") / F.col("Departures")).alias("CancelledShare"),
        F.row_number().over(w).cast("int").alias("Rank"),
    )
    return ranked.filter(F.col("Rank") <= n)
