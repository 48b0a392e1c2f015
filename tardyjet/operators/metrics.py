"""Punctuality metrics per airline, airport and airline/destination pair.

Every function takes normalised flights (upper-case columns with whole-minute
``DepartureDelay``/``ArrivalDelay`` and a boolean ``IsCancelled``; see
``flights_normalize``). Names come either from columns already on the input (the
stored enriched table) or from lookups passed in, in which case they are attached after
a partial aggregation (see ``grouping.named_parts``). Both give the same rows.

Shared rules: a known-cancelled flight is dropped, an unknown flag counts as flown,
repeated rows all count, a null code forms its own group, and groups are keyed by code
*and* name so two codes with one name stay two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardyjet.functions.measures import arrival_lateness, is_flown_flag, late_departure
from tardyjet.operators.enrich import attach_name
from tardyjet.operators.grouping import named_parts, ratio

CARRIER = "OP_CARRIER_AIRLINE_ID"
ORIGIN = "ORIGIN_AIRPORT_ID"
DEST = "DEST_AIRPORT_ID"


def exclude_cancelled(flights: DataFrame, flag: str = "IsCancelled") -> DataFrame:
    """Keeps flights that flew: drops rows flagged cancelled, keeps unknown flags."""
    return flights.filter(is_flown_flag(flag))


def destination_contains(flights: DataFrame, city: str, column: str = "DestAirportDesc") -> DataFrame:
    """Keeps rows whose destination airport description contains ``city`` (case-sensitive).

    A null description never matches; an empty ``city`` matches every non-null one.
    """
    return flights.filter(F.col(column).contains(F.lit(city)))


def _names(key: str, lookup: DataFrame | None, name: str):
    return ([(key, lookup, name)], [key]) if lookup is not None else ([], [key, name])


def _is_summed(flights: DataFrame) -> bool:
    return "LatenessSum" in flights.columns


def flown_pair_parts(flights: DataFrame) -> DataFrame:
    """Flown flights summed per (carrier, destination) code, and per name when present.

    The three punctuality reports all derive from these additive parts. A table that
    already holds them is returned as it is: a job can store the parts once and pass them
    to every report in place of the flights.
    """
    if _is_summed(flights):
        return flights
    keys = [CARRIER, DEST] + [c for c in ("AirlineDesc", "DestAirportDesc") if c in flights.columns]
    lateness = arrival_lateness("ArrivalDelay")
    return exclude_cancelled(flights).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Flights"),
        F.sum(late_departure("DepartureDelay")).alias("Late"),
        F.count("OP_CARRIER_FL_NUM").alias("FlightNumbers"),
        F.sum(lateness).alias("LatenessSum"),
        F.count(lateness).alias("LatenessN"),
    )


def airline_delay_shares(flights: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """Per (carrier code, AirlineDesc): flown ``Flights``, ``Late`` departures and their share."""
    names, keys = _names(CARRIER, carriers, "AirlineDesc")
    if _is_summed(flights):
        parts = named_parts(flights, keys, {"Flights": F.sum("Flights"), "Late": F.sum("Late")}, names)
    else:
        sums = {"Flights": F.count(F.lit(1)), "Late": F.sum(late_departure("DepartureDelay"))}
        parts = named_parts(exclude_cancelled(flights), keys, sums, names)
    return parts.withColumn("DeparturesWithDelayPerc", ratio("Late", "Flights"))


def delay_rate_by_airline(flights: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """Share (0 to 1) of each airline's flown flights that left late; a null delay is on time."""
    return airline_delay_shares(flights, carriers).select("AirlineDesc", "DeparturesWithDelayPerc")


def airline_city_counts(
    flights: DataFrame,
    city: str,
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """Per (carrier code, AirlineDesc): non-null flight numbers of flown flights to ``city``.

    Flights are first counted per (carrier, destination); destination names are then
    attached and filtered on those counts, and carrier names come last.
    """
    base = flown_pair_parts(flights)
    if airports is not None:
        base = attach_name(base.drop("DestAirportDesc"), airports, DEST, "DestAirportDesc")
    kept = destination_contains(base, city)
    names, keys = _names(CARRIER, carriers, "AirlineDesc")
    return named_parts(kept, keys, {"FlightsCount": F.sum("FlightNumbers")}, names)


def flights_to_city_by_airline(
    flights: DataFrame,
    city: str = "New York",
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """Number of flown flights (non-null flight numbers) each airline operates to ``city``."""
    return airline_city_counts(flights, city, carriers, airports).select("AirlineDesc", "FlightsCount")


def airline_airport_lateness(
    flights: DataFrame,
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """Per (carrier, AirlineDesc, destination, DestAirportDesc): mean arrival lateness.

    Lateness is the arrival delay floored at 0; nulls are skipped and an all-null group
    has a null mean.
    """
    c_names, c_keys = _names(CARRIER, carriers, "AirlineDesc")
    d_names, d_keys = _names(DEST, airports, "DestAirportDesc")
    parts = named_parts(
        flown_pair_parts(flights),
        c_keys + d_keys,
        {"LatenessSum": F.sum("LatenessSum"), "LatenessN": F.sum("LatenessN")},
        c_names + d_names,
    )
    return parts.withColumn("AvgDelayTime", ratio("LatenessSum", "LatenessN"))


def arrival_delay_by_airline_airport(
    flights: DataFrame,
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """Mean arrival lateness, early arrivals counted as zero, per airline and destination."""
    return airline_airport_lateness(flights, carriers, airports).select(
        "AirlineDesc", "DestAirportDesc", "AvgDelayTime"
    )


def delay_rate_by_origin_airport(flights: DataFrame, airports: DataFrame | None = None) -> DataFrame:
    """Share of flown departures that left late, per origin airport (code and name)."""
    names, keys = _names(ORIGIN, airports, "OriginAirportDesc")
    parts = named_parts(
        exclude_cancelled(flights),
        keys,
        {"Flights": F.count(F.lit(1)), "Late": F.sum(late_departure("DepartureDelay"))},
        names,
    )
    return parts.select(
        ORIGIN, "OriginAirportDesc", "Flights", ratio("Late", "Flights").alias("DeparturesWithDelayPerc")
    )


def cancellation_rate_by_airline(flights: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """Share of each airline's flights that were cancelled, out of flights with a known flag."""
    names, keys = _names(CARRIER, carriers, "AirlineDesc")
    flag = F.col("IsCancelled")
    parts = named_parts(
        flights,
        keys,
        {
            "Flights": F.count(F.lit(1)),
            "Cancelled": F.count(F.when(flag, 1)),
            "UnknownFlag": F.count(F.when(flag.isNull(), 1)),
        },
        names,
    )
    return parts.select(
        CARRIER,
        "AirlineDesc",
        "Flights",
        "Cancelled",
        "UnknownFlag",
        ratio("Cancelled", F.col("Flights") - F.col("UnknownFlag")).alias("CancellationRate"),
    )


def airline_scorecard(flights: DataFrame, carriers: DataFrame | None = None) -> DataFrame:
    """One scorecard per airline: cancellation rate, late share, mean lateness and ranks.

    ``LateRank`` and ``LatenessRank`` are dense ranks over all airlines, 1 = lowest,
    nulls last. The ranking window sees one row per airline, never flight rows.
    """
    from pyspark.sql.window import Window

    names, keys = _names(CARRIER, carriers, "AirlineDesc")
    flag = F.col("IsCancelled")
    flown = is_flown_flag("IsCancelled")
    lateness = F.when(flown, arrival_lateness("ArrivalDelay"))
    parts = named_parts(
        flights,
        keys,
        {
            "Flights": F.count(F.lit(1)),
            "Known": F.count(flag),
            "Cancelled": F.count(F.when(flag, 1)),
            "Flown": F.count(F.when(flown, 1)),
            "Late": F.count(F.when(flown & (F.col("DepartureDelay") > 0), 1)),
            "LatenessSum": F.sum(lateness),
            "LatenessN": F.count(lateness),
        },
        names,
    )
    card = parts.select(
        CARRIER,
        "AirlineDesc",
        "Flights",
        ratio("Cancelled", "Known").alias("CancellationRate"),
        ratio("Late", "Flown").alias("LateShare"),
        ratio("LatenessSum", "LatenessN").alias("MeanLateness"),
    )
    return card.withColumns(
        {
            "LateRank": F.dense_rank().over(Window.orderBy(F.asc_nulls_last("LateShare"))),
            "LatenessRank": F.dense_rank().over(Window.orderBy(F.asc_nulls_last("MeanLateness"))),
        }
    )
