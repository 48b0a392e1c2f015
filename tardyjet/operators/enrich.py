"""Star denormalisation of raw flights: carrier and airport names plus normalised measures.

The lookups are small code-to-name tables. They are joined with left outer equi-joins
behind a size-checked broadcast, so the flight fact is never shuffled for them. A code
listed k times in a lookup yields k rows; an unknown or null code gives a null name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardyjet.functions.measures import cancelled_flag, whole_minutes
from tardyjet.session import bounded_broadcast

# Enriched flight columns, in stored order.
ENRICHED_COLUMNS = [
    "FL_DATE",
    "OP_CARRIER_AIRLINE_ID",
    "AirlineDesc",
    "OP_CARRIER_FL_NUM",
    "ORIGIN_AIRPORT_ID",
    "OriginAirportDesc",
    "DEST_AIRPORT_ID",
    "DestAirportDesc",
    "DEST_CITY_NAME",
    "DepartureDelay",
    "ArrivalDelay",
    "IsCancelled",
]

NORMALIZED_COLUMNS = [c for c in ENRICHED_COLUMNS if not c.endswith("Desc")]


def lookup_role(lookup: DataFrame, key: str, name: str) -> DataFrame:
    """A lookup renamed for one role, e.g. airports as ``DEST_AIRPORT_ID, DestAirportDesc``."""
    return lookup.select(F.col("code").alias(key), F.col("description").alias(name))


def attach_name(df: DataFrame, lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Left-joins one lookup role onto ``df`` by ``key``; every input row is kept."""
    return df.join(bounded_broadcast(lookup_role(lookup, key, name), part_of=lookup), on=key, how="left")


def attach_carrier(df: DataFrame, carriers: DataFrame, key: str = "OP_CARRIER_AIRLINE_ID") -> DataFrame:
    return attach_name(df, carriers, key, "AirlineDesc")


def attach_origin(df: DataFrame, airports: DataFrame, key: str = "ORIGIN_AIRPORT_ID") -> DataFrame:
    return attach_name(df, airports, key, "OriginAirportDesc")


def attach_destination(df: DataFrame, airports: DataFrame, key: str = "DEST_AIRPORT_ID") -> DataFrame:
    return attach_name(df, airports, key, "DestAirportDesc")


def flights_normalize(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw flights to typed, upper-case columns: whole-minute delays and a boolean flag.

    One row per raw row; delays are truncated toward zero (null for null, NaN or beyond
    int) and ``IsCancelled`` is true when the flag truncated toward zero is nonzero.
    Columns named in ``keep`` are carried through unchanged after the nine.
    """
    return flights.select(
        F.col("fl_date").alias("FL_DATE"),
        F.col("op_carrier_airline_id").alias("OP_CARRIER_AIRLINE_ID"),
        F.col("op_carrier_fl_num").alias("OP_CARRIER_FL_NUM"),
        F.col("origin_airport_id").alias("ORIGIN_AIRPORT_ID"),
        F.col("dest_airport_id").alias("DEST_AIRPORT_ID"),
        F.col("dest_city_name").alias("DEST_CITY_NAME"),
        whole_minutes("dep_delay").alias("DepartureDelay"),
        whole_minutes("arr_delay").alias("ArrivalDelay"),
        cancelled_flag("cancelled").alias("IsCancelled"),
        *keep,
    )


def enrich_normalized(normalized: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Attaches the three names to normalised flights and returns the stored column order."""
    out = attach_carrier(normalized, carriers)
    out = attach_origin(out, airports)
    out = attach_destination(out, airports)
    extra = [c for c in normalized.columns if c not in ENRICHED_COLUMNS]
    return out.select(*ENRICHED_COLUMNS, *extra)


def enrich_flights(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Raw flights to enriched flights: normalise, then attach carrier, origin and destination names.

    Columns named in ``keep`` follow the twelve enriched columns.
    """
    return enrich_normalized(flights_normalize(flights, keep), carriers, airports)
