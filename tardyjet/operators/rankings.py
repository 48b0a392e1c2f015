"""Top-k rankings over aggregated metrics.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those reach
the final merge, so no full sort or single-partition shuffle of the input happens.
``Rank`` is numbered afterwards over the k survivors. Per-group rankings use a window
partitioned by the group over already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tardyjet.operators import metrics


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with ``Rank`` 1..k, then ``columns``."""
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("Rank", *columns)


def top_punctual_airlines(
    flights: DataFrame, k: int = 3, carriers: DataFrame | None = None
) -> DataFrame:
    """The k airlines with the lowest late-departure share, ties by name (nulls last)."""
    shares = metrics.airline_delay_shares(flights, carriers)
    order = [
        F.asc("DeparturesWithDelayPerc"),
        F.asc_nulls_last("AirlineDesc"),
        F.asc_nulls_last(metrics.CARRIER),
    ]
    return top_k(shares, order, k, ["AirlineDesc", "DeparturesWithDelayPerc"])


def top_airlines_to_city(
    flights: DataFrame,
    city: str = "New York",
    k: int = 3,
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """The k airlines with the most flown flights to ``city``, ties by name (nulls last)."""
    counts = metrics.airline_city_counts(flights, city, carriers, airports)
    order = [F.desc("FlightsCount"), F.asc_nulls_last("AirlineDesc"), F.asc_nulls_last(metrics.CARRIER)]
    return top_k(counts, order, k, ["AirlineDesc", "FlightsCount"])


def worst_airline_airport_pairs(
    flights: DataFrame,
    k: int = 3,
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """The k airline/destination pairs with the highest mean lateness; a null mean ranks last."""
    pairs = metrics.airline_airport_lateness(flights, carriers, airports)
    order = [
        F.desc_nulls_last("AvgDelayTime"),
        F.asc_nulls_last("AirlineDesc"),
        F.asc_nulls_last("DestAirportDesc"),
        F.asc_nulls_last(metrics.CARRIER),
        F.asc_nulls_last(metrics.DEST),
    ]
    return top_k(pairs, order, k, ["AirlineDesc", "DestAirportDesc", "AvgDelayTime"])


def top_punctual_airports(
    flights: DataFrame,
    k: int = 3,
    min_flights: int = 1,
    airports: DataFrame | None = None,
) -> DataFrame:
    """The k origin airports with the lowest late share among those with ``min_flights`` rows."""
    rates = metrics.delay_rate_by_origin_airport(flights, airports).filter(F.col("Flights") >= min_flights)
    order = [
        F.asc("DeparturesWithDelayPerc"),
        F.desc("Flights"),
        F.asc_nulls_last(metrics.ORIGIN),
        F.asc_nulls_last("OriginAirportDesc"),
    ]
    return top_k(
        rates, order, k, [metrics.ORIGIN, "OriginAirportDesc", "Flights", "DeparturesWithDelayPerc"]
    )


def worst_destinations_per_airline(
    flights: DataFrame,
    n: int = 3,
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """For each (carrier, AirlineDesc), its n destinations with the highest mean lateness.

    The window runs over one row per airline/destination pair, partitioned by airline.
    """
    pairs = metrics.airline_airport_lateness(flights, carriers, airports)
    w = Window.partitionBy(metrics.CARRIER, "AirlineDesc").orderBy(
        F.desc_nulls_last("AvgDelayTime"),
        F.asc_nulls_last(metrics.DEST),
        F.asc_nulls_last("DestAirportDesc"),
    )
    ranked = pairs.withColumn("Rank", F.row_number().over(w).cast("int")).filter(F.col("Rank") <= n)
    return ranked.select(
        metrics.CARRIER, "AirlineDesc", metrics.DEST, "DestAirportDesc", "AvgDelayTime", "Rank"
    )
