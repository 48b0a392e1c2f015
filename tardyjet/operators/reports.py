"""The three punctuality reports as printable text lines.

``report_lines`` renders every ranked row; ``punctuality_report`` keeps the top k of
each report with its rank. Both return one DataFrame holding all three reports, told
apart by ``Report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardyjet.functions.report import city_line, pair_line, punctual_line
from tardyjet.operators import metrics, rankings

PUNCTUAL = "punctual_airlines"
TO_CITY = "airlines_to_city"
WORST_PAIRS = "worst_pairs"

# Headings printed above each report, in report order.
HEADINGS = {
    PUNCTUAL: "Most punctual airlines (top {k}, lowest share of late departures):",
    TO_CITY: "Airlines with the most flights to {city} (top {k}):",
    WORST_PAIRS: "Airline and destination pairs with the highest mean arrival delay (top {k}):",
}


def report_lines(
    flights: DataFrame,
    city: str = "New York",
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """Every row of the three rankings as a text line: ``Report, Line``."""
    flights = metrics.flown_pair_parts(flights).checkpoint(eager=True)  # read once for all three
    punctual = metrics.airline_delay_shares(flights, carriers).select(
        F.lit(PUNCTUAL).alias("Report"), punctual_line("AirlineDesc", "DeparturesWithDelayPerc").alias("Line")
    )
    to_city = metrics.airline_city_counts(flights, city, carriers, airports).select(
        F.lit(TO_CITY).alias("Report"), city_line("AirlineDesc", "FlightsCount").alias("Line")
    )
    worst = metrics.airline_airport_lateness(flights, carriers, airports).select(
        F.lit(WORST_PAIRS).alias("Report"),
        pair_line("AirlineDesc", "DestAirportDesc", "AvgDelayTime").alias("Line"),
    )
    return punctual.unionByName(to_city).unionByName(worst)


def punctuality_report(
    flights: DataFrame,
    k: int = 3,
    city: str = "New York",
    carriers: DataFrame | None = None,
    airports: DataFrame | None = None,
) -> DataFrame:
    """Top k of each report as ``Report, Rank, Line``: most punctual airlines, most
    flights to ``city``, and worst airline/destination pairs by mean arrival lateness."""
    flights = metrics.flown_pair_parts(flights).checkpoint(eager=True)  # read once for all three
    punctual = rankings.top_punctual_airlines(flights, k, carriers).select(
        F.lit(PUNCTUAL).alias("Report"), "Rank", punctual_line("AirlineDesc", "DeparturesWithDelayPerc").alias("Line")
    )
    to_city = rankings.top_airlines_to_city(flights, city, k, carriers, airports).select(
        F.lit(TO_CITY).alias("Report"), "Rank", city_line("AirlineDesc", "FlightsCount").alias("Line")
    )
    worst = rankings.worst_airline_airport_pairs(flights, k, carriers, airports).select(
        F.lit(WORST_PAIRS).alias("Report"),
        "Rank",
        pair_line("AirlineDesc", "DestAirportDesc", "AvgDelayTime").alias("Line"),
    )
    return punctual.unionByName(to_city).unionByName(worst)


def format_report(rows, k: int = 3, city: str = "New York") -> str:
    """Renders collected ``punctuality_report`` rows (at most 3k) under their headings."""
    out = []
    for report, heading in HEADINGS.items():
        out.append("")
        out.append(heading.format(k=k, city=city))
        out.append("")
        for row in sorted((r for r in rows if r["Report"] == report), key=lambda r: r["Rank"]):
            out.append(row["Line"] if row["Line"] is not None else "null")
    return "\n".join(out)
