"""Data-quality checks on raw flights and on the two lookups.

Raw flights use the lower-case source columns; lookups are ``code, description``.
Checks against a lookup join only its distinct codes (size-checked broadcast), so a
code listed twice never multiplies flight rows here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardyjet.operators.grouping import dealt_by
from tardyjet.session import bounded_broadcast

RAW_COLUMNS = [
    "fl_date",
    "op_carrier_airline_id",
    "op_carrier_fl_num",
    "origin_airport_id",
    "dest_airport_id",
    "dest_city_name",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "source_file",
    "loaded_at",
]
# Those by which rows can be dealt to tasks before whole rows are compared: all but the doubles.
DEALT_COLUMNS = [c for c in RAW_COLUMNS if c not in ("dep_delay", "arr_delay", "cancelled")]

_ROLES = [
    ("carrier", "op_carrier_airline_id", "carrier"),
    ("origin", "origin_airport_id", "airport"),
    ("destination", "dest_airport_id", "airport"),
]


def normalized_text(col: str | Column) -> Column:
    """Text compared loosely: white space runs collapsed to one space, trimmed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def known_codes(lookup: DataFrame, flag: str) -> DataFrame:
    """Distinct lookup codes with a constant ``flag`` column set to true."""
    return lookup.select(F.col("code").alias(f"{flag}_code")).distinct().withColumn(flag, F.lit(True))


def unknown_lookup_codes(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Non-null codes used by flights but missing from their lookup: ``Role, Code, Flights``.

    The flights are read once and counted per role and code; only these counts meet the lookups.
    """
    lookups = {"carrier": carriers, "airport": airports}
    codes = F.explode(F.array(*[F.struct(F.lit(role).alias("Role"), F.col(column).alias("Code")) for role, column, _ in _ROLES]))
    used = flights.select(codes.alias("used")).select("used.*").where("Code is not null")
    counted = used.groupBy("Role", "Code").agg(F.count(F.lit(1)).alias("Flights"))
    for role, _, lookup_name in _ROLES:
        lookup = lookups[lookup_name]
        known = lookup.select(F.lit(role).alias("Role"), F.col("code").alias("Code"))
        counted = counted.join(bounded_broadcast(known, part_of=lookup), ["Role", "Code"], "left_anti")
    return counted


def duplicate_lookup_codes(carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes listed on more than one row of a lookup, with every non-null description, sorted."""

    def dupes(lookup: DataFrame, name: str) -> DataFrame:
        per = lookup.groupBy("code").agg(
            F.count(F.lit(1)).alias("Rows"), F.sort_array(F.collect_list("description")).alias("Descriptions")
        )
        return per.filter(F.col("Rows") > 1).select(F.lit(name).alias("Lookup"), "code", "Rows", "Descriptions")

    return dupes(carriers, "carrier_lookup").unionByName(dupes(airports, "airport_lookup"))


def lookup_distinct_codes(carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Per lookup: rows, distinct codes (null counting as one) and codes on several rows."""

    def check(lookup: DataFrame, name: str) -> DataFrame:
        per = lookup.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
        return per.agg(
            F.lit(name).alias("Lookup"),
            F.sum("n").cast("long").alias("RowCount"),
            F.count(F.lit(1)).alias("DistinctCodes"),
            F.count(F.when(F.col("n") > 1, 1)).alias("RepeatedCodes"),
        )

    return check(carriers, "carrier_lookup").unionByName(check(airports, "airport_lookup"))


def airport_description_parse(airports: DataFrame) -> DataFrame:
    """Splits ``<city>, <state>: <name>`` descriptions; irregular ones get nulls and ``Regular`` false.

    Name is the text after the first ': '; before it, State follows the last ', ' and
    City precedes it.
    """
    d = F.col("description")
    parts = airports.select(
        "code",
        d.alias("d"),
        F.substring_index(d, ": ", 1).alias("head"),
        F.instr(d, ": ").alias("colon"),
    ).withColumn("state", F.substring_index("head", ", ", -1))
    regular = F.col("d").isNotNull() & (F.col("colon") > 0) & (F.instr("head", ", ") > 0)
    city = F.expr("substring(head, 1, length(head) - length(state) - 2)")
    name = F.expr("substring(d, colon + 2)")
    return parts.select(
        "code",
        F.when(regular, F.trim(city)).alias("City"),
        F.when(regular, F.trim("state")).alias("State"),
        F.when(regular, F.trim(name)).alias("Name"),
        F.coalesce(regular, F.lit(False)).alias("Regular"),
    )


def airport_cities(airports: DataFrame) -> DataFrame:
    """Per airport code, the set of normalised cities its descriptions name (text before ': ')."""
    d = F.col("description")
    city = F.when(F.instr(d, ": ") > 0, normalized_text(F.substring_index(d, ": ", 1)))
    return airports.select(F.col("code").alias("DEST_AIRPORT_ID"), city.alias("city")).filter(
        F.col("city").isNotNull()
    ).groupBy("DEST_AIRPORT_ID").agg(F.collect_set("city").alias("Cities"))


def city_airport_mismatch(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Destination city names that match none of the destination airport's cities.

    Rows are counted per (airport, city text) first; the comparison and the lookup
    join then run once per distinct pair.
    """
    per = (
        flights.filter(F.col("dest_city_name").isNotNull())
        .groupBy(F.col("dest_airport_id").alias("DEST_AIRPORT_ID"), F.col("dest_city_name").alias("DEST_CITY_NAME"))
        .agg(F.count(F.lit(1)).alias("Flights"))
    )
    cities = bounded_broadcast(airport_cities(airports))
    joined = per.join(cities, "DEST_AIRPORT_ID", "inner")
    mismatch = ~F.array_contains("Cities", normalized_text("DEST_CITY_NAME"))
    return joined.filter(mismatch).select("DEST_AIRPORT_ID", "DEST_CITY_NAME", "Flights")


def city_name_variants(flights: DataFrame) -> DataFrame:
    """Destination city spellings that differ only in case or white space, per airport."""
    per = (
        flights.filter(F.col("dest_city_name").isNotNull())
        .groupBy(F.col("dest_airport_id").alias("DEST_AIRPORT_ID"), F.col("dest_city_name").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per.groupBy("DEST_AIRPORT_ID", normalized_text("raw").alias("NormalizedCity")).agg(
        F.count(F.lit(1)).alias("Spellings"),
        F.sum("n").alias("Flights"),
        F.min_by("raw", F.struct(-F.col("n"), F.col("raw"))).alias("MostCommon"),
    )
    return grouped.filter(F.col("Spellings") >= 2)


def exact_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Raw rows delivered more than once, identical in all columns, with their ``Copies``.

    Spark groups null with null and NaN with NaN, as the check requires.
    """
    return (
        dealt_by(flights, *DEALT_COLUMNS)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("Copies"))
        .filter(F.col("Copies") >= 2)
    )


def late_arriving_rows(flights: DataFrame, grace_days: int = 14) -> DataFrame:
    """Rows that landed more than ``grace_days`` after their flight month closed (UTC).

    A month closes at midnight UTC on the first day of the next month. Times are
    compared in microseconds since the epoch, so the session time zone plays no part.
    """
    day = F.col("fl_date").cast("date")
    month = F.trunc(day, "month")
    close_micros = F.unix_date(F.add_months(month, 1)).cast("long") * F.lit(86_400_000_000)
    after = F.unix_micros("loaded_at") - close_micros
    late = flights.select(
        month.alias("FlightMonth"), "source_file", after.alias("after")
    ).filter(F.col("after") > F.lit(grace_days * 86_400_000_000))
    return late.groupBy("FlightMonth", "source_file").agg(
        F.count(F.lit(1)).alias("LateRows"),
        F.max(F.floor(F.col("after") / F.lit(86_400_000_000))).cast("int").alias("MaxDaysLate"),
    )


def validation_reasons(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Raw flights with ``Reasons``: the rules each row breaks, in rule order (may be empty)."""
    carrier_codes = bounded_broadcast(known_codes(carriers, "carrier_known"), part_of=carriers)
    airport_codes = bounded_broadcast(known_codes(airports, "airport_known"), part_of=airports)
    origin_codes = airport_codes.select(F.col("airport_known_code").alias("o_code"), F.col("airport_known").alias("o_known"))
    dest_codes = airport_codes.select(F.col("airport_known_code").alias("d_code"), F.col("airport_known").alias("d_known"))
    joined = (
        flights.join(carrier_codes, F.col("op_carrier_airline_id") == F.col("carrier_known_code"), "left")
        .join(origin_codes, F.col("origin_airport_id") == F.col("o_code"), "left")
        .join(dest_codes, F.col("dest_airport_id") == F.col("d_code"), "left")
    )
    carrier, origin, dest = F.col("op_carrier_airline_id"), F.col("origin_airport_id"), F.col("dest_airport_id")
    flag = F.col("cancelled")
    rules = [
        ("null_code", carrier.isNull() | origin.isNull() | dest.isNull()),
        ("unknown_carrier", carrier.isNotNull() & F.col("carrier_known").isNull()),
        (
            "unknown_airport",
            (origin.isNotNull() & F.col("o_known").isNull()) | (dest.isNotNull() & F.col("d_known").isNull()),
        ),
        ("same_airport", origin == dest),
        ("bad_flag", flag.isNotNull() & (F.isnan(flag) | ~flag.isin(0.0, 1.0))),
        ("bad_delay", F.isnan("dep_delay") | F.isnan("arr_delay")),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return joined.select(*RAW_COLUMNS, reasons.alias("Reasons"))


def flight_record_validation(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Raw rows breaking at least one rule, unchanged, with their ``Reasons``."""
    return validation_reasons(flights, carriers, airports).filter(F.size("Reasons") > 0)


def passing_flights(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Raw rows breaking no rule, unchanged."""
    return validation_reasons(flights, carriers, airports).filter(F.size("Reasons") == 0).drop("Reasons")
