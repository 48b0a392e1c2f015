"""Reading delivered CSV files straight from a folder, as the original import job did.

Raw flight files have a quoted header, quoted flight numbers, city names holding a
comma, and a trailing comma on every line (which Spark reads as one extra, unnamed
column). Lookup files hold ``Code, Description`` with quoted values. Everything is read
as text and then bound to the declared columns by name and cast, so a column order
that differs from the declared one, or the extra trailing column, cannot shift values
into the wrong columns. Files read together must share one header order; files with
differing headers are read as text lines instead (``sources.landing``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw flight columns as delivered, with the type each is bound to.
RAW_FLIGHT_TYPES = {
    "FL_DATE": "timestamp_ntz",
    "OP_CARRIER_AIRLINE_ID": "bigint",
    "OP_CARRIER_FL_NUM": "int",
    "ORIGIN_AIRPORT_ID": "bigint",
    "DEST_AIRPORT_ID": "bigint",
    "DEST_CITY_NAME": "string",
    "DEP_DELAY": "double",
    "ARR_DELAY": "double",
    "CANCELLED": "double",
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or folder with a header row, every column as text (no inference pass)."""
    return spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("mode", "PERMISSIVE").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV file or folder with a header row, each column typed from its values in a pass of its own.

    The unnamed last column that a comma at the end of every line makes is left out.
    """
    df = spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)
    last = f"_c{len(df.columns) - 1}"
    return df.drop(last) if df.columns[-1] == last else df


def _typed(col: str, kind: str):
    c = F.trim(F.col(col))
    if kind == "timestamp_ntz":
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd")).cast("timestamp_ntz")
    if kind == "string":
        return F.col(col)
    return c.try_cast(kind)


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Binds ``df`` to ``types`` by column name (case-insensitive) and casts; a value that
    does not parse is null. A declared column that is missing is an error."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [name for name in types if name.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[_typed(by_lower[name.lower()], kind).alias(name) for name, kind in types.items()])


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw flights from CSV in the lower-case layout the rest of the library reads."""
    typed = conform(read_csv_text(spark, path), RAW_FLIGHT_TYPES)
    return typed.select(*[F.col(name).alias(name.lower()) for name in RAW_FLIGHT_TYPES])


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """A code/description lookup from CSV as ``code bigint, description string``."""
    typed = conform(read_csv_text(spark, path), {"Code": "bigint", "Description": "string"})
    return typed.select(F.col("Code").alias("code"), F.col("Description").alias("description"))
