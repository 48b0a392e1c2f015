"""Readers for the flight fact and its two lookups.

Every reader takes the folder that holds the tables and returns a lazy DataFrame over
one Parquet table, so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
FLIGHT_SCHEDULE = "flight_schedule"
CARRIER_LOOKUP = "carrier_lookup"
AIRPORT_LOOKUP = "airport_lookup"
LANDING_LINES = "landing_lines"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight rows: lower-case columns, delays and flag as doubles."""
    return read_table(spark, folder, FLIGHT_RECORDS)


def read_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Published plan: one row per planned flight, some listed more than once."""
    return read_table(spark, folder, FLIGHT_SCHEDULE)


def read_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier lookup: ``code bigint, description string``."""
    return read_table(spark, folder, CARRIER_LOOKUP)


def read_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airport lookup: ``code bigint, description string``."""
    return read_table(spark, folder, AIRPORT_LOOKUP)


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivered text, one row per line: ``file_name, line_no, line``."""
    return read_table(spark, folder, LANDING_LINES)
