"""Batch jobs: import raw flights into the enriched store, then report from the store.

Jobs take explicit paths. ``source`` is a folder holding ``flight_records``,
``carrier_lookup`` and ``airport_lookup`` as Parquet tables; targets are Parquet
folders written all-or-nothing (see ``sources.store``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardyjet.operators.enrich import enrich_flights
from tardyjet.operators.reports import format_report, punctuality_report
from tardyjet.plans.stores import ENRICHED_SCHEMA
from tardyjet.sources import csv_files, store, tables


@dataclass
class ImportResult:
    target: str
    row_count: int


def enriched_row_count(enriched: DataFrame) -> DataFrame:
    """One row, ``RowCount``: enriched rows, cancelled and unknown flags included."""
    return enriched.agg(F.count(F.lit(1)).alias("RowCount"))


def flight_import(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> ImportResult:
    """Enriches raw flights with carrier and airport names and stores them as Parquet.

    The fact is read once, by the write; the row count then comes from the stored
    files' footers, without reading their data. Fails before reading anything if
    ``target`` exists and ``overwrite`` is false.
    """
    if store.table_exists(spark, target) and not overwrite:
        raise store.TargetExistsError(f"{target} already exists; pass overwrite=True to replace it")
    return store_enriched(
        tables.read_flights(spark, source),
        tables.read_carriers(spark, source),
        tables.read_airports(spark, source),
        target,
        overwrite,
    )


def store_enriched(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame, target: str, overwrite: bool = False
) -> ImportResult:
    """Enriches raw flights and stores them at ``target`` (all-or-nothing); counts the stored rows."""
    store.write_parquet_atomic(enrich_flights(flights, carriers, airports), target, overwrite=overwrite)
    return ImportResult(target=target, row_count=read_enriched(flights.sparkSession, target).count())


def flight_import_csv(
    spark: SparkSession,
    flights_csv: str,
    carriers_csv: str,
    airports_csv: str,
    target: str,
    overwrite: bool = False,
) -> ImportResult:
    """The import job over delivered CSV files (raw flights and the two lookups)."""
    if store.table_exists(spark, target) and not overwrite:
        raise store.TargetExistsError(f"{target} already exists; pass overwrite=True to replace it")
    return store_enriched(
        csv_files.read_flights_csv(spark, flights_csv),
        csv_files.read_lookup_csv(spark, carriers_csv),
        csv_files.read_lookup_csv(spark, airports_csv),
        target,
        overwrite,
    )


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The stored enriched flights, bound by name to the declared columns and types.

    Names match whatever their case or place, and other stored columns are left out. A declared column
    that the stored table lacks is an error that names it.
    """
    stored = spark.read.parquet(path)
    names = {name.lower(): name for name in stored.columns}
    missing = [f.name for f in ENRICHED_SCHEMA if f.name.lower() not in names]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return stored.select(*[F.col(names[f.name.lower()]).cast(f.dataType).alias(f.name) for f in ENRICHED_SCHEMA])


def run_report(spark: SparkSession, enriched_path: str, k: int = 3, city: str = "New York") -> DataFrame:
    """The three punctuality reports over the stored enriched table."""
    return punctuality_report(read_enriched(spark, enriched_path), k=k, city=city)


def import_and_report(
    spark: SparkSession,
    source: str,
    target: str,
    overwrite: bool = False,
    k: int = 3,
    city: str = "New York",
    show: bool = False,
) -> DataFrame:
    """Imports ``source`` into ``target``, then reports from what was stored.

    The import finishes (and its table is in place) before any report is planned, so
    the reports always read the stored result. A rerun with ``overwrite`` replaces the
    table whole; without it, an existing target stops the run before reporting.
    """
    result = flight_import(spark, source, target, overwrite=overwrite)
    report = run_report(spark, result.target, k=k, city=city)
    if show:
        print(f"Imported {result.row_count} rows into {result.target}")
        print(format_report(report.collect(), k=k, city=city))
    return report
