"""Every version of each flight with the time it was valid, extended as deliveries correct flights.

The table keeps one row for each time a flight landed; the rows that changed something are its versions.
It is partitioned by flight month. A delivery touches few months, and only these are rewritten, each
swapped in whole. Rows that repeat a version are kept too, so deliveries may come in any order.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardyjet.operators.corrections import FLIGHT_KEY, all_present
from tardyjet.operators.grouping import dealt_by
from tardyjet.plans.stores import MONTH, RAW_SCHEMA_DDL
from tardyjet.sources import store

STATE = ["dest_airport_id", "dest_city_name", "dep_delay", "arr_delay", "cancelled"]
_LANDED = [*FLIGHT_KEY, "loaded_at", "source_file", *STATE]


def flight_versions(landed: DataFrame) -> DataFrame:
    """What was known of each flight whenever it landed, with ``Version``, ``ValidFrom`` and ``ValidTo``.

    Of rows that landed at the same time, the greatest file name and then the greatest values count. A
    state starts a version if it differs from the one before; a row that repeats it has no ``Version``.
    Rows with a null in the flight's key are left out.
    """
    states = (
        dealt_by(landed.where(all_present(FLIGHT_KEY)), *FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY, "loaded_at")
        .agg(F.max(F.struct("source_file", *STATE)).alias("state"))
        .select(*FLIGHT_KEY, "loaded_at", "state.*")
    )
    by_time = Window.partitionBy(*FLIGHT_KEY).orderBy("loaded_at")
    differs = F.row_number().over(by_time) == 1
    for c in STATE:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(by_time))
    started = F.when(F.col("starts"), F.col("loaded_at"))
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    return (
        states.withColumn("starts", differs)
        .withColumns(
            {
                "Version": F.when(F.col("starts"), F.count_if("starts").over(by_time)).cast("int"),
                "ValidFrom": started,
                "ValidTo": F.when(F.col("starts"), F.min(started).over(later)),
            }
        )
        .drop("starts")
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{RAW_SCHEMA_DDL}, Version int, ValidFrom timestamp, ValidTo timestamp, {MONTH} date"
    return spark.read.schema(schema).parquet(path) if store.table_exists(spark, path) else spark.createDataFrame([], schema)


def extend_version_history(spark: SparkSession, delivered: DataFrame, path: str) -> None:
    """Adds delivered raw flight rows to the history at ``path``; adding them again changes nothing."""
    store.restore_partitions(spark, path)
    month = F.trunc(F.col("fl_date").cast("date"), "month")
    months = [r[0] for r in delivered.select(month).distinct().collect()]
    known = _read(spark, path).where(F.col(MONTH).isin(months))
    versions = flight_versions(delivered.select(_LANDED).unionByName(known.select(_LANDED))).withColumn(MONTH, month)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    versions.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(staging)
    store.replace_partitions(spark, staging, path)
    store.delete_own(spark, staging)


def read_version_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per version of each flight; ``ValidTo`` is null for the latest."""
    columns = [*FLIGHT_KEY, "Version", *STATE, "ValidFrom", "ValidTo"]
    return _read(spark, path).where("Version is not null").select(columns)


def flights_as_known(spark: SparkSession, path: str, moment: datetime.datetime) -> DataFrame:
    """Each flight as it was known at ``moment``, to reproduce a report of that time."""
    at = F.lit(moment)
    valid = (F.col("ValidFrom") <= at) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > at))
    return read_version_history(spark, path).where(valid)
