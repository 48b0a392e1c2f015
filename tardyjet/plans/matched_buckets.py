"""Flights and schedule stored in matching buckets, so that joining them moves no row.

Both tables are divided by the columns that name a flight into the same number of buckets. A join on
these columns then pairs bucket with bucket. Any number of reports can use one stored pair.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tardyjet.operators.corrections import PLAN_KEY

PLAN_MEASURES = ["crs_dep_time", "crs_elapsed_time", "distance"]

# A task sorts one bucket at a time: about this many rows fit in memory next to those of other tasks.
ROWS_PER_BUCKET = 300_000


def store_in_buckets(df: DataFrame, path: str, buckets: int, keys: list[str] = PLAN_KEY) -> None:
    """Writes ``df`` to ``path`` as one sorted file per bucket; fails if something is there."""
    name = f"buckets_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    writer.mode("errorifexists").option("path", path).saveAsTable(name)
    # the files stay; their buckets are declared again by whoever reads them
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_buckets(spark: SparkSession, path: str, schema: str, buckets: int, keys: list[str] = PLAN_KEY) -> DataFrame:
    """A table written by :func:`store_in_buckets`, in any session, with its buckets known to joins."""
    name, by = f"buckets_{uuid.uuid4().hex}", ", ".join(keys)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(name)


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Enough buckets for ``rows`` rows, and no fewer than the session's shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows // ROWS_PER_BUCKET)


def distinct_plans(schedule: DataFrame, buckets: int) -> DataFrame:
    """One plan for each flight, already dealt to ``buckets``, so that storing them moves no row again.

    Few plans are listed twice. Dealt before they are compared, a task holds one bucket's plans, not those of a whole file.
    """
    return schedule.select(*PLAN_KEY, *PLAN_MEASURES).repartition(buckets, *PLAN_KEY).dropDuplicates(PLAN_KEY)


def flights_with_plans(spark: SparkSession, flights: DataFrame, schedule: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Stores both tables in matching buckets below ``path`` and returns every flight record with its plan.

    A plan that is listed twice counts once. Records without a plan, or with a null in a column that
    names the flight, have null plan columns. ``buckets`` is by default the session's number of shuffle
    partitions, or more if the tables are large.
    """
    buckets = buckets or bucket_count(spark, max(flights.count(), schedule.count()))
    flights = flights.select(*PLAN_KEY, "dep_delay", "arr_delay", "cancelled")
    plans = distinct_plans(schedule, buckets)
    store_in_buckets(flights, f"{path}/flights", buckets)
    store_in_buckets(plans, f"{path}/schedule", buckets)
    return read_buckets(spark, f"{path}/flights", _columns(flights), buckets).join(
        read_buckets(spark, f"{path}/schedule", _columns(plans), buckets), PLAN_KEY, "left"
    )
