"""Structured Streaming jobs over flight rows as they land.

Flight rows arrive as Parquet files in a landing folder (``flight_records*.parquet``).
Every job takes a streaming DataFrame of raw flight rows, a sink location and a
checkpoint location. Progress and operator state live in the checkpoint, so a job
stopped at any point and started again with the same locations neither loses nor
repeats rows. Sinks are either Spark's exactly-once Parquet file sink (append-only
results) or a Parquet table upserted per micro-batch with an all-or-nothing rewrite,
which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardyjet.functions.measures import cancelled_flag, is_flown, late_departure, whole_minutes
from tardyjet.operators.corrections import PLAN_KEY
from tardyjet.operators.enrich import enrich_flights
from tardyjet.operators.quality import RAW_COLUMNS
from tardyjet.plans.stores import merge_into_current
from tardyjet.sources import store


def read_flight_stream(
    spark: SparkSession, folder: str, pattern: str = "flight_records*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw flight rows from Parquet files landing in ``folder``, as a stream.

    The schema is taken from the files already there.
    """
    path = f"{folder}/{pattern}"  # matches single files and folders of part files alike
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_stream(writer, until_done: bool) -> StreamingQuery:
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


# --- append-only results -----------------------------------------------------------------


def streaming_flight_enrichment(
    stream: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    sink: str,
    checkpoint: str,
    until_done: bool = True,
) -> StreamingQuery:
    """Enriches each landing row with carrier and airport names and appends it to ``sink``.

    The lookups are static tables joined to the stream (broadcast after a size check);
    the file sink's commit log makes every row land exactly once across restarts.
    """
    enriched = enrich_flights(stream, carriers, airports)
    writer = enriched.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return run_stream(writer.outputMode("append"), until_done)


def distinct_rows(batch: DataFrame, rows_per_task: int = 300_000) -> DataFrame:
    """Each distinct raw row of ``batch`` once, with about ``rows_per_task`` rows in a task.

    Rows are dealt to tasks by landing time before they are compared, so a task holds only its share however
    large the files are, and writes to few landing days. Rows that landed at the same moment are told apart by flight.
    """
    tasks = 1 + batch.count() // rows_per_task
    return batch.repartitionByRange(tasks, "loaded_at", *PLAN_KEY).dropDuplicates(RAW_COLUMNS)


def streaming_dedup(
    stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Passes each distinct raw row on once, dropping later identical arrivals.

    Rows may land in any order. ``sink`` is partitioned by landing day (``landed_on``); exact
    repeats carry the same ``loaded_at``, so each batch is compared only with the days it
    touches. A replayed batch finds its rows already there and adds nothing.
    """

    def add_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = distinct_rows(batch).withColumn("landed_on", F.to_date("loaded_at"))
        if store.path_exists(spark, sink):
            known = spark.read.schema(rows.schema).parquet(sink)
            known = known.join(F.broadcast(rows.select("landed_on").distinct()), "landed_on", "left_semi")
            rows = rows.join(known, [rows[c].eqNullSafe(known[c]) for c in RAW_COLUMNS], "left_anti")
        rows.write.mode("append").partitionBy("landed_on").parquet(sink)

    return run_stream(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_new), until_done)


# --- upserted tables ------------------------------------------------------------------------


def _upsert_by_key(table: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: replaces rows of ``table`` that share ``keys`` with the batch's rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.table_exists(spark, table):
            current = spark.read.parquet(table)
            kept = current.join(batch.select(*keys), [current[k].eqNullSafe(batch[k]) for k in keys], "left_anti")
            merged = kept.unionByName(batch)
        else:
            merged = batch
        store.write_parquet_atomic(merged, table, overwrite=True)

    return write


def streaming_airline_delay_rate(
    stream: DataFrame, table: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Running late-departure share per carrier, upserted into ``table`` after each batch.

    Counts are kept by Spark's streaming aggregation state (in the checkpoint); each
    batch emits only the carriers it changed, and those rows replace their old values.
    """
    flown = stream.filter(is_flown("cancelled"))
    counts = flown.groupBy(F.col("op_carrier_airline_id").alias("OP_CARRIER_AIRLINE_ID")).agg(
        F.count(F.lit(1)).alias("Flights"),
        F.sum(late_departure(whole_minutes("dep_delay"))).cast("long").alias("LateDepartures"),
    )
    rates = counts.withColumn("DeparturesWithDelayPerc", F.col("LateDepartures") / F.col("Flights"))
    writer = (
        rates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_by_key(table, ["OP_CARRIER_AIRLINE_ID"]))
    )
    return run_stream(writer, until_done)


def daily_counts_stream(stream: DataFrame, lateness_days: int = 45) -> DataFrame:
    """Per flight day: rows in time, cancelled rows in time, rows too late, and closing time.

    A row is too late when it landed more than ``lateness_days`` after the end of its
    flight day (UTC). The day closes at that moment; ``LastLoaded`` is the newest
    landing time seen for the day.
    """
    day_micros = F.unix_date(F.col("fl_date").cast("date")).cast("long") * F.lit(86_400_000_000)
    close_micros = day_micros + F.lit((1 + lateness_days) * 86_400_000_000)
    in_time = F.unix_micros("loaded_at") <= close_micros
    flagged = stream.select(
        F.col("fl_date").alias("FL_DATE"),
        in_time.alias("in_time"),
        cancelled_flag("cancelled").alias("cancelled"),
        F.unix_micros("loaded_at").alias("loaded"),
        close_micros.alias("close"),
    )
    return flagged.groupBy("FL_DATE").agg(
        F.count(F.when(F.col("in_time"), 1)).alias("Flights"),
        F.count(F.when(F.col("in_time") & F.col("cancelled"), 1)).alias("Cancelled"),
        F.count(F.when(~F.col("in_time"), 1)).alias("DroppedLate"),
        F.max("close").alias("CloseMicros"),
        F.max("loaded").alias("LastLoaded"),
    )


def streaming_daily_counts(
    stream: DataFrame,
    table: str,
    closed_table: str,
    checkpoint: str,
    lateness_days: int = 45,
    until_done: bool = True,
) -> StreamingQuery:
    """Daily flights and cancellations as rows land, closing each day after its lateness.

    ``table`` always holds every day's current counts, including rows that came too
    late (``DroppedLate``), so none is silently lost. Once the newest landing time seen
    passes a day's closing time, the day is appended to ``closed_table`` exactly once.
    """
    counts = daily_counts_stream(stream, lateness_days)
    upsert = _upsert_by_key(table, ["FL_DATE"])

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        spark = batch.sparkSession
        current = spark.read.parquet(table)
        newest = current.agg(F.max("LastLoaded")).first()[0]
        if newest is None:
            return
        closed = current.filter(F.col("CloseMicros") < F.lit(newest)).select("FL_DATE", "Flights", "Cancelled", "DroppedLate")
        if store.path_exists(spark, closed_table):
            closed = closed.join(spark.read.parquet(closed_table).select("FL_DATE"), "FL_DATE", "left_anti")
        store.append_parquet(closed, closed_table)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_stream(writer, until_done)


def streaming_revision_upsert(stream: DataFrame, table: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Keeps the current-flights table at ``table`` up to date as deliveries land.

    Each micro-batch is merged with ``merge_into_current``: only the flight months the
    batch touches are rewritten, and the merge is idempotent, so a replayed batch after
    a restart leaves the table as it was.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(batch.sparkSession, batch, table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_stream(writer, until_done)
