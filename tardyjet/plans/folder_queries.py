"""Ready-made queries over a folder of tables.

Each function takes a session and the folder holding ``flight_records``, ``flight_schedule``,
``carrier_lookup``, ``airport_lookup`` and ``landing_lines`` and returns a lazy
DataFrame (jobs that must store something first do so, then return what they stored).
They are thin: the work lives in ``tardyjet.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardyjet.functions.measures import is_flown
from tardyjet.operators import (
    analytics,
    corrections,
    enrich,
    metrics,
    models,
    network,
    quality,
    rankings,
    reports,
    schedule,
    sketches,
)
from tardyjet.plans import daily_mart, jobs, matched_buckets, stores, version_history
from tardyjet.session import new_work_dir
from tardyjet.sources import landing, tables
from tardyjet.streaming import jobs as streams
from tardyjet.streaming import missing_flights


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.flights_normalize(tables.read_flights(spark, folder))


def _lookups(spark: SparkSession, folder: str):
    return tables.read_carriers(spark, folder), tables.read_airports(spark, folder)


# --- import and punctuality reports -----------------------------------------------------


def flights_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder)


def flight_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return enrich.enrich_flights(tables.read_flights(spark, folder), carriers, airports)


def exclude_cancelled(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_flights(spark, folder).filter(is_flown("cancelled"))


def destination_contains(spark: SparkSession, folder: str, city: str = "New York") -> DataFrame:
    flights = tables.read_flights(spark, folder).select(
        F.col("fl_date"),
        F.col("op_carrier_airline_id"),
        F.col("op_carrier_fl_num"),
        F.col("dest_airport_id").alias("DEST_AIRPORT_ID"),
        F.col("dest_city_name"),
    )
    named = enrich.attach_destination(flights, tables.read_airports(spark, folder))
    kept = metrics.destination_contains(named, city)
    return kept.select(
        "fl_date",
        "op_carrier_airline_id",
        "op_carrier_fl_num",
        F.col("DEST_AIRPORT_ID").alias("dest_airport_id"),
        "DestAirportDesc",
        "dest_city_name",
    )


def delay_rate_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delay_rate_by_airline(_normalized(spark, folder), tables.read_carriers(spark, folder))


def flights_to_city_by_airline(spark: SparkSession, folder: str, city: str = "New York") -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return metrics.flights_to_city_by_airline(_normalized(spark, folder), city, carriers, airports)


def arrival_delay_by_airline_airport(spark: SparkSession, folder: str) -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return metrics.arrival_delay_by_airline_airport(_normalized(spark, folder), carriers, airports)


def top_punctual_airlines(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return rankings.top_punctual_airlines(_normalized(spark, folder), k, tables.read_carriers(spark, folder))


def top_airlines_to_city(spark: SparkSession, folder: str, city: str = "New York", k: int = 3) -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return rankings.top_airlines_to_city(_normalized(spark, folder), city, k, carriers, airports)


def worst_airline_airport_pairs(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return rankings.worst_airline_airport_pairs(_normalized(spark, folder), k, carriers, airports)


def report_lines(spark: SparkSession, folder: str, city: str = "New York") -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return reports.report_lines(_normalized(spark, folder), city, carriers, airports)


def imported_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.enriched_row_count(flight_enrichment(spark, folder))


def flight_import(spark: SparkSession, folder: str) -> DataFrame:
    """Imports into a fresh store below the shared folder and returns the stored rows."""
    result = jobs.flight_import(spark, folder, new_work_dir(spark, "enriched"))
    return jobs.read_enriched(spark, result.target)


def stored_flights_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Imports into a fresh store, then reloads the stored flights for analysis."""
    return jobs.read_enriched(spark, jobs.flight_import(spark, folder, new_work_dir(spark, "enriched")).target)


def punctuality_report(spark: SparkSession, folder: str, k: int = 3, city: str = "New York") -> DataFrame:
    """Imports into a fresh store, then prints and returns the reports on the stored table."""
    return jobs.import_and_report(spark, folder, new_work_dir(spark, "enriched"), k=k, city=city, show=True)


def import_and_report_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.import_and_report(spark, folder, new_work_dir(spark, "enriched"))


def delay_rate_by_origin_airport(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delay_rate_by_origin_airport(_normalized(spark, folder), tables.read_airports(spark, folder))


def top_punctual_airports(spark: SparkSession, folder: str, k: int = 3, min_flights: int = 1) -> DataFrame:
    return rankings.top_punctual_airports(_normalized(spark, folder), k, min_flights, tables.read_airports(spark, folder))


def worst_destinations_per_airline(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return rankings.worst_destinations_per_airline(_normalized(spark, folder), n, carriers, airports)


def cancellation_rate_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cancellation_rate_by_airline(_normalized(spark, folder), tables.read_carriers(spark, folder))


def airline_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.airline_scorecard(_normalized(spark, folder), tables.read_carriers(spark, folder))


# --- route, airport and calendar analytics ------------------------------------------------


def _analytics(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(analytics, name)(_normalized(spark, folder))

    run.__name__ = name
    run.__doc__ = getattr(analytics, name).__doc__
    return run


route_delay_stats = _analytics("route_delay_stats")
busiest_routes = _analytics("busiest_routes")
route_direction_asymmetry = _analytics("route_direction_asymmetry")
flight_number_route_spread = _analytics("flight_number_route_spread")
airline_rank_by_airport = _analytics("airline_rank_by_airport")
airline_share_by_airport = _analytics("airline_share_by_airport")
hub_concentration = _analytics("hub_concentration")
worst_days_per_airport = _analytics("worst_days_per_airport")
delay_anomaly_days = _analytics("delay_anomaly_days")
delay_recovery = _analytics("delay_recovery")
delay_histogram = _analytics("delay_histogram")
exact_delay_percentiles = _analytics("exact_delay_percentiles")
flight_year_month = _analytics("flight_year_month")
daily_airline_ontime = _analytics("daily_airline_ontime")
weekday_delay = _analytics("weekday_delay")
rolling_7day_late_rate = _analytics("rolling_7day_late_rate")
month_over_month_delay = _analytics("month_over_month_delay")
monthly_rollup = _analytics("monthly_rollup")
delay_cube = _analytics("delay_cube")


# --- data quality -----------------------------------------------------------------------


def unknown_lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return quality.unknown_lookup_codes(tables.read_flights(spark, folder), carriers, airports)


def duplicate_lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_lookup_codes(*_lookups(spark, folder))


def lookup_distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lookup_distinct_codes(*_lookups(spark, folder))


def airport_description_parse(spark: SparkSession, folder: str) -> DataFrame:
    return quality.airport_description_parse(tables.read_airports(spark, folder))


def city_airport_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.city_airport_mismatch(tables.read_flights(spark, folder), tables.read_airports(spark, folder))


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.city_name_variants(tables.read_flights(spark, folder))


def exact_duplicate_flights(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_duplicate_flights(tables.read_flights(spark, folder))


def late_arriving_rows(spark: SparkSession, folder: str, grace_days: int = 14) -> DataFrame:
    return quality.late_arriving_rows(tables.read_flights(spark, folder), grace_days)


def flight_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    carriers, airports = _lookups(spark, folder)
    return quality.flight_record_validation(tables.read_flights(spark, folder), carriers, airports)


# --- schedule and corrections -----------------------------------------------------------------


def _schedule_and_flights(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_schedule(spark, folder), tables.read_flights(spark, folder)


def schedule_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.schedule_reconciliation(*_schedule_and_flights(spark, folder))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.missed_connections(*_schedule_and_flights(spark, folder))


def route_service_periods(spark: SparkSession, folder: str, max_gap_days: int = 30) -> DataFrame:
    return schedule.route_service_periods(tables.read_flights(spark, folder), max_gap_days)


def published_figures_restatement(spark: SparkSession, folder: str, grace_days: int = 14) -> DataFrame:
    return corrections.published_figures_restatement(tables.read_flights(spark, folder), grace_days)


def _flights_with_plans(spark: SparkSession, folder: str) -> DataFrame:
    planned, flights = _schedule_and_flights(spark, folder)
    return matched_buckets.flights_with_plans(spark, flights, planned, new_work_dir(spark, "flights-with-plans"))


def departure_hour_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Stores flights and schedule in matching buckets, then reports by planned departure hour."""
    return schedule.departure_hour_punctuality(_flights_with_plans(spark, folder))


def delay_per_mile_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Stores flights and schedule in matching buckets, then reports lateness per mile."""
    return schedule.delay_per_mile_by_airline(_flights_with_plans(spark, folder))


# --- delivered files and stores ------------------------------------------------------------


def landing_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_csv_scan(tables.read_landing_lines(spark, folder))


def landing_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_line_quarantine(tables.read_landing_lines(spark, folder))


def padded_export_load(spark: SparkSession, folder: str) -> DataFrame:
    return landing.padded_export_load(tables.read_landing_lines(spark, folder))


def landing_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Imports delivered CSV lines into a fresh store and returns the stored rows."""
    carriers, airports = _lookups(spark, folder)
    work = new_work_dir(spark, "landing-import")
    stored, _ = stores.landing_csv_import(
        spark,
        tables.read_landing_lines(spark, folder),
        carriers,
        airports,
        target=f"{work}/enriched",
        quarantine_target=f"{work}/quarantine",
    )
    return stored


def airline_partitioned_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores enriched flights partitioned by carrier and counts the stored rows per carrier."""
    target = new_work_dir(spark, "by-carrier")
    stores.airline_partitioned_store(flight_enrichment(spark, folder), target)
    return stores.rows_per_carrier(stores.read_partitioned_store(spark, target))


def incremental_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every delivered file once into a fresh store and counts the stored rows per file."""
    carriers, airports = _lookups(spark, folder)
    target = new_work_dir(spark, "by-file")
    stores.incremental_file_load(spark, tables.read_flights(spark, folder), carriers, airports, target)
    stored = stores.read_incremental_store(spark, target)
    return stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("RowCount"))


def flight_revision_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merges all delivered flights into a fresh current-flights table and returns it."""
    return stores.flight_revision_merge(spark, tables.read_flights(spark, folder), new_work_dir(spark, "current"))


def daily_punctuality_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Brings a fresh daily mart up to date with every delivery, some files at a time, and returns it."""
    path = new_work_dir(spark, "daily-mart")
    daily_mart.load_waiting_deliveries(spark, tables.read_flights(spark, folder), path)
    return daily_mart.read_daily_mart(spark, path)


def flight_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every version of each delivered flight in a fresh history and returns it."""
    path = new_work_dir(spark, "version-history")
    version_history.extend_version_history(spark, tables.read_flights(spark, folder), path)
    return version_history.read_version_history(spark, path)


def lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Takes fresh lookup snapshots from the folder into a new snapshot folder."""
    return stores.lookup_refresh(spark, folder, new_work_dir(spark, "lookups"))


# --- streaming -----------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    work = new_work_dir(spark, purpose)
    return f"{work}/table", f"{work}/checkpoint"


def streaming_flight_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the enrichment stream over every landed row and returns the sink's rows."""
    carriers, airports = _lookups(spark, folder)
    sink, checkpoint = _stream_dirs(spark, "stream-enriched")
    streams.streaming_flight_enrichment(streams.read_flight_stream(spark, folder), carriers, airports, sink, checkpoint)
    return spark.read.parquet(sink)


def streaming_airline_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, "stream-delay-rate")
    streams.streaming_airline_delay_rate(streams.read_flight_stream(spark, folder), table, checkpoint)
    return spark.read.parquet(table)


def streaming_daily_counts(spark: SparkSession, folder: str, lateness_days: int = 45) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, "stream-daily")
    streams.streaming_daily_counts(
        streams.read_flight_stream(spark, folder), table, f"{table}-closed", checkpoint, lateness_days
    )
    return spark.read.parquet(table).select("FL_DATE", "Flights", "Cancelled", "DroppedLate")


def streaming_dedup(spark: SparkSession, folder: str) -> DataFrame:
    sink, checkpoint = _stream_dirs(spark, "stream-dedup")
    streams.streaming_dedup(streams.read_flight_stream(spark, folder), sink, checkpoint)
    return spark.read.parquet(sink).drop("landed_on")


def streaming_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    table, checkpoint = _stream_dirs(spark, "stream-current")
    streams.streaming_revision_upsert(streams.read_flight_stream(spark, folder), table, checkpoint)
    return stores.read_current(spark, table)


def streaming_missing_flights(spark: SparkSession, folder: str, lateness_days: int = 45) -> DataFrame:
    """Watches schedule and records until both have come and returns the flights reported as missing."""
    table, checkpoint = _stream_dirs(spark, "stream-missing")
    planned = streams.read_flight_stream(spark, folder, "flight_schedule*.parquet")
    missing_flights.streaming_missing_flights(planned, streams.read_flight_stream(spark, folder), table, checkpoint, lateness_days)
    return missing_flights.read_missing_flights(spark, table)


# --- route network ---------------------------------------------------------------------------


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return network.route_edges(tables.read_flights(spark, folder))


def airport_route_components(spark: SparkSession, folder: str) -> DataFrame:
    return network.connected_components(_edges(spark, folder))


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return network.pagerank(_edges(spark, folder))


def airport_hop_distance(spark: SparkSession, folder: str, start: int | None = None) -> DataFrame:
    flights = tables.read_flights(spark, folder)
    if start is None:
        start = network.busiest_origin(flights)
    return network.hop_distances(network.route_edges(flights), start)


def two_leg_reach(spark: SparkSession, folder: str) -> DataFrame:
    return network.two_leg_reach(_edges(spark, folder))


# --- sketches and samples ----------------------------------------------------------------------


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_routes(_normalized(spark, folder))


def approx_distinct_flight_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_flight_numbers(_normalized(spark, folder))


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_delay_percentiles(_normalized(spark, folder))


def airline_route_overlap_sketch(spark: SparkSession, folder: str, min_similarity: float = 0.05) -> DataFrame:
    return sketches.airline_route_overlap_sketch(_normalized(spark, folder), min_similarity)


def heavy_hitter_routes(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_routes(_normalized(spark, folder))


def sampled_delay_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.sampled_delay_rate(_normalized(spark, folder))


# --- models --------------------------------------------------------------------------------


def late_arrival_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.late_arrival_classifier(_normalized(spark, folder), new_work_dir(spark, "late-arrival-model"))


def arrival_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.arrival_delay_regression(_normalized(spark, folder), new_work_dir(spark, "arrival-delay-model"))


def cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.cancellation_model(_normalized(spark, folder), new_work_dir(spark, "cancellation-model"))


def airline_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.airline_profile_clusters(_normalized(spark, folder))


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_scan_inferred(tables.read_landing_lines(spark, folder))
busiest_carrier_days = _analytics("busiest_carrier_days")
busiest_origin_days = _analytics("busiest_origin_days")
