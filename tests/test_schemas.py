"""Every per-folder query returns exactly its documented columns and types."""

import pytest

from tardyjet.plans import folder_queries as fq

RAW = ("fl_date timestamp_ntz, op_carrier_airline_id bigint, op_carrier_fl_num int, origin_airport_id bigint, "
       "dest_airport_id bigint, dest_city_name string, dep_delay double, arr_delay double, cancelled double, "
       "source_file string, loaded_at timestamp")
ENRICHED = ("FL_DATE timestamp_ntz, OP_CARRIER_AIRLINE_ID bigint, AirlineDesc string, OP_CARRIER_FL_NUM int, "
            "ORIGIN_AIRPORT_ID bigint, OriginAirportDesc string, DEST_AIRPORT_ID bigint, DestAirportDesc string, "
            "DEST_CITY_NAME string, DepartureDelay int, ArrivalDelay int, IsCancelled boolean")

SCHEMAS = {
    "flights_normalize": "FL_DATE timestamp_ntz, OP_CARRIER_AIRLINE_ID bigint, OP_CARRIER_FL_NUM int, ORIGIN_AIRPORT_ID bigint, DEST_AIRPORT_ID bigint, DEST_CITY_NAME string, DepartureDelay int, ArrivalDelay int, IsCancelled boolean",
    "flight_enrichment": ENRICHED,
    "exclude_cancelled": RAW,
    "destination_contains": "fl_date timestamp_ntz, op_carrier_airline_id bigint, op_carrier_fl_num int, dest_airport_id bigint, DestAirportDesc string, dest_city_name string",
    "delay_rate_by_airline": "AirlineDesc string, DeparturesWithDelayPerc double",
    "flights_to_city_by_airline": "AirlineDesc string, FlightsCount bigint",
    "arrival_delay_by_airline_airport": "AirlineDesc string, DestAirportDesc string, AvgDelayTime double",
    "top_punctual_airlines": "Rank int, AirlineDesc string, DeparturesWithDelayPerc double",
    "top_airlines_to_city": "Rank int, AirlineDesc string, FlightsCount bigint",
    "worst_airline_airport_pairs": "Rank int, AirlineDesc string, DestAirportDesc string, AvgDelayTime double",
    "report_lines": "Report string, Line string",
    "imported_row_count": "RowCount bigint",
    "delay_rate_by_origin_airport": "ORIGIN_AIRPORT_ID bigint, OriginAirportDesc string, Flights bigint, DeparturesWithDelayPerc double",
    "top_punctual_airports": "Rank int, ORIGIN_AIRPORT_ID bigint, OriginAirportDesc string, Flights bigint, DeparturesWithDelayPerc double",
    "worst_destinations_per_airline": "OP_CARRIER_AIRLINE_ID bigint, AirlineDesc string, DEST_AIRPORT_ID bigint, DestAirportDesc string, AvgDelayTime double, Rank int",
    "cancellation_rate_by_airline": "OP_CARRIER_AIRLINE_ID bigint, AirlineDesc string, Flights bigint, Cancelled bigint, UnknownFlag bigint, CancellationRate double",
    "airline_scorecard": "OP_CARRIER_AIRLINE_ID bigint, AirlineDesc string, Flights bigint, CancellationRate double, LateShare double, MeanLateness double, LateRank int, LatenessRank int",
    "route_delay_stats": "ORIGIN_AIRPORT_ID bigint, DEST_AIRPORT_ID bigint, Flights bigint, MeanArrivalDelay double, MeanLateness double, LateShare double",
    "busiest_routes": "Rank int, ORIGIN_AIRPORT_ID bigint, DEST_AIRPORT_ID bigint, Flights bigint, Carriers bigint, MeanLateness double",
    "route_direction_asymmetry": "AirportA bigint, AirportB bigint, FlightsAB bigint, FlightsBA bigint, LatenessAB double, LatenessBA double, Gap double",
    "flight_number_route_spread": "OP_CARRIER_AIRLINE_ID bigint, OP_CARRIER_FL_NUM int, Flights bigint, Routes bigint, Days bigint",
    "airline_rank_by_airport": "DEST_AIRPORT_ID bigint, OP_CARRIER_AIRLINE_ID bigint, Flights bigint, MeanLateness double, Rank int, Airlines bigint",
    "airline_share_by_airport": "ORIGIN_AIRPORT_ID bigint, OP_CARRIER_AIRLINE_ID bigint, Departures bigint, Share double",
    "hub_concentration": "OP_CARRIER_AIRLINE_ID bigint, Departures bigint, Hub bigint, HubShare double, Origins bigint",
    "worst_days_per_airport": "ORIGIN_AIRPORT_ID bigint, FL_DATE timestamp_ntz, Flights bigint, MeanDepDelay double, Rank int",
    "delay_anomaly_days": "ORIGIN_AIRPORT_ID bigint, FL_DATE timestamp_ntz, Flights bigint, LateShare double, Mean double, SD double",
    "delay_recovery": "OP_CARRIER_AIRLINE_ID bigint, LateDepartures bigint, Recovered bigint, RecoveredShare double, MeanGain double",
    "delay_histogram": "OP_CARRIER_AIRLINE_ID bigint, Bucket int, Flights bigint, Share double",
    "exact_delay_percentiles": "OP_CARRIER_AIRLINE_ID bigint, N bigint, P50 int, P90 int, P99 int",
    "flight_year_month": "Year int, Month int, Flights bigint",
    "daily_airline_ontime": "FL_DATE timestamp_ntz, OP_CARRIER_AIRLINE_ID bigint, Flights bigint, Cancelled bigint, Flown bigint, LateDepartures bigint, AvgArrivalLateness double",
    "weekday_delay": "OP_CARRIER_AIRLINE_ID bigint, Weekday int, Flights bigint, Cancelled bigint, LateShare double",
    "rolling_7day_late_rate": "OP_CARRIER_AIRLINE_ID bigint, FL_DATE timestamp_ntz, Flights7 bigint, Late7 bigint, LateShare7 double",
    "month_over_month_delay": "OP_CARRIER_AIRLINE_ID bigint, Month date, Flights bigint, LateShare double, PrevLateShare double, Change double",
    "monthly_rollup": "Level string, Month date, OP_CARRIER_AIRLINE_ID bigint, ORIGIN_AIRPORT_ID bigint, Flights bigint, Cancelled bigint, LateDepartures bigint",
    "busiest_carrier_days": "OP_CARRIER_AIRLINE_ID bigint, FL_DATE timestamp_ntz, Flights bigint, ShareOfCarrier double, Rank int",
    "busiest_origin_days": "ORIGIN_AIRPORT_ID bigint, FL_DATE timestamp_ntz, Departures bigint, CancelledShare double, Rank int",
    "delay_cube": "Mask string, OP_CARRIER_AIRLINE_ID bigint, ORIGIN_AIRPORT_ID bigint, DEST_AIRPORT_ID bigint, Flights bigint, MeanLateness double",
    "unknown_lookup_codes": "Role string, Code bigint, Flights bigint",
    "duplicate_lookup_codes": "Lookup string, code bigint, Rows bigint, Descriptions array<string>",
    "lookup_distinct_codes": "Lookup string, RowCount bigint, DistinctCodes bigint, RepeatedCodes bigint",
    "airport_description_parse": "code bigint, City string, State string, Name string, Regular boolean",
    "city_airport_mismatch": "DEST_AIRPORT_ID bigint, DEST_CITY_NAME string, Flights bigint",
    "city_name_variants": "DEST_AIRPORT_ID bigint, NormalizedCity string, Spellings bigint, Flights bigint, MostCommon string",
    "exact_duplicate_flights": RAW + ", Copies bigint",
    "late_arriving_rows": "FlightMonth date, source_file string, LateRows bigint, MaxDaysLate int",
    "flight_record_validation": RAW + ", Reasons array<string>",
    "landing_csv_scan": "FL_DATE timestamp_ntz, OP_CARRIER_AIRLINE_ID bigint, OP_CARRIER_FL_NUM int, ORIGIN_AIRPORT_ID bigint, DEST_AIRPORT_ID bigint, DEST_CITY_NAME string, DEP_DELAY double, ARR_DELAY double, CANCELLED double, file_name string, line_no bigint",
    "landing_line_quarantine": "file_name string, line_no bigint, line string, Reason string",
    "padded_export_load": ENRICHED + ", file_name string, line_no bigint",
    "approx_distinct_routes": "OP_CARRIER_AIRLINE_ID bigint, ApproxRoutes double",
    "approx_distinct_flight_numbers": "ORIGIN_AIRPORT_ID bigint, ApproxFlightNumbers double",
    "approx_delay_percentiles": "OP_CARRIER_AIRLINE_ID bigint, N bigint, P50 int, P90 int, P99 int",
    "stored_flights_reload": ENRICHED,
    "schedule_reconciliation": "fl_date timestamp_ntz, op_carrier_airline_id bigint, op_carrier_fl_num int, origin_airport_id bigint, dest_airport_id bigint, Status string, Records bigint",
    "missed_connections": "OP_CARRIER_AIRLINE_ID bigint, AIRPORT_ID bigint, Connections bigint, Missed bigint, MissedShare double",
    "route_service_periods": "OP_CARRIER_AIRLINE_ID bigint, ORIGIN_AIRPORT_ID bigint, DEST_AIRPORT_ID bigint, Period int, FirstDate date, LastDate date, FlownDays bigint, Flights bigint",
    "published_figures_restatement": "Month date, OP_CARRIER_AIRLINE_ID bigint, PublishedFlights bigint, PublishedLateShare double, RevisedFlights bigint, RevisedLateShare double, Change double",
    "departure_hour_punctuality": "ORIGIN_AIRPORT_ID bigint, Hour int, Flights bigint, LateShare double, MeanLateness double",
    "delay_per_mile_by_airline": "OP_CARRIER_AIRLINE_ID bigint, Flights bigint, Miles double, LatenessMinutes bigint, DelayPerMile double",
    "daily_punctuality_mart": "FL_DATE timestamp_ntz, OP_CARRIER_AIRLINE_ID bigint, Flights bigint, Cancelled bigint, LateDepartures bigint, LatenessMinutes bigint",
    "flight_version_history": "fl_date timestamp_ntz, op_carrier_airline_id bigint, op_carrier_fl_num int, origin_airport_id bigint, Version int, dest_airport_id bigint, dest_city_name string, dep_delay double, arr_delay double, cancelled double, ValidFrom timestamp, ValidTo timestamp",
    "streaming_missing_flights": "fl_date timestamp_ntz, op_carrier_airline_id bigint, op_carrier_fl_num int, origin_airport_id bigint, dest_airport_id bigint, DueBy timestamp",
    "airline_route_overlap_sketch": "AirlineA bigint, AirlineB bigint, ApproxJaccard double",
    "heavy_hitter_routes": "ORIGIN_AIRPORT_ID bigint, DEST_AIRPORT_ID bigint, ApproxFlights bigint",
}


def _simple(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_columns_and_types(spark, sf001, name):
    from pyspark.sql.types import _parse_datatype_string

    expected = _parse_datatype_string(SCHEMAS[name])
    got = getattr(fq, name)(spark, sf001).schema
    assert _simple(got) == _simple(expected)
