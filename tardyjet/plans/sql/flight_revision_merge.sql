-- Current flights: per complete flight key the latest delivery; rows with a null key part once each.
WITH keyed AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id
           ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, dest_airport_id DESC NULLS LAST,
                    dest_city_name DESC NULLS LAST, dep_delay DESC NULLS LAST, arr_delay DESC NULLS LAST,
                    cancelled DESC NULLS LAST) AS r
  FROM flight_records
  WHERE fl_date IS NOT NULL AND op_carrier_airline_id IS NOT NULL AND op_carrier_fl_num IS NOT NULL
    AND origin_airport_id IS NOT NULL
)
SELECT fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id, dest_city_name, dep_delay, arr_delay, cancelled, source_file, loaded_at FROM keyed WHERE r = 1
UNION ALL
SELECT DISTINCT fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id, dest_city_name, dep_delay, arr_delay, cancelled, source_file, loaded_at FROM flight_records
WHERE fl_date IS NULL OR op_carrier_airline_id IS NULL OR op_carrier_fl_num IS NULL OR origin_airport_id IS NULL
