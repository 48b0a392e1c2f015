-- Every version of each flight with the time it was valid.
WITH landed AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, loaded_at
           ORDER BY source_file DESC, dest_airport_id DESC NULLS LAST, dest_city_name DESC NULLS LAST, dep_delay DESC NULLS LAST,
                    arr_delay DESC NULLS LAST, cancelled DESC NULLS LAST) AS r
  FROM flight_records
  WHERE op_carrier_airline_id IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin_airport_id IS NOT NULL
), compared AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR dest_airport_id IS DISTINCT FROM LAG(dest_airport_id) OVER w
            OR dest_city_name IS DISTINCT FROM LAG(dest_city_name) OVER w OR dep_delay IS DISTINCT FROM LAG(dep_delay) OVER w
            OR arr_delay IS DISTINCT FROM LAG(arr_delay) OVER w OR cancelled IS DISTINCT FROM LAG(cancelled) OVER w AS starts
  FROM landed WHERE r = 1
  WINDOW w AS (PARTITION BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id ORDER BY loaded_at)
)
SELECT fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, (ROW_NUMBER() OVER w)::INTEGER AS Version,
       dest_airport_id, dest_city_name, dep_delay, arr_delay, cancelled, loaded_at AS ValidFrom, LEAD(loaded_at) OVER w AS ValidTo
FROM compared WHERE starts
WINDOW w AS (PARTITION BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id ORDER BY loaded_at)
