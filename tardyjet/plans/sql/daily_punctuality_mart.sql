-- Daily punctuality per carrier over each flight's latest record; rows with a null in the key count once each.
WITH latest AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id
           ORDER BY loaded_at DESC, source_file DESC, cancelled DESC NULLS LAST, dep_delay DESC NULLS LAST, arr_delay DESC NULLS LAST) AS r
  FROM flight_records
  WHERE op_carrier_airline_id IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin_airport_id IS NOT NULL
), counted AS (
  SELECT fl_date, op_carrier_airline_id, dep_delay, arr_delay, cancelled FROM latest WHERE r = 1
  UNION ALL
  SELECT fl_date, op_carrier_airline_id, dep_delay, arr_delay, cancelled FROM (
    SELECT DISTINCT * FROM flight_records
    WHERE op_carrier_airline_id IS NULL OR op_carrier_fl_num IS NULL OR origin_airport_id IS NULL)
), norm AS (
  SELECT fl_date, op_carrier_airline_id, COALESCE(CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) < 1 END, TRUE) AS flown,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE TRY_CAST(trunc(dep_delay) AS INTEGER) END AS dep,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE TRY_CAST(trunc(arr_delay) AS INTEGER) END AS arr
  FROM counted
)
SELECT fl_date AS FL_DATE, op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID, COUNT(*)::BIGINT AS Flights,
       COUNT(CASE WHEN NOT flown THEN 1 END)::BIGINT AS Cancelled, COUNT(CASE WHEN flown AND dep > 0 THEN 1 END)::BIGINT AS LateDepartures,
       SUM(CASE WHEN flown AND arr > 0 THEN arr ELSE 0 END)::BIGINT AS LatenessMinutes
FROM norm GROUP BY fl_date, op_carrier_airline_id
