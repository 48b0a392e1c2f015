-- Punctuality of flown records by origin and planned departure hour.
WITH plans AS (
  SELECT fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id, ANY_VALUE(crs_dep_time) AS crs_dep_time
  FROM flight_schedule GROUP BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id
), flown AS (
  SELECT f.origin_airport_id, (p.crs_dep_time // 100)::INTEGER AS Hour,
         CASE WHEN isnan(f.dep_delay) THEN NULL ELSE TRY_CAST(trunc(f.dep_delay) AS INTEGER) END AS delay
  FROM flight_records f LEFT JOIN plans p USING (fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id)
  WHERE COALESCE(CASE WHEN isnan(f.cancelled) THEN NULL ELSE abs(f.cancelled) < 1 END, TRUE)
)
SELECT origin_airport_id AS ORIGIN_AIRPORT_ID, Hour, COUNT(*)::BIGINT AS Flights, AVG(CASE WHEN delay > 0 THEN 1 ELSE 0 END) AS LateShare,
       AVG(CASE WHEN delay < 0 THEN 0 ELSE delay END) AS MeanLateness
FROM flown GROUP BY origin_airport_id, Hour
