-- Planned connections per carrier and airport, and those that delays or cancellations broke.
WITH records AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id
           ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, cancelled DESC NULLS LAST,
                    dep_delay DESC NULLS LAST, arr_delay DESC NULLS LAST) AS r
  FROM flight_records
), flights AS (
  SELECT p.op_carrier_airline_id AS carrier, p.origin_airport_id AS o, p.dest_airport_id AS d,
         epoch(p.fl_date) / 60 + p.crs_dep_time // 100 * 60 + p.crs_dep_time % 100 AS departs, p.crs_elapsed_time AS elapsed,
         COALESCE(CASE WHEN isnan(f.cancelled) THEN NULL ELSE abs(f.cancelled) >= 1 END, FALSE) AS off,
         COALESCE(CASE WHEN isnan(f.dep_delay) THEN NULL ELSE TRY_CAST(trunc(f.dep_delay) AS INTEGER) END, 0) AS dep,
         COALESCE(CASE WHEN isnan(f.arr_delay) THEN NULL ELSE TRY_CAST(trunc(f.arr_delay) AS INTEGER) END, 0) AS arr
  FROM (SELECT DISTINCT * FROM flight_schedule WHERE crs_dep_time IS NOT NULL AND crs_elapsed_time IS NOT NULL) p
  JOIN records f ON f.r = 1 AND p.fl_date = f.fl_date AND p.op_carrier_airline_id = f.op_carrier_airline_id
   AND p.op_carrier_fl_num = f.op_carrier_fl_num AND p.origin_airport_id = f.origin_airport_id AND p.dest_airport_id = f.dest_airport_id
), pairs AS (
  SELECT b.carrier, b.o AS airport, a.off OR b.off OR b.departs + b.dep - (a.departs + a.elapsed + a.arr) < 30 AS missed
  FROM flights a JOIN flights b ON a.carrier = b.carrier AND a.d = b.o AND b.d <> a.o
   AND b.departs BETWEEN a.departs + a.elapsed + 45 AND a.departs + a.elapsed + 180
)
SELECT carrier AS OP_CARRIER_AIRLINE_ID, airport AS AIRPORT_ID, COUNT(*)::BIGINT AS Connections,
       COUNT(CASE WHEN missed THEN 1 END)::BIGINT AS Missed, COUNT(CASE WHEN missed THEN 1 END) / COUNT(*)::DOUBLE AS MissedShare
FROM pairs GROUP BY carrier, airport
