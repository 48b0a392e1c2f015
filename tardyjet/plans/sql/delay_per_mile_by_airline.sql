-- Minutes of arrival lateness per mile flown, per carrier.
WITH plans AS (
  SELECT fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id, ANY_VALUE(distance) AS distance
  FROM flight_schedule GROUP BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id
), used AS (
  SELECT f.op_carrier_airline_id, p.distance,
         CASE WHEN isnan(f.arr_delay) THEN NULL ELSE TRY_CAST(trunc(f.arr_delay) AS INTEGER) END AS delay
  FROM flight_records f JOIN plans p USING (fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id)
  WHERE COALESCE(CASE WHEN isnan(f.cancelled) THEN NULL ELSE abs(f.cancelled) < 1 END, TRUE)
)
SELECT op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID, COUNT(*)::BIGINT AS Flights, SUM(distance) AS Miles,
       SUM(CASE WHEN delay < 0 THEN 0 ELSE delay END)::BIGINT AS LatenessMinutes,
       SUM(CASE WHEN delay < 0 THEN 0 ELSE delay END) / NULLIF(SUM(distance), 0) AS DelayPerMile
FROM used WHERE delay IS NOT NULL AND distance IS NOT NULL GROUP BY op_carrier_airline_id
