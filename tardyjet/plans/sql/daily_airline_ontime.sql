-- Daily punctuality per carrier.
WITH norm AS (
  SELECT fl_date AS FL_DATE, op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID,
         op_carrier_fl_num AS OP_CARRIER_FL_NUM, origin_airport_id AS ORIGIN_AIRPORT_ID,
         dest_airport_id AS DEST_AIRPORT_ID, dest_city_name AS DEST_CITY_NAME,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE TRY_CAST(trunc(dep_delay) AS INTEGER) END AS DepartureDelay,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE TRY_CAST(trunc(arr_delay) AS INTEGER) END AS ArrivalDelay,
         CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) >= 1 END AS IsCancelled
  FROM flight_records
)
SELECT FL_DATE, OP_CARRIER_AIRLINE_ID, COUNT(*)::BIGINT AS Flights,
       COUNT(CASE WHEN IsCancelled THEN 1 END)::BIGINT AS Cancelled,
       COUNT(CASE WHEN IsCancelled IS DISTINCT FROM TRUE THEN 1 END)::BIGINT AS Flown,
       COUNT(CASE WHEN IsCancelled IS DISTINCT FROM TRUE AND DepartureDelay > 0 THEN 1 END)::BIGINT AS LateDepartures,
       AVG(CASE WHEN IsCancelled IS DISTINCT FROM TRUE THEN CASE WHEN ArrivalDelay < 0 THEN 0 ELSE ArrivalDelay END END) AS AvgArrivalLateness
FROM norm GROUP BY FL_DATE, OP_CARRIER_AIRLINE_ID
