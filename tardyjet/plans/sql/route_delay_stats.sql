-- Delay profile of every origin/destination pair over flown flights.
WITH norm AS (
  SELECT fl_date AS FL_DATE, op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID,
         op_carrier_fl_num AS OP_CARRIER_FL_NUM, origin_airport_id AS ORIGIN_AIRPORT_ID,
         dest_airport_id AS DEST_AIRPORT_ID, dest_city_name AS DEST_CITY_NAME,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE TRY_CAST(trunc(dep_delay) AS INTEGER) END AS DepartureDelay,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE TRY_CAST(trunc(arr_delay) AS INTEGER) END AS ArrivalDelay,
         CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) >= 1 END AS IsCancelled
  FROM flight_records
),
flown AS (SELECT * FROM norm WHERE IsCancelled IS DISTINCT FROM TRUE)
SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, COUNT(*)::BIGINT AS Flights,
       AVG(ArrivalDelay) AS MeanArrivalDelay, AVG(CASE WHEN ArrivalDelay < 0 THEN 0 ELSE ArrivalDelay END) AS MeanLateness,
       COUNT(CASE WHEN ArrivalDelay > 0 THEN 1 END)::DOUBLE / NULLIF(COUNT(ArrivalDelay), 0) AS LateShare
FROM flown GROUP BY ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID
