-- Arrival lateness both ways of airport pairs flown in both directions.
WITH norm AS (
  SELECT fl_date AS FL_DATE, op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID,
         op_carrier_fl_num AS OP_CARRIER_FL_NUM, origin_airport_id AS ORIGIN_AIRPORT_ID,
         dest_airport_id AS DEST_AIRPORT_ID, dest_city_name AS DEST_CITY_NAME,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE TRY_CAST(trunc(dep_delay) AS INTEGER) END AS DepartureDelay,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE TRY_CAST(trunc(arr_delay) AS INTEGER) END AS ArrivalDelay,
         CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) >= 1 END AS IsCancelled
  FROM flight_records
),
flown AS (SELECT * FROM norm WHERE IsCancelled IS DISTINCT FROM TRUE),
routes AS (
  SELECT ORIGIN_AIRPORT_ID AS o, DEST_AIRPORT_ID AS d, COUNT(*)::BIGINT AS n, AVG(CASE WHEN ArrivalDelay < 0 THEN 0 ELSE ArrivalDelay END) AS lat
  FROM flown WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND DEST_AIRPORT_ID IS NOT NULL AND ORIGIN_AIRPORT_ID <> DEST_AIRPORT_ID
  GROUP BY 1, 2
)
SELECT a.o AS AirportA, a.d AS AirportB, a.n AS FlightsAB, b.n AS FlightsBA,
       a.lat AS LatenessAB, b.lat AS LatenessBA, a.lat - b.lat AS Gap
FROM routes a JOIN routes b ON a.o = b.d AND a.d = b.o WHERE a.o < a.d
