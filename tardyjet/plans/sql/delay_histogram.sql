-- Arrival delays per carrier in 15-minute buckets clamped to [-60, 180].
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
per AS (
  SELECT OP_CARRIER_AIRLINE_ID,
         CAST(LEAST(GREATEST(15 * FLOOR(ArrivalDelay / 15.0), -60), 180) AS INTEGER) AS Bucket,
         COUNT(*)::BIGINT AS Flights
  FROM flown WHERE ArrivalDelay IS NOT NULL GROUP BY 1, 2
)
SELECT *, Flights::DOUBLE / SUM(Flights) OVER (PARTITION BY OP_CARRIER_AIRLINE_ID) AS Share FROM per
