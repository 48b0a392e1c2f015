-- Flights, cancellations and late departures with month/airline/origin subtotals.
WITH norm AS (
  SELECT fl_date AS FL_DATE, op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID,
         op_carrier_fl_num AS OP_CARRIER_FL_NUM, origin_airport_id AS ORIGIN_AIRPORT_ID,
         dest_airport_id AS DEST_AIRPORT_ID, dest_city_name AS DEST_CITY_NAME,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE TRY_CAST(trunc(dep_delay) AS INTEGER) END AS DepartureDelay,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE TRY_CAST(trunc(arr_delay) AS INTEGER) END AS ArrivalDelay,
         CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) >= 1 END AS IsCancelled
  FROM flight_records
),
base AS (
  SELECT CAST(date_trunc('month', FL_DATE) AS DATE) AS Month, OP_CARRIER_AIRLINE_ID, ORIGIN_AIRPORT_ID,
         CASE WHEN IsCancelled THEN 1 ELSE 0 END AS c,
         CASE WHEN IsCancelled IS DISTINCT FROM TRUE AND DepartureDelay > 0 THEN 1 ELSE 0 END AS l
  FROM norm
)
SELECT CASE GROUPING(Month, OP_CARRIER_AIRLINE_ID, ORIGIN_AIRPORT_ID)
         WHEN 0 THEN 'month_airline_origin' WHEN 1 THEN 'month_airline' WHEN 3 THEN 'month' ELSE 'all' END AS Level,
       Month, OP_CARRIER_AIRLINE_ID, ORIGIN_AIRPORT_ID, COUNT(*)::BIGINT AS Flights,
       SUM(c)::BIGINT AS Cancelled, SUM(l)::BIGINT AS LateDepartures
FROM base GROUP BY ROLLUP (Month, OP_CARRIER_AIRLINE_ID, ORIGIN_AIRPORT_ID)
