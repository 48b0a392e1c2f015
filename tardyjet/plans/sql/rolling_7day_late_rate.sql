-- Seven-day trailing late-departure share per carrier and day.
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
  SELECT OP_CARRIER_AIRLINE_ID, FL_DATE, COUNT(*)::BIGINT AS n,
         COUNT(CASE WHEN DepartureDelay > 0 THEN 1 END)::BIGINT AS late
  FROM flown WHERE OP_CARRIER_AIRLINE_ID IS NOT NULL GROUP BY 1, 2
)
SELECT a.OP_CARRIER_AIRLINE_ID, a.FL_DATE, SUM(b.n)::BIGINT AS Flights7, SUM(b.late)::BIGINT AS Late7,
       SUM(b.late)::DOUBLE / SUM(b.n) AS LateShare7
FROM per a JOIN per b ON a.OP_CARRIER_AIRLINE_ID = b.OP_CARRIER_AIRLINE_ID
  AND b.FL_DATE BETWEEN a.FL_DATE - INTERVAL 6 DAY AND a.FL_DATE
GROUP BY 1, 2
