-- Monthly late share per carrier next to the previous month's.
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
m AS (
  SELECT OP_CARRIER_AIRLINE_ID, CAST(date_trunc('month', FL_DATE) AS DATE) AS Month, COUNT(*)::BIGINT AS Flights,
         COUNT(CASE WHEN DepartureDelay > 0 THEN 1 END)::DOUBLE / COUNT(*) AS LateShare
  FROM flown WHERE OP_CARRIER_AIRLINE_ID IS NOT NULL GROUP BY 1, 2
)
SELECT a.OP_CARRIER_AIRLINE_ID, a.Month, a.Flights, a.LateShare, p.LateShare AS PrevLateShare,
       a.LateShare - p.LateShare AS Change
FROM m a LEFT JOIN m p ON p.OP_CARRIER_AIRLINE_ID = a.OP_CARRIER_AIRLINE_ID
  AND p.Month = CAST(a.Month - INTERVAL 1 MONTH AS DATE)
