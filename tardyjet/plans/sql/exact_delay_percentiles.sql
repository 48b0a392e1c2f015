-- Exact nearest-rank P50, P90 and P99 of arrival delay per carrier.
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
ranked AS (
  SELECT OP_CARRIER_AIRLINE_ID, ArrivalDelay AS v,
         ROW_NUMBER() OVER (PARTITION BY OP_CARRIER_AIRLINE_ID ORDER BY ArrivalDelay) AS i,
         COUNT(*) OVER (PARTITION BY OP_CARRIER_AIRLINE_ID) AS n
  FROM flown WHERE ArrivalDelay IS NOT NULL
)
SELECT OP_CARRIER_AIRLINE_ID, MAX(n)::BIGINT AS N,
       MIN(CASE WHEN i >= GREATEST((n * 50 + 99) // 100, 1) THEN v END)::INTEGER AS P50,
       MIN(CASE WHEN i >= GREATEST((n * 90 + 99) // 100, 1) THEN v END)::INTEGER AS P90,
       MIN(CASE WHEN i >= GREATEST((n * 99 + 99) // 100, 1) THEN v END)::INTEGER AS P99
FROM ranked GROUP BY OP_CARRIER_AIRLINE_ID
