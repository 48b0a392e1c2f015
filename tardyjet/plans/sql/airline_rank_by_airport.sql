-- Airlines at each destination ranked by mean arrival lateness.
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
  SELECT DEST_AIRPORT_ID, OP_CARRIER_AIRLINE_ID, COUNT(*)::BIGINT AS Flights, AVG(CASE WHEN ArrivalDelay < 0 THEN 0 ELSE ArrivalDelay END) AS MeanLateness
  FROM flown WHERE DEST_AIRPORT_ID IS NOT NULL AND OP_CARRIER_AIRLINE_ID IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(RANK() OVER (PARTITION BY DEST_AIRPORT_ID ORDER BY MeanLateness NULLS LAST) AS INTEGER) AS Rank,
       COUNT(*) OVER (PARTITION BY DEST_AIRPORT_ID)::BIGINT AS Airlines
FROM per
