-- Each carrier's busiest origin airport and its share of departures.
WITH norm AS (
  SELECT fl_date AS FL_DATE, op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID,
         op_carrier_fl_num AS OP_CARRIER_FL_NUM, origin_airport_id AS ORIGIN_AIRPORT_ID,
         dest_airport_id AS DEST_AIRPORT_ID, dest_city_name AS DEST_CITY_NAME,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE TRY_CAST(trunc(dep_delay) AS INTEGER) END AS DepartureDelay,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE TRY_CAST(trunc(arr_delay) AS INTEGER) END AS ArrivalDelay,
         CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) >= 1 END AS IsCancelled
  FROM flight_records
),
per AS (
  SELECT OP_CARRIER_AIRLINE_ID, ORIGIN_AIRPORT_ID, COUNT(*)::BIGINT AS n
  FROM norm WHERE OP_CARRIER_AIRLINE_ID IS NOT NULL AND ORIGIN_AIRPORT_ID IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY OP_CARRIER_AIRLINE_ID ORDER BY n DESC, ORIGIN_AIRPORT_ID) AS r,
         SUM(n) OVER (PARTITION BY OP_CARRIER_AIRLINE_ID) AS total,
         COUNT(*) OVER (PARTITION BY OP_CARRIER_AIRLINE_ID) AS origins
  FROM per
)
SELECT OP_CARRIER_AIRLINE_ID, total::BIGINT AS Departures, ORIGIN_AIRPORT_ID AS Hub,
       n::DOUBLE / total AS HubShare, origins::BIGINT AS Origins
FROM ranked WHERE r = 1
