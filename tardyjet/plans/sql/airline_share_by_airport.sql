-- Each airline's share of departures at every origin airport.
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
  SELECT ORIGIN_AIRPORT_ID, OP_CARRIER_AIRLINE_ID, COUNT(*)::BIGINT AS Departures
  FROM norm WHERE ORIGIN_AIRPORT_ID IS NOT NULL AND OP_CARRIER_AIRLINE_ID IS NOT NULL GROUP BY 1, 2
)
SELECT *, Departures::DOUBLE / SUM(Departures) OVER (PARTITION BY ORIGIN_AIRPORT_ID) AS Share FROM per
