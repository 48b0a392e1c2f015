-- Late-departure share of flown flights per origin airport.
WITH norm AS (
  SELECT fl_date AS FL_DATE, op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID,
         op_carrier_fl_num AS OP_CARRIER_FL_NUM, origin_airport_id AS ORIGIN_AIRPORT_ID,
         dest_airport_id AS DEST_AIRPORT_ID, dest_city_name AS DEST_CITY_NAME,
         CASE WHEN isnan(dep_delay) THEN NULL ELSE TRY_CAST(trunc(dep_delay) AS INTEGER) END AS DepartureDelay,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE TRY_CAST(trunc(arr_delay) AS INTEGER) END AS ArrivalDelay,
         CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) >= 1 END AS IsCancelled
  FROM flight_records
),
enriched AS (
  SELECT n.FL_DATE, n.OP_CARRIER_AIRLINE_ID, NULL AS AirlineDesc, n.OP_CARRIER_FL_NUM,
         n.ORIGIN_AIRPORT_ID, o.description AS OriginAirportDesc,
         n.DEST_AIRPORT_ID, NULL AS DestAirportDesc, n.DEST_CITY_NAME,
         n.DepartureDelay, n.ArrivalDelay, n.IsCancelled
  FROM norm n
  LEFT JOIN airport_lookup o ON o.code = n.ORIGIN_AIRPORT_ID
),
flown AS (SELECT * FROM enriched WHERE IsCancelled IS DISTINCT FROM TRUE)
SELECT ORIGIN_AIRPORT_ID, OriginAirportDesc, COUNT(*)::BIGINT AS Flights,
       SUM(CASE WHEN DepartureDelay > 0 THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS DeparturesWithDelayPerc
FROM flown GROUP BY ORIGIN_AIRPORT_ID, OriginAirportDesc
