-- Per-airline scorecard with dense ranks on late share and mean lateness.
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
  SELECT n.FL_DATE, n.OP_CARRIER_AIRLINE_ID, c.description AS AirlineDesc, n.OP_CARRIER_FL_NUM,
         n.ORIGIN_AIRPORT_ID, NULL AS OriginAirportDesc,
         n.DEST_AIRPORT_ID, NULL AS DestAirportDesc, n.DEST_CITY_NAME,
         n.DepartureDelay, n.ArrivalDelay, n.IsCancelled
  FROM norm n
  LEFT JOIN carrier_lookup c ON c.code = n.OP_CARRIER_AIRLINE_ID
),
flown AS (SELECT * FROM enriched WHERE IsCancelled IS DISTINCT FROM TRUE),
card AS (
  SELECT OP_CARRIER_AIRLINE_ID, AirlineDesc, COUNT(*)::BIGINT AS Flights,
         COUNT(CASE WHEN IsCancelled THEN 1 END)::DOUBLE / NULLIF(COUNT(IsCancelled), 0) AS CancellationRate,
         COUNT(CASE WHEN IsCancelled IS DISTINCT FROM TRUE AND DepartureDelay > 0 THEN 1 END)::DOUBLE
           / NULLIF(COUNT(CASE WHEN IsCancelled IS DISTINCT FROM TRUE THEN 1 END), 0) AS LateShare,
         AVG(CASE WHEN IsCancelled IS DISTINCT FROM TRUE THEN CASE WHEN ArrivalDelay < 0 THEN 0 ELSE ArrivalDelay END END) AS MeanLateness
  FROM enriched GROUP BY OP_CARRIER_AIRLINE_ID, AirlineDesc
)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY LateShare NULLS LAST) AS INTEGER) AS LateRank,
          CAST(DENSE_RANK() OVER (ORDER BY MeanLateness NULLS LAST) AS INTEGER) AS LatenessRank
FROM card
