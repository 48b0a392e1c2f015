-- Periods in which a carrier flew a route, parted by gaps of more than 30 days.
WITH days AS (
  SELECT op_carrier_airline_id AS c, origin_airport_id AS o, dest_airport_id AS d, CAST(fl_date AS DATE) AS day, COUNT(*) AS n
  FROM flight_records
  WHERE op_carrier_airline_id IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL
    AND COALESCE(CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) < 1 END, TRUE)
  GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN day - LAG(day) OVER (PARTITION BY c, o, d ORDER BY day) <= 30 THEN 0 ELSE 1 END AS starts FROM days
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY c, o, d ORDER BY day)::INTEGER AS Period FROM marked
)
SELECT c AS OP_CARRIER_AIRLINE_ID, o AS ORIGIN_AIRPORT_ID, d AS DEST_AIRPORT_ID, Period, MIN(day) AS FirstDate, MAX(day) AS LastDate,
       COUNT(*)::BIGINT AS FlownDays, SUM(n)::BIGINT AS Flights
FROM numbered GROUP BY c, o, d, Period
