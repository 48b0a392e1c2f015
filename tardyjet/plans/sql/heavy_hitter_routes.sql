-- Routes carrying at least 0.5% of all rows with both airport codes.
WITH routes AS (
  SELECT origin_airport_id AS ORIGIN_AIRPORT_ID, dest_airport_id AS DEST_AIRPORT_ID, COUNT(*)::BIGINT AS ApproxFlights
  FROM flight_records WHERE origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM routes WHERE ApproxFlights >= 0.005 * (SELECT SUM(ApproxFlights) FROM routes)
