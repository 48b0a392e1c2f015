-- Each carrier's three days with most flown flights and their share of its flown flights.
WITH days AS (
  SELECT op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID, fl_date AS FL_DATE, COUNT(*)::BIGINT AS Flights
  FROM flight_records
  WHERE op_carrier_airline_id IS NOT NULL AND (cancelled IS NULL OR isnan(cancelled) OR abs(cancelled) < 1)
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, Flights::DOUBLE / SUM(Flights) OVER (PARTITION BY OP_CARRIER_AIRLINE_ID) AS ShareOfCarrier,
         CAST(ROW_NUMBER() OVER (PARTITION BY OP_CARRIER_AIRLINE_ID ORDER BY Flights DESC, FL_DATE) AS INTEGER) AS Rank
  FROM days
)
SELECT * FROM ranked WHERE Rank <= 3
