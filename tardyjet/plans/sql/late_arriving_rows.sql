-- Rows landing more than 14 days after their flight month closed.
WITH r AS (
  SELECT CAST(date_trunc('month', fl_date) AS DATE) AS FlightMonth, source_file,
         epoch_us(loaded_at) - epoch_us(CAST(CAST(date_trunc('month', fl_date) AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)) AS after
  FROM flight_records
)
SELECT FlightMonth, source_file, COUNT(*)::BIGINT AS LateRows, CAST(MAX(floor(after / 86400000000)) AS INTEGER) AS MaxDaysLate
FROM r WHERE after > 14 * 86400000000 GROUP BY 1, 2
