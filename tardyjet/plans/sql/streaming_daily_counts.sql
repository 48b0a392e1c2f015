-- Final daily counts with rows landing over 45 days after the flight day counted as too late.
WITH r AS (
  SELECT fl_date, epoch_us(loaded_at) <= epoch_us(CAST(fl_date AS TIMESTAMP)) + 46 * 86400000000 AS in_time,
         CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) >= 1 END AS c
  FROM flight_records
)
SELECT fl_date AS FL_DATE, COUNT(CASE WHEN in_time THEN 1 END)::BIGINT AS Flights,
       COUNT(CASE WHEN in_time AND c THEN 1 END)::BIGINT AS Cancelled,
       COUNT(CASE WHEN NOT in_time THEN 1 END)::BIGINT AS DroppedLate
FROM r GROUP BY 1
