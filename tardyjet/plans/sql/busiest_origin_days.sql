-- Each origin airport's three busiest days by departures, with the share known cancelled.
WITH days AS (
  SELECT origin_airport_id AS ORIGIN_AIRPORT_ID, fl_date AS FL_DATE, COUNT(*)::BIGINT AS Departures,
         COUNT(CASE WHEN NOT isnan(cancelled) AND abs(cancelled) >= 1 THEN 1 END) AS c
  FROM flight_records WHERE origin_airport_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT ORIGIN_AIRPORT_ID, FL_DATE, Departures, c::DOUBLE / Departures AS CancelledShare,
         CAST(ROW_NUMBER() OVER (PARTITION BY ORIGIN_AIRPORT_ID ORDER BY Departures DESC, FL_DATE) AS INTEGER) AS Rank
  FROM days
)
SELECT * FROM ranked WHERE Rank <= 3
