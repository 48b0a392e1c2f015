-- Rows per calendar year and month of the flight date.
SELECT CAST(year(fl_date) AS INTEGER) AS Year, CAST(month(fl_date) AS INTEGER) AS Month, COUNT(*)::BIGINT AS Flights
FROM flight_records GROUP BY 1, 2
