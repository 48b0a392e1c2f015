-- Raw flight rows delivered more than once, with their number of copies.
SELECT *, COUNT(*)::BIGINT AS Copies FROM flight_records GROUP BY ALL HAVING COUNT(*) >= 2
