-- Destination city spellings differing only in case or white space.
WITH per AS (
  SELECT dest_airport_id AS DEST_AIRPORT_ID, dest_city_name AS raw, COUNT(*) AS n
  FROM flight_records WHERE dest_city_name IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT DEST_AIRPORT_ID, lower(trim(regexp_replace(raw, '\s+', ' ', 'g'))) AS NormalizedCity, raw, n,
         ROW_NUMBER() OVER (PARTITION BY DEST_AIRPORT_ID, lower(trim(regexp_replace(raw, '\s+', ' ', 'g'))) ORDER BY n DESC, raw) AS r
  FROM per
)
SELECT DEST_AIRPORT_ID, NormalizedCity, COUNT(*)::BIGINT AS Spellings, SUM(n)::BIGINT AS Flights,
       MAX(CASE WHEN r = 1 THEN raw END) AS MostCommon
FROM g GROUP BY 1, 2 HAVING COUNT(*) >= 2
