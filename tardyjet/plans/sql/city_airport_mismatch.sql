-- Destination city names matching none of the airport's described cities.
WITH cities AS (
  SELECT code, lower(trim(regexp_replace(split_part(description, ': ', 1), '\s+', ' ', 'g'))) AS city FROM airport_lookup WHERE contains(description, ': ')
)
SELECT dest_airport_id AS DEST_AIRPORT_ID, dest_city_name AS DEST_CITY_NAME, COUNT(*)::BIGINT AS Flights
FROM flight_records f
WHERE dest_city_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM cities c WHERE c.code = f.dest_airport_id)
  AND NOT EXISTS (SELECT 1 FROM cities c WHERE c.code = f.dest_airport_id AND c.city = lower(trim(regexp_replace(f.dest_city_name, '\s+', ' ', 'g'))))
GROUP BY 1, 2
