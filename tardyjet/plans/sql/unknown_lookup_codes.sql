-- Flight codes missing from their lookup, with the rows using them.
SELECT 'carrier' AS Role, op_carrier_airline_id AS Code, COUNT(*)::BIGINT AS Flights FROM flight_records
WHERE op_carrier_airline_id IS NOT NULL AND op_carrier_airline_id NOT IN (SELECT code FROM carrier_lookup) GROUP BY 2
UNION ALL
SELECT 'origin', origin_airport_id, COUNT(*)::BIGINT FROM flight_records
WHERE origin_airport_id IS NOT NULL AND origin_airport_id NOT IN (SELECT code FROM airport_lookup) GROUP BY 2
UNION ALL
SELECT 'destination', dest_airport_id, COUNT(*)::BIGINT FROM flight_records
WHERE dest_airport_id IS NOT NULL AND dest_airport_id NOT IN (SELECT code FROM airport_lookup) GROUP BY 2
