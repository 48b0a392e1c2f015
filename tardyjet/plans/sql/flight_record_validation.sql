-- Raw flights breaking a basic rule, with their reasons in rule order.
WITH r AS (
  SELECT f.*, list_filter([
    CASE WHEN op_carrier_airline_id IS NULL OR origin_airport_id IS NULL OR dest_airport_id IS NULL THEN 'null_code' END,
    CASE WHEN op_carrier_airline_id IS NOT NULL AND op_carrier_airline_id NOT IN (SELECT code FROM carrier_lookup) THEN 'unknown_carrier' END,
    CASE WHEN (origin_airport_id IS NOT NULL AND origin_airport_id NOT IN (SELECT code FROM airport_lookup))
           OR (dest_airport_id IS NOT NULL AND dest_airport_id NOT IN (SELECT code FROM airport_lookup)) THEN 'unknown_airport' END,
    CASE WHEN origin_airport_id = dest_airport_id THEN 'same_airport' END,
    CASE WHEN cancelled IS NOT NULL AND (isnan(cancelled) OR cancelled NOT IN (0.0, 1.0)) THEN 'bad_flag' END,
    CASE WHEN isnan(dep_delay) OR isnan(arr_delay) THEN 'bad_delay' END
  ], lambda x: x IS NOT NULL) AS Reasons
  FROM flight_records f
)
SELECT * FROM r WHERE len(Reasons) > 0
