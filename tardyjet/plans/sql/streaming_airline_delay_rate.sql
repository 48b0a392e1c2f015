-- Final running late-departure share per carrier over flown rows.
SELECT op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID, COUNT(*)::BIGINT AS Flights,
       COUNT(CASE WHEN NOT isnan(dep_delay) AND TRY_CAST(trunc(dep_delay) AS INTEGER) > 0 THEN 1 END)::BIGINT AS LateDepartures,
       COUNT(CASE WHEN NOT isnan(dep_delay) AND TRY_CAST(trunc(dep_delay) AS INTEGER) > 0 THEN 1 END)::DOUBLE / COUNT(*) AS DeparturesWithDelayPerc
FROM flight_records WHERE cancelled IS NULL OR isnan(cancelled) OR abs(cancelled) < 1
GROUP BY 1
