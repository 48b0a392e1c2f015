-- Both lookup snapshots, rows exactly as upstream has them.
SELECT 'L_AIRLINE_ID' AS Lookup, code AS Code, description AS Description FROM carrier_lookup
UNION ALL
SELECT 'L_AIRPORT_ID', code, description FROM airport_lookup
