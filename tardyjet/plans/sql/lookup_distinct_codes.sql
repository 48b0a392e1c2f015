-- Rows, distinct codes and repeated codes of each lookup.
SELECT 'carrier_lookup' AS Lookup, COUNT(*)::BIGINT AS RowCount, COUNT(DISTINCT code)::BIGINT + MAX(CASE WHEN code IS NULL THEN 1 ELSE 0 END) AS DistinctCodes,
       (SELECT COUNT(*) FROM (SELECT code FROM carrier_lookup GROUP BY code HAVING COUNT(*) > 1))::BIGINT AS RepeatedCodes
FROM carrier_lookup
UNION ALL
SELECT 'airport_lookup', COUNT(*)::BIGINT, COUNT(DISTINCT code)::BIGINT + MAX(CASE WHEN code IS NULL THEN 1 ELSE 0 END),
       (SELECT COUNT(*) FROM (SELECT code FROM airport_lookup GROUP BY code HAVING COUNT(*) > 1))::BIGINT
FROM airport_lookup
