-- Lookup codes listed on more than one row, with their descriptions.
SELECT 'carrier_lookup' AS Lookup, code, COUNT(*)::BIGINT AS Rows,
       list_sort(list(description) FILTER (WHERE description IS NOT NULL)) AS Descriptions
FROM carrier_lookup GROUP BY code HAVING COUNT(*) > 1
UNION ALL
SELECT 'airport_lookup', code, COUNT(*)::BIGINT,
       list_sort(list(description) FILTER (WHERE description IS NOT NULL))
FROM airport_lookup GROUP BY code HAVING COUNT(*) > 1
