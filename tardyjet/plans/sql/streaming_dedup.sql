-- Final contents of the dedup stream's sink: each distinct raw row once.
SELECT DISTINCT * FROM flight_records
