-- Raw flights that flew: known-cancelled rows dropped, unknown flags kept.
SELECT * FROM flight_records
WHERE isnan(cancelled) OR cancelled IS NULL OR abs(cancelled) < 1
