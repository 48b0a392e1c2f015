-- Flights that are only planned or only recorded; null equals null.
WITH planned AS (
  SELECT DISTINCT fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id FROM flight_schedule
), recorded AS (
  SELECT fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id, COUNT(*)::BIGINT AS Records
  FROM flight_records GROUP BY ALL
)
SELECT p.*, 'missing' AS Status, 0::BIGINT AS Records FROM planned p ANTI JOIN recorded r
  USING (fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id)
UNION ALL
SELECT r.fl_date, r.op_carrier_airline_id, r.op_carrier_fl_num, r.origin_airport_id, r.dest_airport_id,
       CASE WHEN r.fl_date IS NULL OR r.op_carrier_airline_id IS NULL OR r.op_carrier_fl_num IS NULL OR r.origin_airport_id IS NULL
              OR r.dest_airport_id IS NULL THEN 'incomplete' ELSE 'unplanned' END, r.Records
FROM recorded r ANTI JOIN planned p
  USING (fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id)
