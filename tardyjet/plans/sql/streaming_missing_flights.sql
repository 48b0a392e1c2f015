-- Planned flights without a record 45 days after the end of their day.
WITH planned AS (
  SELECT DISTINCT fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, dest_airport_id,
         (fl_date + INTERVAL 46 DAY) AT TIME ZONE 'UTC' AS DueBy
  FROM flight_schedule
)
SELECT * FROM planned p
WHERE DueBy < (SELECT MAX(loaded_at) FROM flight_records) AND NOT EXISTS (
  SELECT 1 FROM flight_records f
  WHERE f.fl_date = p.fl_date AND f.op_carrier_airline_id = p.op_carrier_airline_id AND f.op_carrier_fl_num = p.op_carrier_fl_num
    AND f.origin_airport_id = p.origin_airport_id AND f.dest_airport_id = p.dest_airport_id AND f.loaded_at <= p.DueBy)
