-- Monthly late-departure share per carrier, 14 days after the month's end and after all deliveries.
WITH rows_ AS (
  SELECT *, CAST(date_trunc('month', fl_date) AS DATE) AS Month,
         epoch_us(loaded_at) <= epoch_us(date_trunc('month', fl_date) + INTERVAL 1 MONTH + INTERVAL 14 DAY) AS early
  FROM flight_records
  WHERE op_carrier_airline_id IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin_airport_id IS NOT NULL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id
              ORDER BY loaded_at DESC, source_file DESC, cancelled DESC NULLS LAST, dep_delay DESC NULLS LAST) AS last_,
         ROW_NUMBER() OVER (PARTITION BY fl_date, op_carrier_airline_id, op_carrier_fl_num, origin_airport_id, early
              ORDER BY loaded_at DESC, source_file DESC, cancelled DESC NULLS LAST, dep_delay DESC NULLS LAST) AS last_early
  FROM rows_
), flown AS (
  SELECT Month, op_carrier_airline_id, early AND last_early = 1 AS published, last_ = 1 AS revised,
         COALESCE(CASE WHEN isnan(cancelled) THEN NULL ELSE abs(cancelled) < 1 END, TRUE) AS flew,
         CASE WHEN NOT isnan(dep_delay) AND trunc(dep_delay) > 0 THEN 1 ELSE 0 END AS late
  FROM ranked
), figures AS (
  SELECT Month, op_carrier_airline_id AS OP_CARRIER_AIRLINE_ID,
         COUNT(CASE WHEN published AND flew THEN 1 END)::BIGINT AS PublishedFlights, AVG(CASE WHEN published AND flew THEN late END) AS PublishedLateShare,
         COUNT(CASE WHEN revised AND flew THEN 1 END)::BIGINT AS RevisedFlights, AVG(CASE WHEN revised AND flew THEN late END) AS RevisedLateShare
  FROM flown GROUP BY Month, op_carrier_airline_id
)
SELECT *, RevisedLateShare - PublishedLateShare AS Change FROM figures
