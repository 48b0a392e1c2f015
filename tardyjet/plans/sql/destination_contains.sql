-- Flights whose destination airport description contains 'New York'.
SELECT f.fl_date, f.op_carrier_airline_id, f.op_carrier_fl_num, f.dest_airport_id,
       a.description AS DestAirportDesc, f.dest_city_name
FROM flight_records f JOIN airport_lookup a ON a.code = f.dest_airport_id
WHERE contains(a.description, 'New York')
