"""Reading delivered CSV files and importing them, end to end."""

import pytest

from tardyjet.plans import jobs
from tardyjet.sources import csv_files

HEADER = "FL_DATE,OP_CARRIER_AIRLINE_ID,OP_CARRIER_FL_NUM,ORIGIN_AIRPORT_ID,DEST_AIRPORT_ID,DEST_CITY_NAME,DEP_DELAY,ARR_DELAY,CANCELLED"


@pytest.fixture()
def write(tmp_path):
    def to_file(name, *lines):
        path = tmp_path / name
        path.write_text("\n".join(lines) + "\n")
        return str(path)

    return to_file


def test_fields_are_found_by_name_and_quotes_are_undone(spark, write):
    # made up: shuffled columns, a doubled quote, an empty quoted field and a trailing comma
    path = write(
        "shuffled.csv",
        "CANCELLED,DEST_CITY_NAME,FL_DATE,OP_CARRIER_AIRLINE_ID,ORIGIN_AIRPORT_ID,DEST_AIRPORT_ID,OP_CARRIER_FL_NUM,ARR_DELAY,DEP_DELAY,",
        '0.00,"Say ""Hi"", NY",2026-03-09,9,21,22,"77",,1.50,',
        '1.00,"",2026-03-10,9,22,21,"",,,',
    )
    first, second = csv_files.read_flights_csv(spark, path).orderBy("fl_date").collect()
    assert (first.dest_city_name, first.cancelled, first.dep_delay, first.arr_delay) == ('Say "Hi", NY', 0.0, 1.5, None)
    assert (first.op_carrier_fl_num, first.origin_airport_id, str(first.fl_date)[:10]) == (77, 21, "2026-03-09")
    assert (second.cancelled, second.op_carrier_fl_num) == (1.0, None)


def test_import_keeps_unknown_codes_and_reports_follow_the_stored_rows(spark, write, tmp_path):
    # made up: carrier 8 is in no lookup; of carrier 9's three departures one is late
    flights = write(
        "flights.csv",
        HEADER,
        '2026-06-01,9,1,31,32,"Port Moss, QQ",12,20,0',
        '2026-06-02,9,1,31,32,"Port Moss, QQ",-1,-3,0',
        '2026-06-03,9,1,31,32,"Port Moss, QQ",0,4,0',
        '2026-06-03,8,2,32,31,"Fern Hill, QQ",5,,0',
        '2026-06-04,8,2,32,31,"Fern Hill, QQ",,,1',
    )
    carriers = write("carriers.csv", "Code,Description", '9,"Ninth Wave: NW"')
    airports = write("airports.csv", "Code,Description", '31,"Fern Hill, QQ: Meadow"', '32,"Port Moss, QQ: Pier"')
    target = str(tmp_path / "stored")
    assert jobs.flight_import_csv(spark, flights, carriers, airports, target).row_count == 5
    lines = {r.Line for r in jobs.run_report(spark, target, city="Port Moss").collect()}
    assert {"Ninth Wave: NW: 33.33% delays", "null: 100.00% delays", "Ninth Wave: NW: 3 flights"} <= lines
    assert "Ninth Wave: NW to Port Moss, QQ: Pier: 8.00 min (avg)" in lines
    with pytest.raises(Exception, match="exists"):
        jobs.flight_import_csv(spark, flights, carriers, airports, target)


def test_lookups_and_flights_read_with_inferred_types(spark, tmp_path):
    # Made-up files as they are delivered.
    (tmp_path / "lookup.csv").write_text('Code,Description\n"19930","Alaska ""AS"", Inc."\n"20000",\n')
    (tmp_path / "flights.csv").write_text('"FL_DATE","OP_CARRIER_FL_NUM","DEP_DELAY",\n2026-01-02,"7",1.50,\n2026-01-03,"8",,\n')
    lookup = csv_files.read_csv_inferred(spark, str(tmp_path / "lookup.csv"))
    assert lookup.dtypes == [("Code", "int"), ("Description", "string")]
    assert [tuple(r) for r in lookup.collect()] == [(19930, 'Alaska "AS", Inc.'), (20000, None)]
    flights = csv_files.read_csv_inferred(spark, str(tmp_path / "flights.csv"))
    assert flights.dtypes == [("FL_DATE", "date"), ("OP_CARRIER_FL_NUM", "int"), ("DEP_DELAY", "double")]
