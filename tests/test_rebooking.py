"""The next flight after a cancelled one, on a few made-up flights of one route."""

from __future__ import annotations

from datetime import date

from tarmac.plans.rebooking import next_flights


def test_next_flights(spark):
    jan, may = date(2020, 1, 31), date(2020, 5, 2)
    rows = [
        # Cancelled at 09:00; a flight of the same minute is not later, of two at 10:30 carrier A comes first.
        (jan, "C", 1, "X", "Y", "0900", 1.0, 0.0),
        (jan, "A", 2, "X", "Y", "0900", 0.0, 0.0),
        (jan, "B", 3, "X", "Y", "1030", 0.0, 0.0),
        (jan, "A", 4, "X", "Y", "1030", 0.0, 0.0),
        # Diverted flights do not count; the next one leaves months later.
        (jan, "C", 5, "X", "Y", "1100", 1.0, 0.0),
        (jan, "C", 6, "X", "Y", "1200", 0.0, 1.0),
        (date(2020, 3, 1), "C", 5, "X", "Y", "2359", 1.0, 0.0),
        (may, "A", 7, "X", "Y", "0005", 0.0, 0.0),
        # Cancelled in one row only: flown.  Nothing follows the last one.
        (may, "A", 8, "X", "Y", "0100", 1.0, 0.0),
        (may, "A", 8, "X", "Y", "0100", 0.0, 0.0),
        (may, "A", 9, "X", "Y", "0200", 1.0, 0.0),
        (may, "A", 9, "X", "Y", "0200", 1.0, 0.0),
        (may, "A", 10, "Y", "X", "0300", 0.0, 0.0),
    ]
    schema = (
        "fl_date date, op_carrier string, op_carrier_fl_num int, origin string, dest string, crs_dep_time string,"
        " cancelled double, diverted double"
    )
    flights = spark.createDataFrame(rows, schema)
    found = {
        (r.fl_date, r.op_carrier_fl_num): (r.next_date, r.next_carrier, r.next_fl_num, r.wait_minutes)
        for r in next_flights(flights).collect()
    }
    assert found == {
        (jan, 1): (jan, "A", 4, 90),
        (jan, 5): (may, "A", 7, (may - jan).days * 1440 + 5 - 660),
        (date(2020, 3, 1), 5): (may, "A", 7, (may - date(2020, 3, 1)).days * 1440 + 5 - 1439),
        (may, 9): (None, None, None, None),
    }
    assert next_flights(flights.where("false")).count() == 0
