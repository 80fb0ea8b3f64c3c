"""Bookings are matched to flights without shuffling whole flight rows."""

from __future__ import annotations

from datetime import date

from tarmac.plans.bookings import flight_matches
from tarmac.session import setting


def test_only_keys_digests_and_results_of_flights_are_shuffled(spark, capsys):
    day = date(2020, 1, 2)
    # Made-up flights: the first is there twice, the second in two versions.
    flights = spark.createDataFrame(
        [(day, "AB", 1, "SEA", "SFO", 5.0, 0.0, "N1")] * 2
        + [(day, "AB", 2, "SEA", "SFO", 7.0, 0.0, tail) for tail in ("N2", "N3")]
        + [(day, "AB", None, "SEA", "SFO", 9.0, 0.0, "N4")],
        "fl_date date, op_carrier string, op_carrier_fl_num int, origin string, dest string, arr_delay double, cancelled double, tail_num string",
    )
    current = spark.createDataFrame(
        [(f"R{n}", "created", "AB", n, day, "SEA", "SFO") for n in (1, 2, 3, None)],
        "booking_ref string, status string, carrier string, flight_number int, flight_date date, origin string, dest string",
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        found = flight_matches(current, flights)
        assert {tuple(r) for r in found.collect()} == {("R1", 1, 5, 0), ("R2", 2, None, None), ("R3", 0, None, None), ("RNone", 0, None, None)}
        found.explain("formatted")
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert shuffles and not any("tail_num" in part for part in shuffles)
