"""Late-arrival risk on made-up flights whose outcomes follow a known rule."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tarmac.plans.arrival_risk import FLIGHT, late_risk

SCHEMA = (
    "fl_date date, op_carrier string, op_carrier_fl_num int, origin string, dest string, crs_dep_time string,"
    " crs_arr_time string, distance double, crs_elapsed_time double, arr_del15 double"
)


@pytest.fixture(scope="module")
def flights(spark):
    rows = []
    for n in range(4000):
        # Long flights are late half of the time, short ones one time in twenty.
        far = n % 2 == 1
        late = float((n // 2) % (2 if far else 20) == 0)
        day = date(2020, 3, 1) + timedelta(days=n % 400)
        rows.append((day, "AB"[n % 3 == 0], n, "SEA", "SFO", "0900", "1100", 2500.0 if far else 300.0, 90.0, late))
    later = date(2021, 2, 1)
    rows += [
        (later, "NEW", 1, "XXX", "YYY", "2300", "0100", 2500.0, 90.0, None),
        (later, "A", 2, "SEA", "SFO", "0900", None, None, None, 1.0),
        (later, "A", 2, "SEA", "SFO", "0900", None, None, None, 1.0),
        (later, None, None, None, None, None, None, None, None, None),
        (None, "A", 3, "SEA", "SFO", "0900", "1100", 300.0, 90.0, 1.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def risks(flights):
    return {tuple(r[c] for c in FLIGHT): r.p_late for r in late_risk(flights).collect()}


def test_every_later_flight_has_one_chance(flights, risks):
    later = flights.where("fl_date >= '2021-01-01'").select(*FLIGHT).distinct()
    assert risks.keys() == {tuple(r) for r in later.collect()}
    assert late_risk(flights).count() == len(risks)
    assert all(0 <= p <= 1 for p in risks.values())


def test_the_rule_is_learned(risks):
    far = [p for flight, p in risks.items() if flight[2] and flight[2] > 3 and flight[2] % 2]
    near = [p for flight, p in risks.items() if flight[2] and flight[2] > 3 and flight[2] % 2 == 0]
    assert min(far) > 0.35 and max(near) < 0.2
    assert risks[(date(2021, 2, 1), "NEW", 1, "XXX", "YYY", "2300")] > 0.3


def test_outcomes_of_scored_flights_have_no_influence(flights, risks):
    turned = F.when(F.col("fl_date") >= "2021-01-01", 1 - F.coalesce("arr_del15", F.lit(1.0))).otherwise(F.col("arr_del15"))
    again = late_risk(flights.withColumn("arr_del15", turned)).collect()
    assert {tuple(r[c] for c in FLIGHT): pytest.approx(r.p_late, abs=1e-9) for r in again} == risks


def test_without_known_outcomes(flights):
    assert {r.p_late for r in late_risk(flights.where("fl_date >= '2021-01-01'")).collect()} == {0.5}
    assert late_risk(flights.where("false")).count() == 0


def test_flights_are_scored_after_rows_were_observed(spark, flights, risks):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert late_risk(flights).count() == len(risks)
    assert {tuple(r[c] for c in FLIGHT): pytest.approx(r.p_late, abs=1e-9) for r in late_risk(flights).collect()} == risks
