"""The next flight for passengers of cancelled flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.bookings import BOOKING_LINES_SQL, FLIGHT_KEYS, current_bookings, is_live, read_booking_lines
from tarmac.plans.flights import read_source

_FLIGHT = ("fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest")


def next_flights(flights: DataFrame) -> DataFrame:
    """Every cancelled flight and the next one flown on its route, of any carrier.

    Flights are compared inside a route and month.  Where none follows in the month, the first
    flight of the next month that has one is taken from a table of one row per route and month,
    so a busy route is dealt to many tasks and the wait may still be of any length.
    """
    clock = F.min("crs_dep_time").cast("int")
    minute = F.unix_date("fl_date").cast("bigint") * 1440 + F.floor(clock / 100) * 60 + clock % 100
    departures = flights.groupBy(*_FLIGHT).agg(
        minute.alias("leaves"),
        F.bool_and(F.coalesce(F.col("cancelled") == 1, F.lit(False))).alias("is_cancelled"),
        F.coalesce(F.bool_or((F.col("cancelled") == 0) & (F.col("diverted") == 0)), F.lit(False)).alias("is_flown"),
    )
    flight = F.struct("leaves", F.col("op_carrier").alias("carrier"), F.col("op_carrier_fl_num").alias("fl_num"), "fl_date")
    known = departures.where("leaves IS NOT NULL OR is_cancelled").select(
        "*", F.trunc("fl_date", "month").alias("month"), F.when(F.col("is_flown"), flight).alias("flown")
    )
    # From the last departure back, the flown flight seen last is the next one.  Cancelled flights
    # come before flown ones of the same minute, which are not later.
    backwards = Window.partitionBy("origin", "dest", "month").orderBy(
        F.desc("leaves"), "is_flown", F.desc("op_carrier"), F.desc("op_carrier_fl_num")
    )
    in_month = known.withColumn("following", F.last("flown", True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    firsts = known.groupBy("origin", "dest", "month").agg(F.min("flown").alias("first"))
    later = Window.partitionBy("origin", "dest").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    after = firsts.select("origin", "dest", "month", F.last("first", True).over(later).alias("after"))
    found = F.when(F.col("leaves").isNotNull(), F.coalesce("following", "after"))
    return (
        in_month.where("is_cancelled")
        .join(after, ["origin", "dest", "month"], "left")
        .select(*_FLIGHT, "leaves", found.alias("next"))
        .select(
            *_FLIGHT,
            F.col("next.fl_date").alias("next_date"),
            F.col("next.carrier").alias("next_carrier"),
            F.col("next.fl_num").alias("next_fl_num"),
            (F.col("next.leaves") - F.col("leaves")).alias("wait_minutes"),
        )
    )


def rebooking_after_cancellation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cancelled flights with the passengers who need a seat and the next flight on their route."""
    live = current_bookings(read_booking_lines(spark, sf_dir)).where(is_live(F.col("status")))
    names = {"flight_date": "fl_date", "carrier": "op_carrier", "flight_number": "op_carrier_fl_num"}
    booked = live.groupBy(*FLIGHT_KEYS).agg(F.sum("passengers").cast("bigint").alias("passengers")).withColumnsRenamed(names)
    both = next_flights(read_source(spark, sf_dir)).join(booked, list(_FLIGHT), "left")
    return both.select(
        *_FLIGHT, F.coalesce("passengers", F.lit(0).cast("bigint")).alias("passengers"),
        "next_date", "next_carrier", "next_fl_num", "wait_minutes",
    )


REBOOKING_AFTER_CANCELLATION_SQL = BOOKING_LINES_SQL + """
, departures AS (
  SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest,
         fl_date + to_minutes(MIN(crs_dep_time)[1:2]::INT * 60 + MIN(crs_dep_time)[3:4]::INT) AS leaves,
         bool_and(cancelled = 1) AS is_cancelled, bool_or(cancelled = 0 AND diverted = 0) AS is_flown
  FROM ontime_reporting GROUP BY 1, 2, 3, 4, 5
), seats AS (
  SELECT flight_date, carrier, flight_number, origin, dest, SUM(passengers) AS passengers
  FROM current_bookings WHERE status IS DISTINCT FROM 'cancelled' GROUP BY ALL
)
SELECT c.fl_date, c.op_carrier, c.op_carrier_fl_num, c.origin, c.dest, COALESCE(s.passengers, 0)::BIGINT AS passengers,
       f.fl_date AS next_date, f.op_carrier AS next_carrier, f.op_carrier_fl_num AS next_fl_num,
       date_diff('minute', c.leaves, f.leaves) AS wait_minutes
FROM departures c
LEFT JOIN departures f ON f.is_flown AND f.origin = c.origin AND f.dest = c.dest AND f.leaves > c.leaves
LEFT JOIN seats s ON s.flight_date = c.fl_date AND s.carrier = c.op_carrier AND s.flight_number = c.op_carrier_fl_num
  AND s.origin = c.origin AND s.dest = c.dest
WHERE c.is_cancelled
QUALIFY row_number() OVER (PARTITION BY c.fl_date, c.op_carrier, c.op_carrier_fl_num, c.origin, c.dest
                           ORDER BY f.leaves, f.op_carrier, f.op_carrier_fl_num) = 1
"""
