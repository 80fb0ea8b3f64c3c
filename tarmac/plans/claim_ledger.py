"""The ledger of the claims office: what was claimed and paid, and who has not claimed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.bookings import (
    BOOKING_FLIGHT_MATCH_SQL,
    BOOKING_LINES_SQL,
    CONFORM_KEYS_SQL,
    current_bookings,
    flight_matches,
    read_booking_lines,
)
from tarmac.plans.documents import CLAIM_NAME, DIRECTORY_TABLE_SQL, directory, read_versions
from tarmac.plans.flights import read_source
from tarmac.plans.members import MEMBER_UPSERT_SQL, read_current_members
from tarmac.session import materialize

#: Minutes of arrival delay from which a passenger may claim.
CLAIMABLE_DELAY = 180


def payouts_per_route(ledger: DataFrame, current: DataFrame) -> DataFrame:
    """Claims, rejections and amounts per route, flight month and currency.

    Entries are added up per booking and currency before they meet the bookings, so a booking
    with very many entries, or entries without any, make one row per task.  Entries that name no
    current booking stay, without route and month: every amount is counted once.
    """
    kind = F.lower(F.trim("entry_type"))
    amount = F.coalesce(F.col("amount").cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))
    claimed = F.when(kind == "claimed", amount).otherwise(0)
    paid = F.when(kind == "paid", amount).when(kind == "reversed", -amount).otherwise(0)
    per_booking = ledger.groupBy(
        F.upper(F.trim("booking_ref")).alias("ref"), F.nullif(F.upper(F.trim("currency")), F.lit("")).alias("currency")
    ).agg(
        F.count(F.when(kind == "claimed", 1)).alias("claims"),
        F.count(F.when(kind == "rejected", 1)).alias("rejected"),
        F.sum(claimed).alias("claimed"),
        F.sum(paid).alias("paid"),
    )
    flights = current.select(F.upper("booking_ref").alias("ref"), "flight_date", "origin", "dest")
    return (
        per_booking.join(flights, "ref", "left")
        .groupBy(F.year("flight_date").alias("year"), F.month("flight_date").alias("month"), "origin", "dest", "currency")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("rejected").alias("rejected"),
            F.sum("claimed").cast("decimal(20,2)").alias("claimed"),
            F.sum("paid").cast("decimal(20,2)").alias("paid"),
        )
    )


def claim_payouts_per_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Amounts claimed and paid out per route, flight month and currency."""
    ledger = spark.read.parquet(f"{sf_dir.rstrip('/')}/claim_ledger.parquet")
    return payouts_per_route(ledger, current_bookings(read_booking_lines(spark, sf_dir)))


CLAIM_PAYOUTS_PER_ROUTE_SQL = BOOKING_LINES_SQL + """
, entries AS (
  SELECT upper(trim(booking_ref)) AS ref, NULLIF(upper(trim(currency)), '') AS paid_in, lower(trim(entry_type)) AS kind,
         COALESCE(amount, 0)::DECIMAL(20, 2) AS amount
  FROM claim_ledger
)
SELECT year(flight_date) AS year, month(flight_date) AS month, origin, dest, paid_in AS currency,
       COUNT(*) FILTER (WHERE kind = 'claimed') AS claims,
       COUNT(*) FILTER (WHERE kind = 'rejected') AS rejected,
       COALESCE(SUM(e.amount) FILTER (WHERE kind = 'claimed'), 0) AS claimed,
       SUM(CASE kind WHEN 'paid' THEN e.amount WHEN 'reversed' THEN -e.amount ELSE 0 END) AS paid
FROM entries e LEFT JOIN current_bookings ON booking_ref = ref
GROUP BY 1, 2, 3, 4, 5
"""


def claimed_bookings(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """References of bookings with a claim: a present claim document or any ledger entry."""
    named = directory(files).where(F.col("file_name").rlike(CLAIM_NAME))
    documents = named.select(F.upper(F.regexp_extract("file_name", CLAIM_NAME, 1)).alias("booking_ref"))
    return documents.union(ledger.select(F.upper(F.trim("booking_ref")))).distinct()


def unclaimed(current: DataFrame, flights: DataFrame, claimed: DataFrame, members: DataFrame) -> DataFrame:
    """Live bookings on cancelled or badly delayed flights that are not among the claimed ones.

    Only bookings whose flight is known without doubt count.  Bookings without a customer, or
    with one who is no member, have no e-mail address.
    """
    matches = flight_matches(current, flights).where(
        (F.col("flight_rows") == 1) & ((F.col("cancelled") == 1) | (F.col("arr_delay") >= CLAIMABLE_DELAY))
    )
    open_ones = matches.join(claimed, "booking_ref", "left_anti").drop("flight_rows")
    state = current.select("booking_ref", "customer_id", "flight_date", "origin", "dest")
    emails = members.select(F.col("member_id").alias("customer_id"), "email")
    return open_ones.join(state, "booking_ref").join(emails, "customer_id", "left").select(
        "booking_ref", "customer_id", "flight_date", "origin", "dest", "cancelled", "arr_delay", "email"
    )


def unclaimed_disruptions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passengers who could claim for a cancelled or badly delayed flight and have not."""
    current = materialize(spark, current_bookings(read_booking_lines(spark, sf_dir)), "current-bookings")
    ledger = spark.read.parquet(f"{sf_dir.rstrip('/')}/claim_ledger.parquet")
    claimed = claimed_bookings(read_versions(spark, sf_dir), ledger)
    return unclaimed(current, read_source(spark, sf_dir), claimed, read_current_members(spark, sf_dir))


UNCLAIMED_DISRUPTIONS_SQL = f"""
SELECT m.booking_ref, b.customer_id, b.flight_date, b.origin, b.dest, m.cancelled, m.arr_delay, p.email
FROM ({BOOKING_FLIGHT_MATCH_SQL}) m
JOIN ({CONFORM_KEYS_SQL}) b ON b.booking_ref = m.booking_ref
LEFT JOIN ({MEMBER_UPSERT_SQL}) p ON p.member_id = b.customer_id
WHERE m.flight_rows = 1 AND (m.cancelled = 1 OR m.arr_delay >= 180)
  AND m.booking_ref NOT IN (SELECT upper(trim(booking_ref)) FROM claim_ledger WHERE booking_ref IS NOT NULL)
  AND m.booking_ref NOT IN (
    SELECT upper(regexp_extract(file_name, '^claim_([A-Za-z0-9]{{6}})', 1)) FROM ({DIRECTORY_TABLE_SQL})
    WHERE regexp_matches(file_name, '^claim_[A-Za-z0-9]{{6}}(_[0-9]+)?[.][pP][dD][fF]$')
  )
"""
