"""Structured fields from the text of claim forms, checked against the bookings they name.

A form's text has lines that start with fixed labels.  They are read with built-in text
functions, so only the extraction of text from PDF files runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.modeled import store
from tarmac.plans.bookings import FLIGHT_KEYS, current_bookings, read_booking_lines
from tarmac.plans.documents import read_versions, stored_texts

#: The form of the value after each label; groups are its fields, in order.
FORMS = {
    "Booking reference:": r"^(\S+)$",
    "Flight:": r"^(\S+) ([0-9]+) on ([0-9]{4}-[0-9]{2}-[0-9]{2})$",
    "Route:": r"^(\S+) - (\S+)$",
    "Passenger:": r"^(.+)$",
}


def _field(label: str, group: int = 1) -> Column:
    """One field of the first line with ``label``; NULL without such a line or value."""
    line = F.get(F.filter("lines", lambda x: x.startswith(label)), F.lit(0))
    value = F.regexp_replace(F.substring(line, len(label) + 1, 1 << 30), r"^\s+|\s+$", "")
    return F.when(value.rlike(FORMS[label]), F.regexp_extract(value, FORMS[label], group))


def form_fields(texts: DataFrame) -> DataFrame:
    """The fields of each readable form, from ``path``, ``text`` and ``error``.

    The first line with a label counts, and labels compare exactly.  A missing label or a value
    of another form gives NULL.  Files with an error or without text give no row.
    """
    readable = texts.where("error IS NULL AND text IS NOT NULL").select("path", F.split("text", "[\n\f]").alias("lines"))
    return readable.select(
        "path",
        F.upper(_field("Booking reference:")).alias("booking_ref"),
        F.upper(_field("Flight:", 1)).alias("carrier"),
        _field("Flight:", 2).try_cast("int").alias("flight_number"),
        F.try_to_date(_field("Flight:", 3), "yyyy-MM-dd").alias("flight_date"),
        F.upper(_field("Route:", 1)).alias("origin"),
        F.upper(_field("Route:", 2)).alias("dest"),
        _field("Passenger:").alias("passenger"),
    )


def check_forms(forms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Forms with ``agrees``: whether the booking they name has the same flight and route.

    False if any of the five values differs or is NULL on either side; NULL without such a booking.
    """
    booked = bookings.select("booking_ref", F.struct(*FLIGHT_KEYS).alias("booked"))
    same = [F.coalesce(F.col(k) == F.col(f"booked.{k}"), F.lit(False)) for k in FLIGHT_KEYS]
    agrees = F.when(F.col("booked").isNotNull(), F.forall(F.array(*same), lambda s: s))
    return forms.join(booked, "booking_ref", "left").select(*forms.columns, agrees.alias("agrees"))


def claim_form_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of every readable claim form, checked against the current booking each one names.

    They are stored in the conformed layer as ``conformed.claim_forms``.
    """
    forms = form_fields(stored_texts(spark, read_versions(spark, tables_dir)))
    checked = check_forms(forms, current_bookings(read_booking_lines(spark, tables_dir)))
    return store(spark, checked, "conformed.claim_forms")
