"""Fields of made-up claim forms and their comparison with bookings."""

from __future__ import annotations

from datetime import date

from tarmac.plans import claim_forms

GOOD = "Claim\nBooking reference: abc123 \nFlight: aa 12 on 2019-02-03\fRoute: sea - atl\nPassenger:  Zoë  Núñez \r"
DAY = date(2019, 2, 3)


def test_fields_and_agreement(spark):
    texts = {
        "good": GOOD,
        "first counts": GOOD.replace("Claim\n", "Passenger: First\n flight: x\n"),
        "other route": GOOD.replace("- atl", "- ord"),
        "bad values": "Booking reference: ABC123\nFlight: AA on 2019-02-03\nRoute: SEA-ATL\nPassenger: ",
        "no booking": GOOD.replace("abc123", "zzz999"),
        "no labels": "booking reference: ABC123\n Flight: AA 12 on 2019-02-03",
        "empty booking": GOOD.replace("abc123", "nulls1"),
        "empty": "",
    }
    rows = [(p, t, None) for p, t in texts.items()] + [("unreadable", None, "no text"), ("partly", "Route: A - B", "cut short")]
    forms = claim_forms.form_fields(spark.createDataFrame(rows, "path string, text string, error string"))
    booked = [("ABC123", "AA", 12, DAY, "SEA", "ATL"), ("NULLS1", None, None, None, None, None)]
    schema = "booking_ref string, carrier string, flight_number int, flight_date date, origin string, dest string"
    found = {r.path: tuple(r)[1:] for r in claim_forms.check_forms(forms, spark.createDataFrame(booked, schema)).collect()}
    flight = ("AA", 12, DAY, "SEA", "ATL")
    assert found == {
        "good": ("ABC123", *flight, "Zoë  Núñez", True),
        "first counts": ("ABC123", *flight, "First", True),
        "other route": ("ABC123", *flight[:4], "ORD", "Zoë  Núñez", False),
        "bad values": ("ABC123", None, None, None, None, None, None, False),
        "no booking": ("ZZZ999", *flight, "Zoë  Núñez", None),
        "no labels": (None,) * 8,
        "empty booking": ("NULLS1", *flight, "Zoë  Núñez", False),
        "empty": (None,) * 8,
    }


def test_most_forms_agree_with_their_booking(spark, sf_tiny):
    rows = claim_forms.claim_form_fields(spark, sf_tiny).collect()
    assert rows and sum(r.agrees is True for r in rows) > len(rows) / 2
    assert all(r.booking_ref and r.passenger for r in rows if r.agrees)
