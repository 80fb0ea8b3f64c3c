"""Booking curation run by run equals curating all landed lines at once."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest

from oracle import normalized
from tarmac.plans import bookings
from tarmac.streaming.monthly_curation import BookingCuration, curate_by_month


def _line(ref, when, kind="created", date="2019-02-03", dest="ATL", amount=10, **more):
    """A made-up booking event."""
    flight = {"carrier": "AA", "number": 1, "date": date, "origin": "SEA", "dest": dest}
    fare = {"amount": amount, "currency": "USD"}
    return json.dumps({"booking_ref": ref, "event_type": kind, "event_ts": when, "flight": flight, "fare": fare} | more)


MONTHS = [
    # A new booking, one landed twice, and two rejected lines.
    [_line("A", "2019-01-01T00:00:00Z"), _line("B", "2019-01-02T00:00:00Z"), _line("b ", "2019-01-02T00:00:00Z"), "{", "{}"],
    # A moves to another route, where C, late and new, takes its place; B is repeated as it was.
    [_line("A", "2019-02-01T00:00:00Z", "changed", dest="ORD"), _line("B", "2019-01-02T00:00:00Z"), _line("C", "2018-01-01T00:00:00Z")],
    # A late event of A changes only its number of events; B is cancelled; C loses its date.
    [
        _line("A", "2019-01-15T00:00:00Z", "changed", dest="LAX"), _line("B", "2019-03-01T00:00:00Z", "cancelled"),
        _line("C", "2019-03-01T00:00:00Z", "changed", date=None, passengers=[{}, {}]),
    ],
    ["not an event"],
]
COUNTS = [(5, 2, 2, 1), (3, 0, 2, 1), (3, 0, 3, 1), (1, 1, 0, 0)]
MEASURES = ["year", "month", "origin", "dest", "bookings", "cancelled_bookings", "passengers", "revenue_usd"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f"f{m}", i + 1, f"2019-0{m + 1}-28 12:00:00", text) for m, month in enumerate(MONTHS) for i, text in enumerate(month)]
    raw = spark.createDataFrame(rows, "file_name string, line_no int, landed_at string, line string")
    return raw.withColumn("landed_at", raw["landed_at"].cast("timestamp"))


def _check(spark, curation, lines):
    whole = bookings.current_bookings(lines)
    assert normalized(curation.bookings(spark).collect()) == normalized(whole.select(*bookings.BOOKING_STATE_COLUMNS).collect())
    assert normalized(curation.measures(spark).select(*MEASURES).collect()) == normalized(
        bookings.route_month_bookings(whole).select(*MEASURES).collect()
    )


def test_each_month_changes_what_its_lines_say(spark, lines):
    curation = BookingCuration(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found = [tuple(r)[1:] for r in curate_by_month(spark, lines, curation).collect()]
    assert found == COUNTS
    _check(spark, curation, lines)
    assert curation.rejected(spark).count() == 3
    versions = curation._table("bookings").committed(spark)
    assert [tuple(r)[1:] for r in curate_by_month(spark, lines, curation).collect()] == COUNTS
    assert curation._table("bookings").committed(spark) == versions


def test_a_broken_run_is_repeated(spark, lines, monkeypatch):
    curation = BookingCuration(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first, second = lines.where("file_name = 'f0'"), lines.where("file_name <> 'f0'")
    curation.run(spark, first, 0)
    with monkeypatch.context() as patch:
        patch.setattr(BookingCuration, "_update_measures", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            curation.run(spark, second, 1)
    curation.run(spark, second, 1)
    _check(spark, curation, lines)


def test_a_run_stores_only_the_bookings_of_its_lines(spark, lines):
    curation = BookingCuration(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for run in range(len(MONTHS)):
        curation.run(spark, lines.where(f"file_name = 'f{run}'"), run)
    # The last run has no event.
    parts = {path.parts[-4]: str(path.parent) for path in Path(curation.root).glob("*/v=3/*/_SUCCESS")}
    rows = {name: spark.read.parquet(part).count() for name, part in parts.items()}
    assert (rows.pop("landed"), rows.pop("runs")) == (1, 1)
    assert rows and not any(rows.values())
    _check(spark, curation, lines)
