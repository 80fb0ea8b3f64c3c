"""Lines that were parsed and stored once give the same tables as the lines themselves."""

from __future__ import annotations

import pytest

from oracle import normalized
from tarmac.plans import bookings
from tarmac.session import materialize

#: Made-up landed lines: repeats, an update, a cut line, one without a key and one without a time.
EVENT = '{"booking_ref": "%s", "event_type": "%s", "event_ts": "2019-01-0%dT00:00:00Z", "passengers": [{}]}'
LINES = [
    EVENT % ("A", "created", 1), EVENT % ("A", "created", 1), EVENT % (" a", "changed", 2), EVENT % ("B", "cancelled", 3),
    '{"booking_ref": "C"', '{"event_ts": "2019-01-01T00:00:00Z"}', '{"booking_ref": "D"}', "",
]


@pytest.mark.parametrize("table", [
    bookings.raw_lines, bookings.rejected_lines, bookings.booking_events,
    lambda lines: bookings.current_bookings(lines).drop("line"),
])
def test_stored_lines_are_not_parsed_again(spark, table):
    rows = [("f", i, line) for i, line in enumerate(LINES, start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").selectExpr(
        "file_name", "line_no", "timestamp'2019-01-05 00:00:00' AS landed_at", "line"
    )
    stored = materialize(spark, bookings.typed_lines(lines), "test-typed-lines")
    found = table(stored)
    assert found.columns == table(lines).columns
    assert normalized(found.collect()) == normalized(table(lines).collect())
    assert "parse_json" not in found._jdf.queryExecution().toString()
