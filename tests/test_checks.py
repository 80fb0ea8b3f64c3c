"""Comparison and reconciliation checks on small made-up frames."""

from __future__ import annotations

from tarmac.operators.checks import compare_values, reconcile_counts


def test_compare_values_null_keys_missing_sides_and_tolerance(spark):
    schema = "dest string, carrier string, avg double"
    live = spark.createDataFrame([("ATL", "AA", 1.0), (None, "AA", 2.0), ("BOS", "UA", 3.0)], schema)
    stored = spark.createDataFrame([("ATL", "AA", 1.0 + 1e-12), (None, "AA", 2.5), ("SFO", "DL", 4.0)], schema)
    got = {
        (r["dest"], r["carrier"]): (r["live"], r["stored"], r["matches_stored"])
        for r in compare_values(live, {"stored": stored}, ["dest", "carrier"], "avg").collect()
    }
    assert got[("ATL", "AA")][2] is True
    assert got[(None, "AA")] == (2.0, 2.5, False)
    assert got[("BOS", "UA")] == (3.0, None, False)
    assert got[("SFO", "DL")] == (None, 4.0, False)
    assert len(got) == 4


def test_reconcile_counts_flags_mismatch(spark):
    a = spark.range(5)
    b = spark.range(4)
    rows = {r["table_name"]: (r["row_count"], r["matches"]) for r in reconcile_counts({"a": a, "b": b}, "a").collect()}
    assert rows == {"a": (5, True), "b": (4, False)}
