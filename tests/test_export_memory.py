"""Exports to many folders write rows as they come instead of sorting them by folder first."""

from __future__ import annotations

from tarmac.operators import export
from tarmac.session import run_folder


def test_a_task_keeps_one_file_open_for_each_new_folder(spark, monkeypatch):
    allowed = []

    def writer(*args):
        allowed.append(int(spark.conf.get(export.OPEN_FILES)))
        return write(*args)

    write = export.csv_writer
    monkeypatch.setattr(export, "csv_writer", writer)
    before = spark.conf.get(export.OPEN_FILES)
    rows = spark.range(60).selectExpr("2019 as year", "cast(id % 4 as int) + 1 as quarter", "cast(id % 4 as int) * 3 + 1 as month", "id")
    results = export.export_periods(rows, run_folder(spark, "test-open-files"), None)
    assert [r.rows_written for r in results] == [15] * 4
    assert allowed == [4]
    assert spark.conf.get(export.OPEN_FILES) == before
