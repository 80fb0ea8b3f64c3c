"""Lake behaviour on small made-up files: dirty CSV, odd layouts, overwrites, codecs."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.operators.export import Period, export_period, export_periods
from tarmac.operators import modeled
from tarmac.operators.external import refresh_partitions, scan_evidence
from tarmac.plans import flights
from tarmac.sources.csv_format import LAKE_FORMAT, csv_writer, read_typed


def _row(year, quarter, month, carrier="AA", origin="SEA", dest="ATL", delay="5.0", cancelled="0.0"):
    """A 57-field made-up flight record as CSV text fields."""
    fields = [f"f{i}" for i in range(1, 58)]
    fields[0], fields[1], fields[2] = str(year), str(quarter), str(month)
    fields[3], fields[4], fields[5] = "3", "7", f"{year}-{month:02d}-03"
    fields[8], fields[14], fields[23] = carrier, origin, dest
    fields[42], fields[47] = delay, cancelled
    return fields


def _write(path, rows, header=True, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = ""
    if header:
        text += ",".join(f"h{i}" for i in range(1, 58)) + "\n"
    text += "".join(",".join(r) + "\n" for r in rows)
    data = text.encode()
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if compress else data)


@pytest.fixture()
def lake():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"


def test_dirty_fields(spark, lake):
    rows = [
        _row(2019, 1, 2, carrier='"A,A"', delay='"-5.00"'),
        _row(2019, 1, 2, carrier="NULL", origin='"NULL"', dest="\\N", delay="", cancelled='""'),
        _row(2019, 1, 2)[:24],  # cut short: delay and cancelled missing
        _row(2019, 1, 2) + ["extra", "fields"],
        [f"{v}" for v in _row(2019, 1, 2, carrier=" padded ")],
    ]
    _write(f"{lake}/year=2019/quarter=Q1/month=2/a.csv", rows)
    got = flights.flat_table(lake).load(spark).select("op_carrier", "origin", "dest", "arr_delay", "cancelled")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            ("A,A", "SEA", "ATL", -5, 0),
            (None, None, None, None, None),
            ("AA", "SEA", "ATL", None, None),
            ("AA", "SEA", "ATL", 5, 0),
            (" padded ", "SEA", "ATL", 5, 0),
        ],
        key=str,
    )


def test_path_keys_and_payload_keys_can_disagree(spark, lake):
    _write(f"{lake}/year=2019/quarter=Q1/month=2/a.csv", [_row(2019, 1, 3)])
    for kind, want in (("flat", 3), ("coarse", 3), ("fine", 2)):
        assert flights.TABLE_KINDS[kind](lake).load(spark).first()["month"] == want


def test_stray_file_fails_path_tables_but_not_flat(spark, lake):
    _write(f"{lake}/year=2019/quarter=Q1/month=2/a.csv", [_row(2019, 1, 2)])
    _write(f"{lake}/stray/b.csv", [_row(2019, 1, 2)])
    assert flights.flat_table(lake).load(spark).count() == 2
    with pytest.raises(Exception, match="malformed integer key"):
        flights.fine_table(lake).load(spark).where("year = 2019").count()
    # Even a read that never selects the folder keys is refused.
    for kind in ("coarse", "fine"):
        with pytest.raises(Exception, match="malformed"):
            flights.TABLE_KINDS[kind](lake).load(spark).count()


@pytest.mark.parametrize("folder", ["year=2019/quarter=Q5/month=2", "year=2019/quarter=Q1/month=13",
                                    "year=19/quarter=Q1/month=2", "year=2019/quarter=Q1"])
def test_invalid_folder_values_fail_the_fine_table(spark, lake, folder):
    _write(f"{lake}/year=2019/quarter=Q1/month=2/a.csv", [_row(2019, 1, 2)])
    _write(f"{lake}/{folder}/b.csv", [_row(2019, 1, 2)])
    with pytest.raises(Exception, match="malformed"):
        flights.fine_table(lake).load(spark).collect()


def test_root_below_a_key_like_folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fiscal_year=7/year=1999/lake"
    _write(f"{root}/year=2019/quarter=Q1/month=2/a.csv", [_row(2019, 1, 2)])
    row = flights.fine_table(root).load(spark).first()
    assert (row["year"], row["quarter"], row["month"]) == (2019, "Q1", 2)


def test_pruning_counts_scanned_folders(spark, lake):
    for p in flights.BACKFILL_PERIODS + (Period(2019, 2, 4),):
        _write(f"{lake}/{p.folder}/a.csv", [_row(p.year, p.quarter, p.month)])
    for kind, folders in (("flat", 13), ("coarse", 3), ("fine", 1)):
        query = flights.month_slice(flights.TABLE_KINDS[kind](lake).load(spark), kind)
        rows, files = scan_evidence(query)
        assert rows == 1
        assert len({f.rsplit("/", 1)[0] for f in files}) == folders


def test_overwrite_replaces_and_empty_export_clears(spark, sf_small, lake):
    source = flights.read_source(spark, sf_small)
    feb = Period(2019, 1, 2)
    first = export_period(source, lake, feb).rows_written
    again = export_period(source, lake, feb).rows_written
    assert first == again == flights.flat_table(lake).load(spark).count()
    export_period(source.where(F.lit(False)), lake, feb)
    assert flights.flat_table(lake).load(spark).count() == 0
    assert os.path.isdir(f"{lake}/{feb.folder}")


def test_multi_period_export_counts(spark, sf_small, lake):
    source = flights.read_source(spark, sf_small)
    periods = [Period(2019, 1, 1), Period(2019, 1, 2), Period(2030, 1, 1)]
    results = {r.period: r.rows_written for r in export_periods(source, lake, periods)}
    for p in periods:
        want = source.where((F.col("year") == p.year) & (F.col("quarter") == p.quarter) & (F.col("month") == p.month))
        assert results[p] == want.count()
    assert not any(name.startswith("_") for name in os.listdir(lake))
    assert sorted(map(tuple, flights.flat_table(lake).load(spark).groupBy("month").count().collect())) == sorted(
        (p.month, n) for p, n in results.items() if n
    )


def test_all_present_periods_exported(spark, sf_small, lake):
    source = flights.read_source(spark, sf_small)
    results = export_periods(source, lake, None)
    assert sum(r.rows_written for r in results) == source.count()
    assert len(results) == source.select("year", "quarter", "month").distinct().count()


def test_rows_without_a_period_are_an_error(spark, sf_small, lake):
    source = flights.read_source(spark, sf_small).limit(5)
    lost = source.withColumn("month", F.lit(None).cast("int"))
    with pytest.raises(ValueError, match="5 rows"):
        export_periods(source.union(lost), lake, None)


def test_exported_folder_keeps_all_columns(spark, sf_small, lake):
    source = flights.read_source(spark, sf_small)
    month = source.where("year = 2019 and quarter = 1 and month = 2")
    export_periods(source, lake, [Period(2019, 1, 2)])
    back = spark.read.csv(f"{lake}/year=2019/quarter=Q1/month=2", header=True, schema=source.schema)
    assert back.columns == source.columns
    assert back.count() == month.count()
    assert not back.exceptAll(month).take(1)


def test_plain_and_gzip_files_read_together(spark, lake):
    _write(f"{lake}/year=2020/quarter=Q1/month=1/a.csv", [_row(2020, 1, 1)] * 2)
    _write(f"{lake}/year=2020/quarter=Q1/month=1/b.csv.gz", [_row(2020, 1, 1)] * 3, compress=True)
    assert flights.flat_table(lake).load(spark).count() == 5


def test_csv_round_trip_keeps_values(spark):
    # Made-up rows with commas, quotes, padding and non-ASCII text.
    rows = [(1, 'a,b', 'x"y', "  pad  ", "é ü"), (2, None, "", " ", "line")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string, d string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    csv_writer(df, LAKE_FORMAT).csv(folder)
    back = read_typed(spark, folder, LAKE_FORMAT, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [(1, 'a,b', 'x"y', "  pad  ", "é ü"), (2, None, None, " ", "line")], key=str
    )


def test_catalog_partitions_prune_and_refresh(spark, sf_small):
    lake = flights.backfill(spark, sf_small, "partitioned")
    modeled.ensure_layers(spark)
    lake.table("fine").publish_partitioned(spark, "conformed.flights_fine_parts")
    table = spark.table("conformed.flights_fine_parts")
    assert table.columns == flights.fine_table(lake.root).load(spark).columns
    query = flights.month_slice(table, "fine")
    rows, files = scan_evidence(query)
    assert rows == flights.month_slice(flights.fine_table(lake.root).load(spark), "fine").count()
    assert len({f.rsplit("/", 1)[0] for f in files}) == 1
    before = spark.table("conformed.flights_fine_parts").count()
    april = export_period(flights.read_source(spark, sf_small), lake.root, Period(2019, 2, 4)).rows_written
    refresh_partitions(spark, "conformed.flights_fine_parts")
    assert spark.table("conformed.flights_fine_parts").count() == before + april


def test_file_prefix_names_the_written_files(spark, sf_small, lake):
    source = flights.read_source(spark, sf_small)
    feb = Period(2019, 1, 2)
    export_period(source, lake, feb, file_prefix=feb.file_prefix("OTP"))
    names = [n for n in os.listdir(f"{lake}/{feb.folder}") if not n.startswith((".", "_"))]
    assert names and all(n.startswith("2019Q1_M2_OTP_") and n.endswith(".csv") for n in names)
    assert flights.flat_table(lake).load(spark).count() == source.where("year = 2019 AND quarter = 1 AND month = 2").count()
