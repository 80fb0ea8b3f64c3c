"""Syncing, compacting and loading small made-up lakes, also after runs that broke off."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from oracle import normalized
from tarmac.operators import lake_care
from tarmac.operators.export import export_periods
from tarmac.sources.csv_format import LAKE_FORMAT, read_typed

SCHEMA = "year int, quarter int, month int, day date, name string, delay double, seats bigint"
#: Made-up rows: repeats, NULLs, quotes, spaces and commas.
ROWS = [
    (2019, 1, 1, None, "a,b", 1.5, 2), (2019, 1, 1, None, "a,b", 1.5, 2), (2019, 1, 2, None, ' "q" ', None, None),
    (2019, 1, 3, None, None, -0.0, 7), (2020, 2, 4, None, "é", 1e7, 1 << 40), (2020, 2, 5, None, "x", 3.0, 5),
]


@pytest.fixture()
def lake():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"


@pytest.fixture()
def source(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("day", F.make_date("year", "month", F.lit(3)))


def _files(lake):
    """Every data file with its size and the time it was written."""
    files = [f"{folder}/{n}" for folder, _, names in os.walk(lake) for n in names if n.endswith(".csv")]
    return {f: (os.path.getsize(f), os.stat(f).st_mtime_ns) for f in files}


def _rows(spark, lake, source):
    return normalized(read_typed(spark, lake, LAKE_FORMAT, source.schema).collect())


def test_sync_rewrites_changed_folders_only(spark, lake, source):
    actions = {r.folder[5:]: r.action for r in lake_care.sync_lake(source, lake).collect()}
    assert set(actions.values()) == {"created"} and len(actions) == 5
    before = _files(lake)
    changed = source.where("month <> 5").withColumn("delay", F.when(F.col("month") == 2, 0.5).otherwise(F.col("delay")))
    # One copy fewer and one of another row more would keep the count of rows.
    first = changed.where("month = 1").limit(1)
    changed = changed.where("month <> 1").union(first).union(first.withColumn("seats", F.lit(3).cast("bigint")))
    changed = changed.union(changed.where("month = 4").withColumn("month", F.lit(6)))
    found = {r.folder: (r.rows_before, r.rows_after, r.action) for r in lake_care.sync_lake(changed, lake).collect()}
    assert found == {
        "year=2019/quarter=Q1/month=1": (2, 2, "rewritten"), "year=2019/quarter=Q1/month=2": (1, 1, "rewritten"),
        "year=2019/quarter=Q1/month=3": (1, 1, "kept"), "year=2020/quarter=Q2/month=4": (1, 1, "kept"),
        "year=2020/quarter=Q2/month=5": (1, 0, "emptied"), "year=2020/quarter=Q2/month=6": (0, 1, "created"),
    }
    after = _files(lake)
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "month=3" in f or "month=4" in f}
    assert _rows(spark, lake, source) == normalized(changed.collect())
    assert {r.action for r in lake_care.sync_lake(changed, lake).collect()} == {"kept"}
    assert _files(lake) == after


def test_folders_are_replaced_without_storing_their_rows_twice(spark, lake, source, monkeypatch):
    export_periods(source.union(source), lake, None)
    monkeypatch.delattr(DataFrameWriter, "parquet")
    export_periods(source, lake, None)
    assert _rows(spark, lake, source) == normalized(source.collect())
    rows = {f: sum(1 for _ in open(f, encoding="utf-8")) - 1 for f in _files(lake)}
    assert sum(rows.values()) == len(ROWS) and min(rows.values()) > 0


def _small_files(source, lake, extra=3):
    export_periods(source.repartition(5, "seats", "name"), lake, None)
    for folder in {os.path.dirname(f) for f in _files(lake) if "month=1" in f}:
        for i in range(extra):
            with open(f"{folder}/extra-{i}.csv", "w", encoding="utf-8") as file:
                file.write(f'{",".join(source.columns)}\n2019,1,1,2019-01-0{i + 1},"",NULL,{i}\n')


def test_compaction_keeps_rows_and_good_folders(spark, lake, source):
    _small_files(source, lake)
    before, rows = _files(lake), _rows(spark, lake, source)
    found = {r.folder[-1]: (r.files_before, r.files_after) for r in lake_care.compact_lake(spark, lake).collect()}
    assert found.pop("1") in {(4, 1), (5, 1)} and set(found.values()) == {(1, 1)}
    after = _files(lake)
    assert {f for f in before if "month=1" not in f} <= {f for f in after if after[f] == before.get(f)}
    assert _rows(spark, lake, source) == rows
    text = next(open(f, encoding="utf-8").read() for f in after if "month=1" in f)
    assert text.startswith(",".join(source.columns) + "\n") and text.count('2019-01-01,"",NULL,0\n') == 1
    lake_care.compact_lake(spark, lake)
    assert _files(lake) == after
    # Smaller bounds: several files.
    lake_care.compact_lake(spark, lake, file_bytes=50, max_file_bytes=100)
    assert _rows(spark, lake, source) == rows
    assert len([f for f in _files(lake) if "month=1" in f]) > 1


def test_compaction_writes_rows_once_without_shuffling_them(spark, lake, source, monkeypatch):
    _small_files(source, lake, extra=9)
    rows = _rows(spark, lake, source)
    monkeypatch.delattr(DataFrameWriter, "parquet")
    monkeypatch.delattr(DataFrame, "repartition")
    sizes = [size for f, (size, _) in _files(lake).items() if "month=1" in f]
    lake_care.compact_lake(spark, lake, file_bytes=max(sizes), max_file_bytes=3 * max(sizes))
    after = [size for f, (size, _) in _files(lake).items() if "month=1" in f]
    assert 1 < len(after) < len(sizes) and max(after) <= 3 * max(sizes)
    assert _rows(spark, lake, source) == rows


def test_compaction_goes_on_with_a_broken_move(spark, lake, source, monkeypatch):
    _small_files(source, lake, extra=9)
    rows = _rows(spark, lake, source)
    sizes = [size for f, (size, _) in _files(lake).items() if "month=1" in f]
    move, moved = lake_care.rename, []

    def broken(*args):
        if moved:
            raise RuntimeError("stopped for the test")
        moved.append(move(*args))
        return moved[0]

    monkeypatch.setattr(lake_care, "rename", broken)
    with pytest.raises(RuntimeError):
        lake_care.compact_lake(spark, lake, file_bytes=max(sizes), max_file_bytes=3 * max(sizes))
    monkeypatch.setattr(lake_care, "rename", move)
    assert {r.files_after for r in lake_care.compact_lake(spark, lake).collect()} == {1}
    assert _rows(spark, lake, source) == rows


@pytest.mark.parametrize("broken_step", ["copied", "replacing"])
def test_compaction_recovers_from_a_broken_run(spark, lake, source, monkeypatch, broken_step):
    _small_files(source, lake)
    rows = _rows(spark, lake, source)
    write = lake_care.csv_writer

    def broken(df, fmt):
        if broken_step == "replacing":  # the folder is left with a part of its rows
            write(df.limit(1), fmt).mode("overwrite").csv(os.path.dirname(next(f for f in _files(lake) if "month=1" in f)))
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(lake_care, "csv_writer", broken)
    with pytest.raises(RuntimeError):
        lake_care.compact_lake(spark, lake)
    monkeypatch.setattr(lake_care, "csv_writer", write)
    for _ in range(2):
        assert {r.files_after for r in lake_care.compact_lake(spark, lake).collect()} == {1}
        assert _rows(spark, lake, source) == rows


def test_each_folder_is_loaded_once(spark, lake, source, monkeypatch):
    load = lake_care.LakeLoad(lake, os.path.dirname(lake) + "/table", source.schema)
    assert load.run(spark) == []
    export_periods(source.where("year = 2019"), lake, None)
    assert len(load.run(spark)) == 3
    export_periods(source.where("year = 2020"), lake, None)
    with open(f"{lake}/year=2020/quarter=Q2/month=5/odd.csv", "w", encoding="utf-8") as file:
        file.write('h\n2020,2,5,2020-02-30,"NULL",x,3.5\n2020,2,5\n2020,2,5,2020-05-01,\\N,2,3,extra\n')
    with monkeypatch.context() as patch:  # stopped after the rows, before the ledger
        patch.setattr(lake_care.VersionedTable, "write", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
        with pytest.raises(RuntimeError):
            load.run(spark)
    assert len(load.run(spark)) == 2
    assert load.run(spark) == []
    odd = [(2020, 2, 5, None, None, None, None), (2020, 2, 5, None, None, None, None)]
    last = spark.sql("SELECT 2020, 2, 5, DATE'2020-05-01', CAST(NULL AS string), 2.0D, 3L").collect()
    table = load.publish(spark, "raw.small_lake")
    assert table.schema.simpleString() == source.schema.simpleString()
    assert normalized(table.collect()) == normalized(source.collect()) + normalized(odd) + normalized(last)
