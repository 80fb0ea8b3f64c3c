"""Text parsers: lenient integers and dates, the landed-CSV splitter, path keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tarmac.functions.casts import iso_date_sql, lenient_int_sql, path_key_sql, strict_int_sql
from tarmac.operators.export import validate_requests

INT_CASES = [
    ("-5.00", -5), ("2.5", 3), ("-2.5", -3), ("2.49", 2), ("12.00", 12), (" 7 ", 7), ("+4", 4),
    ("x", None), ("12,345", None), ("3000000000", None), ("2147483647", 2147483647),
    ("-2147483648", -2147483648), ("2147483647.5", None), ("", None), (None, None), ("1e3", None),
    ("0.5", 1), ("12.", None), (".5", None),
]

DATE_CASES = [
    ("2019-02-03", dt.date(2019, 2, 3)), (" 2019-02-03 ", dt.date(2019, 2, 3)), ("2019-02-30", None),
    ("2019", None), ("02/03/2019", None), ("2019-2-3", None), ("2019-02-03 junk", None), (None, None),
    ("2020-02-29", dt.date(2020, 2, 29)), ("2019-02-29", None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in INT_CASES], "t string")
    got = [r[0] for r in df.select(F.expr(lenient_int_sql("t"))).collect()]
    assert got == [want for _, want in INT_CASES]


def test_iso_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r[0] for r in df.select(F.expr(iso_date_sql("t"))).collect()]
    assert got == [want for _, want in DATE_CASES]


# Made-up CSV lines exercising quotes, doubled quotes, commas inside quotes, spaces,
# unclosed quotes, empty and trailing fields.
CSV_LINES = [
    'a,b,c',
    '"a,b",c',
    '"x""y",z',
    ' spaced , kept ',
    '"unclosed,runs,to,end',
    ',,',
    'a,',
    '""',
    '"NULL",\\N,NULL,',
    '"a""",b',
    'a"b,c',
    '"a"junk,d',
    '',
    '"",""',
    '"""quoted"""',
]


def test_path_keys_anchor_on_folder_names(spark):
    paths = [
        "file:/data/fiscal_year=7/lake/year=2019/quarter=Q1/month=2/part-0.csv",
        "file:/data/year=1999/lake/year=2020/quarter=Q3/month=12/part-0.csv",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(F.expr(path_key_sql("p", "year")), F.expr(path_key_sql("p", "month"))).collect()
    assert [tuple(r) for r in got] == [("2019", "2"), ("2020", "12")]


def test_strict_key_rejects_malformed_folder(spark):
    df = spark.createDataFrame([("abc",)], "k string")
    with pytest.raises(Exception, match="malformed integer key"):
        df.select(F.expr(strict_int_sql("k", "k"))).collect()


def test_request_arguments_lose_any_white_space(spark):
    rows = [(1, "lake", "2019\n", "1", "\t2")]
    checked = validate_requests(spark.createDataFrame(rows, "request_id long, folder string, year string, quarter string, month string"))
    assert checked.select("folder_path").first()[0] == "lake/year=2019/quarter=Q1/month=2"
