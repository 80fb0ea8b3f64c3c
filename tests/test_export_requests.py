"""Export-request validation on made-up request arguments."""

from __future__ import annotations

from tarmac.operators.export import validate_requests

# Made-up requests: (id, folder, year, quarter, month) -> expected folder path or None.
CASES = [
    (1, "flights_lake", "2019", "1", "2", "flights_lake/year=2019/quarter=Q1/month=2"),
    (2, "flights_lake", " 2020 ", "1", "03", "flights_lake/year=2020/quarter=Q1/month=3"),
    (3, "flights_lake", "2019", "2", "4", "flights_lake/year=2019/quarter=Q2/month=4"),
    (4, "flights_lake", "2019", "1", "5", None),
    (5, "flights_lake", "2019", "Q1", "2", None),
    (6, "../flights_lake", "2018", "1", "1", None),
    (7, "flights_lake", "", "1", "1", None),
    (8, "flights_lake", "2021", "1", None, None),
    (9, "flights_lake", "2018", "1", "13", None),
    (10, "flights_lake", "19", "1", "1", None),
    (11, "flights_lake", "2018", "5", "1", None),
    (12, "lake_2", "2018", "4", "12", "lake_2/year=2018/quarter=Q4/month=12"),
]


def test_validate_requests(spark):
    df = spark.createDataFrame(
        [c[:5] for c in CASES], "request_id bigint, folder string, year string, quarter string, month string"
    )
    got = {r["request_id"]: (r["valid"], r["folder_path"], r["file_prefix"]) for r in validate_requests(df).collect()}
    for rid, _, _, _, _, want in CASES:
        valid, path, prefix = got[rid]
        assert valid is (want is not None)
        assert path == want
        assert (prefix is None) == (want is None)
    assert got[2][2] == "2020Q1_M3_OTP_"
