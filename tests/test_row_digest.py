"""Row digests are equal exactly when rows are equal, NULLs included."""

from __future__ import annotations

from tarmac.plans.flight_stats import row_digest


def test_row_digest_equality(spark):
    rows = [
        (1, None, 0.0),
        (1, None, -0.0),  # equal to the first row under SQL equality
        (None, 1, 0.0),  # NULL in another column: a different row
        (1, None, 0.5),
        (1, None, 0.0),
    ]
    df = spark.createDataFrame(rows, "a int, b int, x double")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert digests[0] == digests[1] == digests[4]
    assert len({digests[0], digests[2], digests[3]}) == 3
