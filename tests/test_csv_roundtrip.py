"""Writing headed CSV and reading it back with the lake format is the identity.

Generated texts may hold commas, quotes, spaces, newlines-free Unicode and digits; the only
values that cannot survive are those equal to a null token (empty, NULL, \\N).
"""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.sources.csv_format import LAKE_FORMAT, csv_writer, read_typed

TEXT = st.text(
    alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="\r\n"),
    max_size=12,
).filter(lambda t: t not in LAKE_FORMAT.null_tokens)

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), st.integers(-(2**40), 2**40)),
              st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))),
    min_size=1,
    max_size=30,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_write_then_read_is_identity(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, s string, n bigint, x double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    csv_writer(df, LAKE_FORMAT).csv(folder)
    back = read_typed(spark, folder, LAKE_FORMAT, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(data, key=repr)
