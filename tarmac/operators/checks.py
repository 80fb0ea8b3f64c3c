"""Checks that compare tables over one lake and report what a query read.

Each check returns its comparison as a DataFrame, so it can be stored, joined or asserted on
like any other result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.external import scan_evidence


def reconcile_counts(tables: dict[str, DataFrame], reference: str) -> DataFrame:
    """One row per table: name, row count, and whether it equals ``reference``'s count.

    The counts are one aggregate per table, combined in a single plan.
    """
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    expected = F.max(F.when(F.col("table_name") == reference, F.col("row_count"))).over(Window.partitionBy())
    return counts.select("table_name", "row_count", (F.col("row_count") == expected).alias("matches"))


PRUNING_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("folders_read", T.IntegerType()),
        T.StructField("rows_returned", T.LongType()),
    ]
)


def pruning_report(spark: SparkSession, queries: dict[str, DataFrame]) -> DataFrame:
    """Per query: the number of distinct folders whose files its scan read, and its rows.

    Each query is executed once; folder counts come from the files its scans selected.
    """
    out = []
    for name, df in queries.items():
        rows, files = scan_evidence(df)
        folders = {f.rsplit("/", 1)[0] for f in files}
        out.append((name, len(folders), rows))
    return spark.createDataFrame(out, PRUNING_SCHEMA)


def _close(a: Column, b: Column, rel_tol: float) -> Column:
    return F.coalesce(
        F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300)),
        F.lit(False),
    )


def compare_values(
    live: DataFrame,
    stored: dict[str, DataFrame],
    keys: list[str],
    value: str,
    rel_tol: float = 1e-9,
    live_name: str = "live",
) -> DataFrame:
    """Full outer join of aggregates on null-safe keys; one match flag per stored side.

    ``live`` and every stored frame carry ``keys`` and ``value``.  The result has the
    keys, ``<live_name>``, one column per stored frame, and ``matches_<name>`` flags that
    are false when either side is missing.
    """
    def keyed(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col(value).alias(alias))

    joined = keyed(live, live_name)
    for name, df in stored.items():
        right = keyed(df, name)
        cond = None
        for k in keys:
            c = joined[f"__k_{k}"].eqNullSafe(right[f"__k_{k}"])
            cond = c if cond is None else cond & c
        merged = joined.join(right, cond, "full_outer")
        joined = merged.select(
            *[F.coalesce(joined[f"__k_{k}"], right[f"__k_{k}"]).alias(f"__k_{k}") for k in keys],
            *[joined[c] for c in joined.columns if not c.startswith("__k_")],
            right[name],
        )
    flags = [_close(F.col(live_name), F.col(name), rel_tol).alias(f"matches_{name}") for name in stored]
    return joined.select(*[F.col(f"__k_{k}").alias(k) for k in keys], live_name, *stored.keys(), *flags)
