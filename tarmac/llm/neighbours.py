"""Each row beside its neighbour in the order of ids, without sorting a table in one task.

Rows are dealt to runs of neighbouring ids of about equal size.  A copy of the last row of
each run heads the run after it, so that a window inside a run sees every neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a run should hold, and the most runs there are; beyond that, runs grow.
RUN_ROWS, MAX_RUNS = 64, 10_000
#: Borders that are compared with an id at once.
_BLOCK = 100


def _borders(ids: list[int]) -> Column:
    """A constant array of sorted ids."""
    return F.split(F.lit(",".join(map(str, ids))), ",").cast("array<bigint>")


def _count_below(borders: list[int], value: Column, inclusive: bool = False) -> Column:
    """How many of the sorted borders lie below a value (or at it); 0 for NULL."""
    if not borders:
        return F.lit(0)

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda b: b <= value if inclusive else b < value))

    # Whole blocks first, then inside the block that the value falls into.
    blocks = below(_borders(borders[_BLOCK - 1 :: _BLOCK])) if len(borders) >= _BLOCK else F.lit(0)
    return blocks * _BLOCK + below(F.slice(_borders(borders), blocks * _BLOCK + 1, _BLOCK))


def in_runs(rows: DataFrame, id_column: str = "doc_id", tie_column: str = "text") -> DataFrame:
    """Rows with ``run``, ``place`` (from 1, in ascending order of ids) and ``is_head``.

    The head of a run is a copy of the row before its first one; for the smallest id that is
    the row with the largest.  Drop the heads when the neighbours are known.  Runs are cut at
    quantiles of the ids, so far-off ids do not fill one of them.  Rows of one id are ordered
    by ``tie_column``.  NULL ids count as the smallest; if there is no other id, the first row
    has no row before it.  An empty table stays empty.
    """
    key = F.col(id_column)
    n_runs = max(1, min(MAX_RUNS, rows.count() // RUN_ROWS))
    steps = [i / n_runs for i in range(1, n_runs)]
    found = rows.agg(F.percentile_approx(key, steps, 10 * n_runs)).first()[0] if steps else None
    # Quantiles are approximate: the borders are the largest ids that occur up to each of them.
    parts = rows.select(key.alias("id"), _count_below(sorted(set(found or [])), key).alias("part")).groupBy("part").agg(F.max("id").alias("last"))
    borders = sorted(row["last"] for row in parts.collect() if row["last"] is not None)  # at most MAX_RUNS
    own, after = _count_below(borders, key), _count_below(borders, key, inclusive=True)
    places = F.array(
        F.struct(own.alias("run"), F.lit(False).alias("is_head")),
        F.struct((after % max(1, len(borders))).alias("run"), F.lit(True).alias("is_head")),
    )
    dealt = rows.select("*", F.explode(F.slice(places, F.lit(1), F.when(after > own, 2).otherwise(1))).alias("_place"))
    order = Window.partitionBy("run").orderBy(F.desc("is_head"), F.asc_nulls_first(id_column), tie_column)
    return dealt.select(*rows.columns, "_place.*").withColumn("place", F.row_number().over(order))


def before(value: Column) -> Column:
    """The value of the row before, for rows of :func:`in_runs`; NULL for heads."""
    return F.lag(value).over(Window.partitionBy("run").orderBy("place"))
