"""Reporting measures over the on-time flight table.

Each job is one or two hash aggregations: partial aggregation runs before the shuffle, so
the exchanged data is one row per group and task, whatever the skew of the keys (origin
``SEA`` alone holds about a tenth of the rows).  Lookups join after aggregation.

The ``*_SQL`` constants state the same results in plain SQL over tables registered under
their own names; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.flights import read_source




def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def route_month_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights, cancellations and mean arrival delay per route and month."""
    src = read_source(spark, sf_dir)
    return src.groupBy("year", "month", "origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("cancelled") == 1).alias("cancelled"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


ROUTE_MONTH_DELAY_SQL = """
SELECT year, month, origin, dest,
       COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled,
       AVG(arr_delay) AS avg_arr_delay
FROM ontime_reporting
GROUP BY year, month, origin, dest
"""


def carrier_on_time_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of operated flights arriving under fifteen minutes late, per carrier and month."""
    src = read_source(spark, sf_dir)
    operated = (F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("arr_delay").isNotNull()
    agg = src.groupBy("op_carrier", "year", "month").agg(
        _count_if(operated).alias("operated"),
        _count_if(operated & (F.col("arr_delay") < 15)).alias("on_time"),
    )
    return agg.select(
        "*", F.when(F.col("operated") > 0, F.col("on_time") / F.col("operated")).alias("on_time_rate")
    )


CARRIER_ON_TIME_RATE_SQL = """
SELECT op_carrier, year, month, operated, on_time,
       CASE WHEN operated > 0 THEN on_time::DOUBLE / operated END AS on_time_rate
FROM (
  SELECT op_carrier, year, month,
         COUNT(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL) AS operated,
         COUNT(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay IS NOT NULL
                          AND arr_delay < 15) AS on_time
  FROM ontime_reporting
  GROUP BY op_carrier, year, month
)
"""


def cancellation_rate_by_origin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cancellation share per origin airport and month, with the airport's code and city.

    The lookup joins after aggregation; Spark broadcasts it only when its measured size is
    under the session's broadcast threshold.
    """
    src = read_source(spark, sf_dir)
    airports = read_source(spark, sf_dir, "airports").select(
        F.col("airport_id").alias("origin_airport_id"), "code", "city_name"
    )
    agg = src.groupBy("origin_airport_id", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"), _count_if(F.col("cancelled") == 1).alias("cancelled")
    )
    return agg.join(airports, "origin_airport_id", "left").select(
        "origin_airport_id",
        "code",
        "city_name",
        "year",
        "month",
        "flights",
        "cancelled",
        (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
    )


CANCELLATION_RATE_BY_ORIGIN_SQL = """
SELECT f.origin_airport_id, a.code, a.city_name, f.year, f.month, f.flights, f.cancelled,
       f.cancelled::DOUBLE / f.flights AS cancel_rate
FROM (
  SELECT origin_airport_id, year, month, COUNT(*) AS flights,
         COUNT(*) FILTER (WHERE cancelled = 1) AS cancelled
  FROM ontime_reporting GROUP BY origin_airport_id, year, month
) f
LEFT JOIN airports a ON a.airport_id = f.origin_airport_id
"""


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's canonical JSON: equal exactly when all columns are equal (NULLs too).

    Negative zero is normalized first, so the digest follows SQL equality for doubles.
    Grouping by the digest shuffles 32 bytes per row instead of the whole row.
    """
    cols = [
        (F.col(f.name) + F.lit(0.0)).alias(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name)
        for f in df.schema.fields
    ]
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*cols), micros), 256)


def source_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats per month; rows are repeats when all columns agree."""
    src = read_source(spark, sf_dir)
    copies = src.groupBy("year", "month", row_digest(src).alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("year", "month")
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select("year", "month", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeats"))
    )


SOURCE_DUPLICATE_REPORT_SQL = """
WITH totals AS (
  SELECT year, month, COUNT(*) AS n FROM ontime_reporting GROUP BY year, month
), uniques AS (
  SELECT year, month, COUNT(*) AS n FROM (SELECT DISTINCT * FROM ontime_reporting) GROUP BY year, month
)
SELECT t.year, t.month, t.n AS "rows", u.n AS distinct_rows, t.n - u.n AS repeats
FROM totals t JOIN uniques u ON t.year = u.year AND t.month = u.month
"""


def delay_percentiles_approx(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per carrier.

    Each percentile is a delay value of the carrier whose rank is within ``n / accuracy``
    of the target; the count is exact.  The sketch merges per task before the shuffle.
    """
    src = read_source(spark, sf_dir).where(F.col("arr_delay").isNotNull())
    agg = src.groupBy("op_carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "op_carrier",
        "n",
        F.col("p")[0].cast("double").alias("p50"),
        F.col("p")[1].cast("double").alias("p90"),
        F.col("p")[2].cast("double").alias("p99"),
    )


def distinct_tails_approx(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tail numbers per carrier and year (HyperLogLog++, ``rsd`` error)."""
    src = read_source(spark, sf_dir).where(F.col("tail_num").isNotNull())
    return src.groupBy("op_carrier", "year").agg(
        F.approx_count_distinct("tail_num", rsd).cast("bigint").alias("tails")
    )


def top_cancel_origins(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` origins with the most cancelled flights; ties by origin code."""
    src = read_source(spark, sf_dir).where(F.col("cancelled") == 1)
    per_origin = src.groupBy("origin").agg(F.count(F.lit(1)).alias("cancelled"))
    order = [F.col("cancelled").desc(), F.col("origin").asc_nulls_last()]
    top = per_origin.orderBy(*order).limit(k)
    # The ranking window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "origin", "cancelled")


TOP_CANCEL_ORIGINS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, origin, cancelled FROM (
  SELECT origin, cancelled, ROW_NUMBER() OVER (ORDER BY cancelled DESC, origin ASC NULLS LAST) AS rank
  FROM (SELECT origin, COUNT(*) AS cancelled FROM ontime_reporting WHERE cancelled = 1 GROUP BY origin)
) WHERE rank <= 10
"""


CALENDAR_REASONS = ("year_mismatch", "quarter_mismatch", "month_mismatch", "day_mismatch", "weekday_mismatch")


def calendar_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows whose calendar columns disagree with the flight date, per kind of disagreement."""
    src = read_source(spark, sf_dir)
    d = F.col("fl_date")
    differs = {
        "year_mismatch": ~F.col("year").eqNullSafe(F.year(d)),
        "quarter_mismatch": ~F.col("quarter").eqNullSafe(F.floor((F.col("month") + 2) / 3).cast("int")),
        "month_mismatch": ~F.col("month").eqNullSafe(F.month(d)),
        "day_mismatch": ~F.col("day_of_month").eqNullSafe(F.dayofmonth(d)),
        "weekday_mismatch": ~F.col("day_of_week").eqNullSafe(F.weekday(d) + 1),
    }
    counts = src.agg(*[_count_if(cond).alias(name) for name, cond in differs.items()])
    pairs = ", ".join(f"'{name}', {name}" for name in CALENDAR_REASONS)
    return counts.selectExpr(f"stack({len(CALENDAR_REASONS)}, {pairs}) AS (reason, rows)")


CALENDAR_CONSISTENCY_CHECK_SQL = """
SELECT * FROM (
  SELECT
    COUNT(*) FILTER (WHERE year IS DISTINCT FROM year(fl_date)) AS year_mismatch,
    COUNT(*) FILTER (WHERE quarter IS DISTINCT FROM (month + 2) // 3) AS quarter_mismatch,
    COUNT(*) FILTER (WHERE month IS DISTINCT FROM month(fl_date)) AS month_mismatch,
    COUNT(*) FILTER (WHERE day_of_month IS DISTINCT FROM day(fl_date)) AS day_mismatch,
    COUNT(*) FILTER (WHERE day_of_week IS DISTINCT FROM isodow(fl_date)) AS weekday_mismatch
  FROM ontime_reporting
) UNPIVOT ("rows" FOR reason IN (year_mismatch, quarter_mismatch, month_mismatch, day_mismatch,
                               weekday_mismatch))
"""


def carrier_activity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flights per carrier and month dated outside the carrier's active period, or by unknown carriers.

    Flights are first counted per carrier and day (a bounded number of groups), then
    compared with the carriers lookup, then rolled up to months.
    """
    src = read_source(spark, sf_dir)
    per_day = src.groupBy("op_carrier", "fl_date").agg(F.count(F.lit(1)).alias("flights"))
    carriers = read_source(spark, sf_dir, "carriers").select(
        F.col("carrier_code").alias("op_carrier"), "active_from", "active_to"
    )
    joined = per_day.join(carriers, "op_carrier", "left")
    outside = (F.col("fl_date") < F.col("active_from")) | (F.col("fl_date") > F.col("active_to"))
    return joined.groupBy(
        "op_carrier", F.year("fl_date").alias("year"), F.month("fl_date").alias("month")
    ).agg(
        F.sum("flights").cast("bigint").alias("flights"),
        F.coalesce(F.sum(F.when(outside, F.col("flights"))), F.lit(0)).cast("bigint").alias("outside_active"),
        F.max(F.col("active_from").isNull()).alias("unknown_carrier"),
    )


CARRIER_ACTIVITY_CHECK_SQL = """
SELECT f.op_carrier, CAST(year(f.fl_date) AS INTEGER) AS year, CAST(month(f.fl_date) AS INTEGER) AS month,
       COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE f.fl_date < c.active_from OR f.fl_date > c.active_to) AS outside_active,
       bool_or(c.active_from IS NULL) AS unknown_carrier
FROM ontime_reporting f LEFT JOIN carriers c ON c.carrier_code = f.op_carrier
GROUP BY f.op_carrier, year(f.fl_date), month(f.fl_date)
"""


#: Causes of arrival delay and the columns that hold their minutes.
DELAY_CAUSES = {
    "carrier": "carrier_delay",
    "weather": "weather_delay",
    "nas": "nas_delay",
    "security": "security_delay",
    "late_aircraft": "late_aircraft_delay",
}


def delay_causes_by_carrier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Minutes of arrival delay by cause per carrier and month, and each cause's share.

    All causes are added up in one pass; the groups are turned into a row per cause afterwards.
    """
    measures = [
        F.struct(
            F.lit(cause).alias("cause"),
            _count_if(F.col(column) > 0).alias("flights"),
            F.coalesce(F.sum(column), F.lit(0.0)).alias("minutes"),
        )
        for cause, column in DELAY_CAUSES.items()
    ]
    total = sum((F.coalesce(F.sum(c), F.lit(0.0)) for c in DELAY_CAUSES.values()), F.lit(0.0))
    groups = read_source(spark, sf_dir).groupBy("op_carrier", "year", "month").agg(F.array(*measures).alias("causes"), total.alias("total"))
    return groups.select("op_carrier", "year", "month", "total", F.inline("causes")).select(
        "op_carrier", "year", "month", "cause", "flights", "minutes", F.when(F.col("total") != 0, F.col("minutes") / F.col("total")).alias("share")
    )


DELAY_CAUSES_BY_CARRIER_SQL = """
WITH long AS (
  SELECT op_carrier, year, month, unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
         unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay]) AS m
  FROM ontime_reporting
), sums AS (
  SELECT op_carrier, year, month, cause, COUNT(*) FILTER (WHERE m > 0) AS flights, COALESCE(SUM(m), 0) AS minutes
  FROM long GROUP BY ALL
)
SELECT *, minutes / NULLIF(SUM(minutes) OVER (PARTITION BY op_carrier, year, month), 0) AS share FROM sums
"""
