"""The flight-records lake: export, external tables, pruning, views and stored aggregates.

The on-time flight table is exported to ``flights_lake/year=Y/quarter=Qq/month=m`` as headed
CSV, then read back through three typed external tables that differ only in where their
period columns come from:

* flat: every column from the file payload, so every query reads every folder;
* coarse: year and quarter from the folder path, month from the payload;
* fine: year, quarter and month from the folder path.

Filters on path columns skip folders, which is the point of the partitioned layout: a
February 2019 query reads 12, 3 and 1 month folders through the three tables.

Every public function taking ``(spark, sf_dir)`` is a complete job over the tables in
``sf_dir``; jobs that write place their files in a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.casts import folder_of_sql, path_key_sql
from tarmac.operators import checks, modeled
from tarmac.operators.export import (
    Period,
    export_period,
    export_periods,
    results_frame,
    run_requests,
    validate_requests,
)
from tarmac.operators.external import ExternalTable, PathKeyColumn, PayloadColumn
from tarmac.session import qualify, run_folder
from tarmac.sources.csv_format import LAKE_FORMAT, csv_writer, read_typed

LAKE_NAME = "flights_lake"

# The twelve months the lake is built from: January-March of 2018-2021.
BACKFILL_PERIODS = tuple(Period(y, 1, m) for y in (2018, 2019, 2020, 2021) for m in (1, 2, 3))

# The market of the modeled layer: 2019 Q1 departures from Seattle to ten destinations.
MARKET_ORIGIN = "SEA"
MARKET_DESTINATIONS = ("SFO", "LAX", "ORD", "JFK", "SLC", "HNL", "DEN", "BOS", "IAH", "ATL")
MARKET_YEAR = 2019
MARKET_QUARTER = "Q1"

# Payload positions (1-based) of the columns the lake tables expose.
_PAYLOAD = {
    "year": (1, "int"),
    "quarter": (2, "int"),
    "month": (3, "int"),
    "day_of_month": (4, "int"),
    "day_of_week": (5, "int"),
    "fl_date": (6, "date"),
    "op_carrier": (9, "string"),
    "origin": (15, "string"),
    "dest": (24, "string"),
    "arr_delay": (43, "int"),
    "cancelled": (48, "int"),
}
_COLUMN_ORDER = tuple(_PAYLOAD)


def _payload(name: str) -> PayloadColumn:
    position, kind = _PAYLOAD[name]
    return PayloadColumn(name, position, kind)


def flat_table(lake_root: str) -> ExternalTable:
    """All eleven columns from the payload; quarter is an int."""
    return ExternalTable(lake_root, tuple(_payload(n) for n in _COLUMN_ORDER))


# Folder keys of the lake layout, with the values a valid folder may carry.
YEAR_KEY = PathKeyColumn("year", "year", "int", "^[0-9]{4}$")
QUARTER_KEY = PathKeyColumn("quarter", "quarter", "string", "^Q[1-4]$")
MONTH_KEY = PathKeyColumn("month", "month", "int", "^([1-9]|1[0-2])$")


def coarse_table(lake_root: str) -> ExternalTable:
    """Year and quarter (text such as ``Q1``) from the folder path, the rest from the payload."""
    path = {"year": YEAR_KEY, "quarter": QUARTER_KEY}
    return ExternalTable(lake_root, tuple(path.get(n) or _payload(n) for n in _COLUMN_ORDER))


def fine_table(lake_root: str) -> ExternalTable:
    """Year, quarter and month from the folder path, the rest from the payload."""
    path = {"year": YEAR_KEY, "quarter": QUARTER_KEY, "month": MONTH_KEY}
    return ExternalTable(lake_root, tuple(path.get(n) or _payload(n) for n in _COLUMN_ORDER))


TABLE_KINDS = {"flat": flat_table, "coarse": coarse_table, "fine": fine_table}


def read_source(spark: SparkSession, sf_dir: str, name: str = "ontime_reporting") -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Lake:
    """An exported lake: its stage root, lake root and per-folder export results."""

    stage_root: str
    root: str
    results: tuple

    def table(self, kind: str) -> ExternalTable:
        return TABLE_KINDS[kind](self.root)


def new_stage(spark: SparkSession, purpose: str) -> str:
    return run_folder(spark, purpose)


def backfill(spark: SparkSession, sf_dir: str, purpose: str = "lake") -> Lake:
    """Export the twelve backfill months of the source into a fresh lake."""
    stage = new_stage(spark, purpose)
    root = f"{stage}/{LAKE_NAME}"
    results = export_periods(read_source(spark, sf_dir), root, list(BACKFILL_PERIODS))
    return Lake(stage, root, tuple(results))


def backfill_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source rows of the twelve backfill months, selected by the table's own columns."""
    src = read_source(spark, sf_dir)
    return src.where(
        F.col("year").between(2018, 2021) & (F.col("quarter") == 1) & F.col("month").isin(1, 2, 3)
    )


# Export jobs -----------------------------------------------------------------------------


def unload_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export February 2019 to its lake folder; report the folder and rows written."""
    root = f"{new_stage(spark, 'unload-month')}/{LAKE_NAME}"
    result = export_period(read_source(spark, sf_dir), root, Period(2019, 1, 2))
    schema = "folder string, rows_written bigint"
    return spark.createDataFrame([(f"{LAKE_NAME}/{result.folder}", result.rows_written)], schema)


def unload_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export January-March of 2018-2021 in one run; one row per folder."""
    lake = backfill(spark, sf_dir, "unload-backfill")
    return results_frame(spark, list(lake.results), LAKE_NAME)


def unload_all_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export every (year, quarter, month) present in the table, one folder each."""
    src = read_source(spark, sf_dir)
    root = f"{new_stage(spark, 'unload-all')}/{LAKE_NAME}"
    results = export_periods(src, root, None)
    return results_frame(spark, results, LAKE_NAME)


def unload_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the logged export requests in order, exporting valid ones and rejecting the rest."""
    requests = read_source(spark, sf_dir, "export_requests")
    return run_requests(spark, read_source(spark, sf_dir), requests, new_stage(spark, "requests"))


def partition_path_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarter label, folder path and file prefix of each logged export request."""
    requests = read_source(spark, sf_dir, "export_requests")
    return validate_requests(requests).select("request_id", "valid", "quarter_label", "folder_path", "file_prefix")


def stage_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Data files of the backfilled lake, grouped by month folder, with their sizes."""
    lake = backfill(spark, sf_dir, "stage-list")
    return list_folders(spark, lake.root)


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` (names starting with '_' or '.' skipped), counted per folder.

    The listing reads no file content: only path and length are selected.
    """
    root_uri = qualify(spark, root).rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    folder = F.expr(folder_of_sql("path"))
    relative = F.when(folder.startswith(root_uri), F.substring(folder, len(root_uri) + 1, 1 << 30)).otherwise(folder)
    return files.groupBy(relative.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_id", T.LongType()),
        T.StructField("airport_seq_id", T.LongType()),
        T.StructField("city_market_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("state_abr", T.StringType()),
        T.StructField("state_nm", T.StringType()),
        T.StructField("wac", T.IntegerType()),
        T.StructField("airport_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def csv_unload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write airports as headed, quoted CSV and read it back typed with the lake format."""
    airports = read_source(spark, sf_dir, "airports")
    folder = f"{new_stage(spark, 'csv-unload')}/airports"
    csv_writer(airports, LAKE_FORMAT).mode("errorifexists").csv(folder)
    return read_typed(spark, folder, LAKE_FORMAT, airports.schema)


# Lake tables -----------------------------------------------------------------------------


def external_table_flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flat typed table over a freshly exported lake."""
    return backfill(spark, sf_dir, "flat").table("flat").load(spark)


def external_table_coarse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The year-and-quarter partitioned typed table over a freshly exported lake."""
    return backfill(spark, sf_dir, "coarse").table("coarse").load(spark)


def external_table_fine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The year, quarter and month partitioned typed table over a freshly exported lake."""
    return backfill(spark, sf_dir, "fine").table("fine").load(spark)


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of the source months and the three lake tables, and whether they agree."""
    lake = backfill(spark, sf_dir, "reconcile")
    tables = {"source": backfill_source(spark, sf_dir)}
    tables.update({kind: lake.table(kind).load(spark) for kind in TABLE_KINDS})
    return checks.reconcile_counts(tables, "source")


DETAIL_COLUMNS = ("year", "quarter", "month", "origin", "dest", "op_carrier", "arr_delay")


def month_slice(table: DataFrame, kind: str, year: int = 2019, month: int = 2) -> DataFrame:
    """Uncancelled flights of one month; the quarter predicate is added where it prunes."""
    cond = (F.col("year") == year) & (F.col("month") == month) & (F.col("cancelled") == 0)
    if kind != "flat":
        cond = cond & (F.col("quarter") == f"Q{(month + 2) // 3}")
    return table.where(cond).select(*DETAIL_COLUMNS)


def month_slice_flat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query A: February 2019 uncancelled flights by a full scan of the flat table."""
    return month_slice(backfill(spark, sf_dir, "slice-flat").table("flat").load(spark), "flat")


def month_slice_coarse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query B: the same flights through the coarse table, reading the 2019 Q1 folders only."""
    return month_slice(backfill(spark, sf_dir, "slice-coarse").table("coarse").load(spark), "coarse")


def month_slice_fine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query C: the same flights through the fine table, reading one folder."""
    return month_slice(backfill(spark, sf_dir, "slice-fine").table("fine").load(spark), "fine")


def pruning_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Folders scanned and rows returned by the February 2019 query on each lake table."""
    lake = backfill(spark, sf_dir, "pruning")
    queries = {kind: month_slice(lake.table(kind).load(spark), kind) for kind in TABLE_KINDS}
    return checks.pruning_report(spark, queries)


def month_summary(table: DataFrame, kind: str, year: int = 2019, month: int = 1) -> DataFrame:
    """Row count and mean delay of one month, cancelled flights included."""
    cond = (F.col("year") == year) & (F.col("month") == month)
    if kind != "flat":
        cond = cond & (F.col("quarter") == f"Q{(month + 2) // 3}")
    return table.where(cond).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("arr_delay").cast("double").alias("avg_delay")
    )


def month_count_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """January 2019 row count and mean arrival delay on each of the three lake tables."""
    lake = backfill(spark, sf_dir, "count-avg")
    out = None
    for kind in TABLE_KINDS:
        one = month_summary(lake.table(kind).load(spark), kind).select(F.lit(kind).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def file_path_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per lake folder and whether every row's payload keys equal its folder's keys."""
    lake = backfill(spark, sf_dir, "file-path")
    return folder_key_agreement(spark, lake.root)


def folder_key_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per folder under ``root``: rows read, and whether payload keys match the path keys."""
    flat = flat_table(root).load_with_path(spark)
    root_uri = qualify(spark, root).rstrip("/") + "/"
    folder = F.expr(folder_of_sql("file_path"))
    path_year = F.expr(path_key_sql("file_path", "year"))
    path_quarter = F.expr(path_key_sql("file_path", "quarter"))
    path_month = F.expr(path_key_sql("file_path", "month"))
    agree = F.coalesce(
        (F.col("year").cast("string") == path_year)
        & (F.concat(F.lit("Q"), F.col("quarter").cast("string")) == path_quarter)
        & (F.col("month").cast("string") == path_month),
        F.lit(False),
    )
    return flat.groupBy(
        F.when(folder.startswith(root_uri), F.substring(folder, len(root_uri) + 1, 1 << 30))
        .otherwise(folder)
        .alias("folder")
    ).agg(F.count(F.lit(1)).alias("rows"), F.bool_and(agree).alias("keys_agree"))


def lake_source_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per backfill month: source rows, rows by flight date, rows read from the lake folder."""
    lake = backfill(spark, sf_dir, "lake-source")
    src = read_source(spark, sf_dir)
    months = spark.createDataFrame([(p.year, p.month) for p in BACKFILL_PERIODS], "year int, month int")
    by_columns = (
        src.where(F.col("quarter") == 1)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    by_date = (
        src.groupBy(F.year("fl_date").alias("year"), F.month("fl_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("fl_date_rows"))
    )
    in_lake = (
        lake.table("fine").load(spark).groupBy("year", "month").agg(F.count(F.lit(1)).alias("lake_rows"))
    )
    joined = (
        months.join(by_columns, ["year", "month"], "left")
        .join(by_date, ["year", "month"], "left")
        .join(in_lake, ["year", "month"], "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "year",
        "month",
        F.coalesce("source_rows", zero).alias("source_rows"),
        F.coalesce("fl_date_rows", zero).alias("fl_date_rows"),
        F.coalesce("lake_rows", zero).alias("lake_rows"),
        (F.coalesce("lake_rows", zero) == F.coalesce("source_rows", zero)).alias("matches"),
    )


def layout_report(spark: SparkSession, root: str) -> DataFrame:
    """Per folder holding data files under ``root``: file count and layout problem, if any.

    A valid folder is ``year=<4 digits>/quarter=Q<1-4>/month=<1-12>`` directly under the
    root.  ``problem`` is NULL for valid folders.  The strict lake tables refuse to read a
    lake where any row of this report has a problem.
    """
    listed = list_folders(spark, root)
    pattern = r"^year=[0-9]{4}/quarter=Q[1-4]/month=([1-9]|1[0-2])$"
    return listed.select(
        "folder",
        "files",
        F.col("folder").rlike(pattern).alias("valid"),
        F.when(~F.col("folder").rlike(pattern), F.lit("not a year=/quarter=/month= folder")).alias("problem"),
    )


def lake_hot_origin_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lake rows per origin airport and each origin's share of all lake rows."""
    lake = backfill(spark, sf_dir, "hot-origin")
    flat = lake.table("flat").load(spark)
    per_origin = flat.groupBy("origin").agg(F.count(F.lit(1)).alias("rows"))
    # One row per airport: the total is a sum over a small, bounded aggregate.
    total = F.sum("rows").over(Window.partitionBy())
    return per_origin.select("origin", "rows", (F.col("rows") / total).cast("double").alias("share"))


# Modeled layer ---------------------------------------------------------------------------

MARKET_VIEW = "modeled.sea_markets"
MARKET_SNAPSHOT = "modeled.sea_markets_tbl"
MARKET_AVERAGE = modeled.StoredAverage(
    name="modeled.sea_markets_avg",
    keys=("dest", "op_carrier"),
    measure="arr_delay",
    count_col="n_delays",
    sum_col="sum_delay",
    avg_col="avg_arr_delay",
)


def market_condition_sql() -> str:
    """The market predicate over a coarse lake table's columns."""
    dests = ", ".join(f"'{d}'" for d in MARKET_DESTINATIONS)
    return (
        f"origin = '{MARKET_ORIGIN}' AND dest IN ({dests}) AND cancelled = 0 "
        f"AND year = {MARKET_YEAR} AND quarter = '{MARKET_QUARTER}' AND arr_delay IS NOT NULL"
    )


def market_select_sql(table: str) -> str:
    return f"SELECT year, quarter, op_carrier, dest, origin, arr_delay FROM {table} WHERE {market_condition_sql()}"


def publish_market(spark: SparkSession, lake: Lake) -> DataFrame:
    """Publish the coarse lake table and the live market view over it."""
    modeled.ensure_layers(spark)
    lake.table("coarse").publish(spark, "conformed.flights_coarse")
    return modeled.publish_view(spark, MARKET_VIEW, market_select_sql("conformed.flights_coarse"))


def market_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Live view of 2019 Q1 Seattle departures to the ten market destinations."""
    return publish_market(spark, backfill(spark, sf_dir, "market-view"))


def market_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The market view's rows stored as a replaceable modeled table."""
    view = publish_market(spark, backfill(spark, sf_dir, "market-snapshot"))
    return modeled.snapshot(spark, view, MARKET_SNAPSHOT)


def live_market_average(view: DataFrame) -> DataFrame:
    """Mean arrival delay per destination and carrier, computed from the live view."""
    return (
        view.groupBy("dest", "op_carrier")
        .agg(F.avg("arr_delay").cast("double").alias("avg_arr_delay"))
        .orderBy(F.col("dest").asc_nulls_last(), F.col("op_carrier").asc_nulls_last())
    )


def market_materialized_avg(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored mean delay per destination and carrier over the market snapshot, served by name."""
    view = publish_market(spark, backfill(spark, sf_dir, "market-avg"))
    snap = modeled.snapshot(spark, view, MARKET_SNAPSHOT)
    return MARKET_AVERAGE.refresh(spark, snap)


def grouped_avg_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """End to end: export, lake table, market view, then the live mean delay per group."""
    view = publish_market(spark, backfill(spark, sf_dir, "grouped-avg"))
    return live_market_average(view)


def layered_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the flight datasets in raw, conformed and modeled layers; count each by name."""
    lake = backfill(spark, sf_dir, "layers")
    modeled.ensure_layers(spark)
    modeled.publish_parquet(spark, "raw.ontime_reporting", f"{sf_dir.rstrip('/')}/ontime_reporting.parquet")
    for kind in TABLE_KINDS:
        lake.table(kind).publish(spark, f"conformed.flights_{kind}")
    view = modeled.publish_view(spark, MARKET_VIEW, market_select_sql("conformed.flights_coarse"))
    snap = modeled.snapshot(spark, view, MARKET_SNAPSHOT)
    MARKET_AVERAGE.refresh(spark, snap)
    names = [
        ("raw", "ontime_reporting"),
        ("conformed", "flights_flat"),
        ("conformed", "flights_coarse"),
        ("conformed", "flights_fine"),
        ("modeled", "sea_markets"),
        ("modeled", "sea_markets_tbl"),
        ("modeled", "sea_markets_avg"),
    ]
    out = None
    for layer, name in names:
        one = spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source table read by its raw-layer name, every column in table order."""
    modeled.ensure_layers(spark)
    modeled.publish_parquet(spark, "raw.ontime_reporting", f"{sf_dir.rstrip('/')}/ontime_reporting.parquet")
    return spark.table("raw.ontime_reporting")


def count_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of a freshly exported lake, counted through the flat lake table."""
    lake = backfill(spark, sf_dir, "count-rows")
    return lake.table("flat").load(spark).agg(F.count(F.lit(1)).alias("n_rows"))


# Statements of the lake jobs' results over the source table --------------------------
# The lake round-trips the source's backfill months, so each lake job equals a query on
# ``ontime_reporting`` itself.

BACKFILL_ROWS_SQL = (
    "(SELECT * FROM ontime_reporting WHERE year BETWEEN 2018 AND 2021 AND quarter = 1 AND month BETWEEN 1 AND 3)"
)

UNLOAD_MONTH_SQL = """
SELECT 'flights_lake/year=2019/quarter=Q1/month=2' AS folder, COUNT(*) AS rows_written
FROM ontime_reporting WHERE year = 2019 AND quarter = 1 AND month = 2
"""

UNLOAD_BACKFILL_SQL = f"""
SELECT 'flights_lake/year=' || year || '/quarter=Q1/month=' || month AS folder,
       CAST(year AS INTEGER) AS year, 'Q1' AS quarter, CAST(month AS INTEGER) AS month,
       COUNT(*) AS rows_written
FROM {BACKFILL_ROWS_SQL} GROUP BY year, month
"""

UNLOAD_ALL_MONTHS_SQL = """
SELECT 'flights_lake/year=' || year || '/quarter=Q' || quarter || '/month=' || month AS folder,
       CAST(year AS INTEGER) AS year, 'Q' || quarter AS quarter, CAST(month AS INTEGER) AS month,
       COUNT(*) AS rows_written
FROM ontime_reporting GROUP BY year, quarter, month
"""

_VALIDATED_REQUESTS = """
(SELECT request_id, trim(folder) AS f, trim(year) AS y, trim(quarter) AS q, trim(month) AS m,
        COALESCE(regexp_full_match(trim(folder), '[A-Za-z0-9_]+')
          AND regexp_full_match(trim(year), '[0-9]{4}')
          AND regexp_full_match(trim(quarter), '[1-4]')
          AND regexp_full_match(trim(month), '[0-9]{1,2}')
          AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12
          AND (TRY_CAST(trim(month) AS INTEGER) + 2) // 3 = TRY_CAST(trim(quarter) AS INTEGER), FALSE) AS valid
 FROM export_requests)
"""

PARTITION_PATH_LABEL_SQL = f"""
SELECT request_id, valid,
       CASE WHEN valid THEN 'Q' || q END AS quarter_label,
       CASE WHEN valid THEN f || '/year=' || y || '/quarter=Q' || q || '/month=' || TRY_CAST(m AS INTEGER) END
         AS folder_path,
       CASE WHEN valid THEN y || 'Q' || q || '_M' || TRY_CAST(m AS INTEGER) || '_OTP_' END AS file_prefix
FROM {_VALIDATED_REQUESTS}
"""

UNLOAD_REQUESTS_SQL = f"""
SELECT r.request_id,
       CASE WHEN r.valid THEN 'exported' ELSE 'rejected' END AS status,
       CASE WHEN r.valid THEN r.f || '/year=' || r.y || '/quarter=Q' || r.q || '/month=' || TRY_CAST(r.m AS INTEGER)
       END AS folder_path,
       CASE WHEN r.valid THEN COALESCE(c.n, 0) END AS rows_written
FROM {_VALIDATED_REQUESTS} r
LEFT JOIN (SELECT year, quarter, month, COUNT(*) AS n FROM ontime_reporting GROUP BY ALL) c
  ON r.valid AND c.year = TRY_CAST(r.y AS INTEGER) AND c.quarter = TRY_CAST(r.q AS INTEGER)
     AND c.month = TRY_CAST(r.m AS INTEGER)
"""

CSV_UNLOAD_SQL = "SELECT * FROM airports"

TABLE_SCAN_SQL = "SELECT * FROM ontime_reporting"

COUNT_ROWS_SQL = f"SELECT COUNT(*) AS n_rows FROM {BACKFILL_ROWS_SQL}"

EXTERNAL_TABLE_FLAT_SQL = f"""
SELECT year, quarter, month, day_of_month, day_of_week, fl_date, op_carrier, origin, dest,
       CAST(arr_delay AS INTEGER) AS arr_delay, CAST(cancelled AS INTEGER) AS cancelled
FROM {BACKFILL_ROWS_SQL}
"""

_PATH_COLUMNS = f"""
SELECT year, 'Q' || quarter AS quarter, month, day_of_month, day_of_week, fl_date, op_carrier, origin, dest,
       CAST(arr_delay AS INTEGER) AS arr_delay, CAST(cancelled AS INTEGER) AS cancelled
FROM {BACKFILL_ROWS_SQL}
"""

EXTERNAL_TABLE_COARSE_SQL = _PATH_COLUMNS
EXTERNAL_TABLE_FINE_SQL = _PATH_COLUMNS

RECONCILE_COUNTS_SQL = f"""
SELECT t.table_name, b.n AS row_count, TRUE AS matches
FROM (VALUES ('source'), ('flat'), ('coarse'), ('fine')) t(table_name),
     (SELECT COUNT(*) AS n FROM {BACKFILL_ROWS_SQL}) b
"""

MONTH_SLICE_FLAT_SQL = f"""
SELECT year, quarter, month, origin, dest, op_carrier, CAST(arr_delay AS INTEGER) AS arr_delay
FROM {BACKFILL_ROWS_SQL} WHERE year = 2019 AND month = 2 AND cancelled = 0
"""

MONTH_SLICE_COARSE_SQL = f"""
SELECT year, 'Q' || quarter AS quarter, month, origin, dest, op_carrier, CAST(arr_delay AS INTEGER) AS arr_delay
FROM {BACKFILL_ROWS_SQL} WHERE year = 2019 AND month = 2 AND cancelled = 0
"""

MONTH_SLICE_FINE_SQL = MONTH_SLICE_COARSE_SQL

PRUNING_REPORT_SQL = f"""
SELECT t.table_name, CAST(t.folders AS INTEGER) AS folders_read, n.n AS rows_returned
FROM (VALUES ('flat', 12), ('coarse', 3), ('fine', 1)) t(table_name, folders),
     (SELECT COUNT(*) AS n FROM {BACKFILL_ROWS_SQL} WHERE year = 2019 AND month = 2 AND cancelled = 0) n
"""

MONTH_COUNT_AVG_SQL = f"""
SELECT t.table_name, s.n_rows, s.avg_delay
FROM (VALUES ('flat'), ('coarse'), ('fine')) t(table_name),
     (SELECT COUNT(*) AS n_rows, AVG(CAST(arr_delay AS INTEGER)) AS avg_delay
      FROM {BACKFILL_ROWS_SQL} WHERE year = 2019 AND month = 1) s
"""

FILE_PATH_COLUMN_SQL = f"""
SELECT 'year=' || year || '/quarter=Q1/month=' || month AS folder, COUNT(*) AS "rows", TRUE AS keys_agree
FROM {BACKFILL_ROWS_SQL} GROUP BY year, month
"""

LAKE_SOURCE_RECONCILE_SQL = """
WITH months AS (
  SELECT y AS year, m AS month FROM range(2018, 2022) r(y), range(1, 4) s(m)
), src AS (
  SELECT year, month, COUNT(*) AS n FROM ontime_reporting WHERE quarter = 1 GROUP BY year, month
), by_date AS (
  SELECT year(fl_date) AS year, month(fl_date) AS month, COUNT(*) AS n FROM ontime_reporting GROUP BY ALL
)
SELECT CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
       COALESCE(s.n, 0) AS source_rows, COALESCE(d.n, 0) AS fl_date_rows, COALESCE(s.n, 0) AS lake_rows,
       TRUE AS matches
FROM months m
LEFT JOIN src s ON s.year = m.year AND s.month = m.month
LEFT JOIN by_date d ON d.year = m.year AND d.month = m.month
"""

LAKE_HOT_ORIGIN_SHARE_SQL = f"""
SELECT origin, COUNT(*) AS "rows", COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {BACKFILL_ROWS_SQL} GROUP BY origin
"""

_MARKET_ROWS = f"""
SELECT year, 'Q1' AS quarter, op_carrier, dest, origin, CAST(arr_delay AS INTEGER) AS arr_delay
FROM {BACKFILL_ROWS_SQL}
WHERE origin = 'SEA' AND dest IN ('SFO', 'LAX', 'ORD', 'JFK', 'SLC', 'HNL', 'DEN', 'BOS', 'IAH', 'ATL')
  AND cancelled = 0 AND year = 2019 AND arr_delay IS NOT NULL
"""

MARKET_VIEW_SQL = _MARKET_ROWS
MARKET_SNAPSHOT_SQL = _MARKET_ROWS

GROUPED_AVG_DELAY_SQL = f"""
SELECT dest, op_carrier, AVG(arr_delay) AS avg_arr_delay FROM ({_MARKET_ROWS})
GROUP BY dest, op_carrier ORDER BY dest, op_carrier
"""

MARKET_MATERIALIZED_AVG_SQL = GROUPED_AVG_DELAY_SQL

LAYERED_TABLES_SQL = f"""
SELECT layer, name, row_count FROM (
  SELECT 1 AS k, 'raw' AS layer, 'ontime_reporting' AS name, (SELECT COUNT(*) FROM ontime_reporting) AS row_count
  UNION ALL SELECT 2, 'conformed', 'flights_flat', (SELECT COUNT(*) FROM {BACKFILL_ROWS_SQL})
  UNION ALL SELECT 3, 'conformed', 'flights_coarse', (SELECT COUNT(*) FROM {BACKFILL_ROWS_SQL})
  UNION ALL SELECT 4, 'conformed', 'flights_fine', (SELECT COUNT(*) FROM {BACKFILL_ROWS_SQL})
  UNION ALL SELECT 5, 'modeled', 'sea_markets', (SELECT COUNT(*) FROM ({_MARKET_ROWS}))
  UNION ALL SELECT 6, 'modeled', 'sea_markets_tbl', (SELECT COUNT(*) FROM ({_MARKET_ROWS}))
  UNION ALL SELECT 7, 'modeled', 'sea_markets_avg',
    (SELECT COUNT(*) FROM (SELECT DISTINCT dest, op_carrier FROM ({_MARKET_ROWS})))
)
"""
