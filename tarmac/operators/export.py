"""Export a table to a partitioned CSV lake, one folder per period.

Each period (year, quarter, month) is written to ``year=Y/quarter=Qq/month=m`` (month
unpadded) as headed CSV holding every column of the source, the partition keys included, so
a reader that takes fields by position sees the same columns as the source table.

There is no shuffle; each task writes its own headed files, so a month holding a third of all
rows is still split across many tasks.

Exporting several periods writes the selected rows once, as CSV partitioned by period under the
session's workspace, and then moves them to their place in the lake: whole folders where none is
yet, else the files, after the earlier files of the folder were replaced by none.  An empty period
leaves a header-only file (no data rows).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import exists, list_data_files, mkdirs, remove_own_folder, rename, run_folder, setting
from tarmac.sources.csv_format import LAKE_FORMAT, CsvFormat, csv_writer


#: Files that a task may have open when it writes to many folders.  With one for each folder it need
#: not sort its rows first, which takes memory or disk for all of them.  CSV files have small buffers.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True, order=True)
class Period:
    """One month of one quarter of one year."""

    year: int
    quarter: int
    month: int

    @property
    def quarter_label(self) -> str:
        return f"Q{self.quarter}"

    @property
    def folder(self) -> str:
        return f"year={self.year}/quarter={self.quarter_label}/month={self.month}"

    def file_prefix(self, tag: str) -> str:
        return f"{self.year}{self.quarter_label}_M{self.month}_{tag}_"


@dataclass(frozen=True)
class ExportResult:
    folder: str
    period: Period
    rows_written: int


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def period_filter(period: Period, keys: tuple[str, str, str] = ("year", "quarter", "month")) -> Column:
    y, q, m = keys
    return (F.col(y) == period.year) & (F.col(q) == period.quarter) & (F.col(m) == period.month)


def export_period(
    source: DataFrame,
    lake_root: str,
    period: Period,
    fmt: CsvFormat = LAKE_FORMAT,
    keys: tuple[str, str, str] = ("year", "quarter", "month"),
    compression: str = "none",
    mode: str = "overwrite",
    file_prefix: str | None = None,
) -> ExportResult:
    """Write the source rows of ``period`` to its lake folder; return the rows written.

    With ``file_prefix``, the files this write produced are renamed ``<prefix><n>.csv``
    (keeping a ``.gz`` codec suffix) once the write has committed.
    """
    folder = f"{lake_root.rstrip('/')}/{period.folder}"
    observed = Observation(f"export {period.folder}")
    rows = source.where(period_filter(period, keys)).observe(observed, F.count(F.lit(1)).alias("rows"))
    csv_writer(rows, fmt, compression).mode(mode).csv(folder)
    if file_prefix:
        spark = source.sparkSession
        for n, path in enumerate(list_data_files(spark, folder)):
            name = path.rsplit("/", 1)[1]
            if name.startswith("part-"):
                suffix = ".csv.gz" if name.endswith(".gz") else ".csv"
                if not rename(spark, path, f"{folder}/{file_prefix}{n}{suffix}"):
                    raise OSError(f"could not rename {path}")
    return ExportResult(period.folder, period, int(observed.get["rows"]))


def export_periods(
    source: DataFrame,
    lake_root: str,
    periods: list[Period] | None,
    fmt: CsvFormat = LAKE_FORMAT,
    keys: tuple[str, str, str] = ("year", "quarter", "month"),
    max_parallel: int = 16,
) -> list[ExportResult]:
    """Export several periods, each replacing only its own folder; ``None`` means all present.

    Rows are written once and moved into place (see the module's description).  This call makes
    its staging folder itself and removes it when the export is done.  When all periods are
    exported, rows without a period are an error.
    """
    if periods is not None and not periods:
        return []
    spark = source.sparkSession
    selected = source if periods is None else _select_periods(source, periods, keys)
    rows = period_counts(selected, keys)
    wanted = sorted(set(periods)) if periods is not None else sorted(rows)
    root = lake_root.rstrip("/")
    _write(selected, root, [p for p in wanted if rows.get(p)], fmt, keys, max_parallel)
    none = source.where("false")
    in_parallel(lambda p: _clear(none, f"{root}/{p.folder}", fmt), [p for p in wanted if not rows.get(p)], max_parallel)
    return [ExportResult(p.folder, p, rows.get(p, 0)) for p in wanted]


def _tagged(rows: DataFrame, keys: tuple[str, str, str]) -> DataFrame:
    return rows.select("*", *[F.col(k).cast("int").alias(s) for k, s in zip(keys, _STAGED, strict=True)])


def _write(
    source: DataFrame, root: str, periods: list[Period], fmt: CsvFormat, keys: tuple[str, str, str], max_parallel: int
) -> None:
    """Write all periods in one job, then put each one's files in place of those in its folder."""
    if not periods:
        return
    spark = source.sparkSession
    staging = run_folder(spark, "export-staging")
    none = source.where("false")

    def put_in_place(period: Period) -> None:
        values = zip(_STAGED, (period.year, period.quarter, period.month), strict=True)
        written = "/".join([staging, *[f"{name}={value}" for name, value in values]])
        folder = f"{root}/{period.folder}"
        if exists(spark, folder):
            headers = _clear(none, folder, fmt)
            moves = [(path, f"{folder}/{path.rpartition('/')[2]}") for path in list_data_files(spark, written)]
        else:
            mkdirs(spark, folder.rpartition("/")[0])
            headers, moves = [], [(written, folder)]
        for path, place in moves:
            if not rename(spark, path, place):
                raise OSError(f"could not move the exported rows to {place}")
        for path in headers:
            remove_own_folder(spark, path)  # made a moment ago

    try:
        rows = _tagged(_select_periods(source, periods, keys), keys)
        with setting(spark, OPEN_FILES, len(periods)):
            csv_writer(rows, fmt).partitionBy(*_STAGED).mode("errorifexists").csv(staging)
        in_parallel(put_in_place, periods, max_parallel)
    finally:
        remove_own_folder(spark, staging)


def _clear(none: DataFrame, folder: str, fmt: CsvFormat) -> list[str]:
    """Replace the files of a folder by a header-only one, from a source without rows; returns it."""
    csv_writer(none, fmt).mode("overwrite").csv(folder)
    return list_data_files(none.sparkSession, folder)


def _select_periods(source: DataFrame, periods: list[Period], keys: tuple[str, str, str]) -> DataFrame:
    """Rows of ``source`` in any of ``periods``; the per-key lists are pushed into the scan."""
    y, q, m = keys
    return source.where(
        F.col(y).isin(sorted({p.year for p in periods}))
        & F.col(q).isin(sorted({p.quarter for p in periods}))
        & F.col(m).isin(sorted({p.month for p in periods}))
        & F.struct(F.col(y).cast("int"), F.col(q).cast("int"), F.col(m).cast("int")).isin(
            [F.struct(F.lit(p.year), F.lit(p.quarter), F.lit(p.month)) for p in periods]
        )
    )


def in_parallel(job: Callable, items: list, max_parallel: int = 16) -> list:
    """Run one Spark job per item, several at a time; results in the order of the items."""
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(items)))) as pool:
        return list(pool.map(job, items))


_STAGED = ("__period_year", "__period_quarter", "__period_month")


def period_counts(source: DataFrame, keys: tuple[str, str, str] = ("year", "quarter", "month")) -> dict[Period, int]:
    """Rows of each period of ``source``; bounded by the calendar, not by rows.

    Rows whose period has a NULL part belong to no folder and raise an error.
    """
    counts = source.groupBy(*[F.col(k).cast("int").alias(f"key_{i}") for i, k in enumerate(keys)]).count().collect()
    if lost := sum(r["count"] for r in counts if None in tuple(r)):
        raise ValueError(f"{lost} rows have no complete period ({', '.join(keys)})")
    return {Period(*r[:3]): r["count"] for r in counts}


def results_frame(spark: SparkSession, results: list[ExportResult], folder_prefix: str = "") -> DataFrame:
    """One row per exported folder: folder, year, quarter label, month, rows written."""
    prefix = folder_prefix.rstrip("/") + "/" if folder_prefix else ""
    data = [
        (prefix + r.folder, r.period.year, r.period.quarter_label, r.period.month, r.rows_written)
        for r in results
    ]
    return spark.createDataFrame(data, RESULT_SCHEMA)


# Export requests -------------------------------------------------------------------------

_FOLDER_NAME = r"^[A-Za-z0-9_]+$"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check logged export arguments and derive the lake names of the valid ones.

    Arguments are text, trimmed of white space.  A request is valid when the year has four
    digits, the quarter is one digit 1-4, the month has one or two digits, lies in 1-12 and
    inside the quarter, and the folder is a non-empty name of letters, digits and
    underscores.  Adds ``valid``, ``y``, ``q``, ``m`` (ints), ``quarter_label``,
    ``folder_path`` (``folder/year=Y/quarter=Qq/month=m``, month unpadded) and
    ``file_prefix`` (``YQq_Mm_OTP_``); the derived names are NULL for invalid requests.
    """
    folder = F.regexp_replace("folder", r"^\s+|\s+\z", "")
    year = F.regexp_replace("year", r"^\s+|\s+\z", "")
    quarter = F.regexp_replace("quarter", r"^\s+|\s+\z", "")
    month = F.regexp_replace("month", r"^\s+|\s+\z", "")
    m = month.try_cast("int")
    q = quarter.try_cast("int")
    valid = (
        F.coalesce(
            folder.rlike(_FOLDER_NAME)
            & year.rlike(r"^[0-9]{4}$")
            & quarter.rlike(r"^[1-4]$")
            & month.rlike(r"^[0-9]{1,2}$")
            & m.between(1, 12)
            & (F.floor((m + 2) / 3) == q),
            F.lit(False),
        )
    )
    label = F.concat(F.lit("Q"), quarter)
    path = F.concat_ws("/", folder, F.concat(F.lit("year="), year), F.concat(F.lit("quarter="), label),
                       F.concat(F.lit("month="), m.cast("string")))
    prefix = F.concat(year, label, F.lit("_M"), m.cast("string"), F.lit("_OTP_"))
    return requests.select(
        "*",
        valid.alias("valid"),
        F.when(valid, year.cast("int")).alias("y"),
        F.when(valid, q).alias("q"),
        F.when(valid, m).alias("m"),
        F.when(valid, label).alias("quarter_label"),
        F.when(valid, path).alias("folder_path"),
        F.when(valid, prefix).alias("file_prefix"),
    )


REQUEST_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("folder_path", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def run_requests(
    spark: SparkSession,
    source: DataFrame,
    requests: DataFrame,
    stage_root: str,
    fmt: CsvFormat = LAKE_FORMAT,
) -> DataFrame:
    """Run logged export requests in ``request_id`` order; reject invalid ones.

    The request log is a small control table: its validated rows are brought to the driver
    to launch one export job each, in order, so a later request for the same folder
    replaces the earlier files.
    """
    checked = validate_requests(requests).select("request_id", "valid", "y", "q", "m", "folder").orderBy("request_id")
    out = []
    for row in checked.toLocalIterator():
        if not row["valid"]:
            out.append((row["request_id"], "rejected", None, None))
            continue
        period = Period(row["y"], row["q"], row["m"])
        lake_root = f"{stage_root.rstrip('/')}/{row['folder'].strip()}"
        result = export_period(source, lake_root, period, fmt, file_prefix=period.file_prefix("OTP"))
        out.append((row["request_id"], "exported", f"{row['folder'].strip()}/{period.folder}", result.rows_written))
    return spark.createDataFrame(out, REQUEST_RESULT_SCHEMA)

