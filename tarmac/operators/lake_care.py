"""Keep an exported lake right: follow corrections of its source, merge small files, load it once.

All three work folder by folder and take what a folder holds from its files, not from notes
about earlier exports.  Lists of folders are bounded by the calendar and handled by the
driver; rows stay on the executors.
"""

from __future__ import annotations

import heapq
import math
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.casts import folder_of_sql, iso_date_sql, lenient_int_sql
from tarmac.operators.export import Period, export_periods, in_parallel
from tarmac.operators.modeled import ensure_layers
from tarmac.session import exists, filesystem_path, list_data_files, mkdirs, qualify, remove_own_folder, rename
from tarmac.sources.csv_format import LAKE_FORMAT, CsvFormat, csv_writer, positional_schema, read_records
from tarmac.streaming.state import VersionedTable

_PERIOD_FOLDER = re.compile(r"year=(\d+)/quarter=Q(\d)/month=(\d+)")


def period_of(folder: str) -> Period:
    """The period of a month folder, from its path in the lake."""
    found = _PERIOD_FOLDER.fullmatch(folder)
    if not found:
        raise ValueError(f"not a month folder: {folder}")
    return Period(*map(int, found.groups()))


def month_folders(spark: SparkSession, lake_root: str) -> list[str]:
    """Month folders of a lake, relative to its root, in order of time."""
    fs, root = filesystem_path(spark, lake_root)
    if not fs.exists(root):
        return []
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "year=*/quarter=*/month=*")
    prefix = qualify(spark, lake_root).rstrip("/") + "/"
    found = [status.getPath().toString().removeprefix(prefix) for status in fs.globStatus(pattern)]
    return sorted(found, key=period_of)


# Sync --------------------------------------------------------------------------------------


def _digest(fields: list[Column], fmt: CsvFormat) -> list[Column]:
    """Number and content of a group of rows: sums of row hashes count repeats and ignore order."""
    texts = [fmt.null_if(f) for f in fields]
    marked = [F.coalesce(F.concat(F.lit("="), t), F.lit("")) for t in texts]  # hashes skip NULL
    sums = [F.sum(F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)")).alias(f"digest_{seed}") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), *sums]


def folder_digests(spark: SparkSession, lake_root: str, width: int, fmt: CsvFormat = LAKE_FORMAT) -> DataFrame:
    """Per month folder with data: ``folder``, ``rows`` and two digests of its rows' fields."""
    prefix = qualify(spark, lake_root).rstrip("/") + "/"
    path = F.expr(folder_of_sql("_metadata.file_path"))
    records = read_records(spark, lake_root, fmt, width)
    rows = records.select("*", F.substring(path, len(prefix) + 1, 1 << 30).alias("folder"))
    return rows.groupBy("folder").agg(*_digest([F.col(f"c{i}") for i in range(1, width + 1)], fmt))


def source_digests(source: DataFrame, fmt: CsvFormat = LAKE_FORMAT) -> DataFrame:
    """As :func:`folder_digests`, for the folders that ``source`` would be exported to."""
    folder = F.format_string("year=%d/quarter=Q%d/month=%d", F.col("year"), F.col("quarter"), F.col("month"))
    fields = [F.col(c).cast("string") for c in source.columns]
    return source.groupBy(folder.alias("folder")).agg(*_digest(fields, fmt))


def sync_lake(source: DataFrame, lake_root: str, fmt: CsvFormat = LAKE_FORMAT) -> DataFrame:
    """Bring a lake in line with its source by rewriting only the folders whose rows differ.

    One row per month folder that holds rows before or after: ``folder``, ``rows_before``,
    ``rows_after`` and ``action``: ``created``, ``rewritten``, ``emptied`` (a header-only file
    stays) or ``kept``.  Folders are compared by digests of their rows as the lake's format reads
    them, repeats counted, so one changed value is enough; files of kept folders stay untouched.
    Columns are numbers, dates, truth values or text, whose text is the same in CSV as in a cast.
    """
    spark = source.sparkSession
    before = folder_digests(spark, lake_root, len(source.columns), fmt) if exists(spark, lake_root) else None
    after = source_digests(source, fmt)
    if before is None:
        before = after.where("false")
    digests = ("rows", "digest_1", "digest_2")
    same = F.struct(*[F.col(f"b.{d}") for d in digests]) == F.struct(*[F.col(f"a.{d}") for d in digests])
    action = (
        F.when(F.col("b.rows").isNull(), "created").when(F.col("a.rows").isNull(), "emptied")
        .when(same, "kept").otherwise("rewritten")
    )
    compared = before.alias("b").join(after.alias("a"), "folder", "full_outer").select(
        "folder",
        F.coalesce("b.rows", F.lit(0)).alias("rows_before"),
        F.coalesce("a.rows", F.lit(0)).alias("rows_after"),
        action.alias("action"),
    )
    found = compared.orderBy("folder").collect()  # one row per month
    changed = [period_of(r["folder"]) for r in found if r["action"] != "kept"]
    export_periods(source, lake_root, changed, fmt)
    return spark.createDataFrame(found, "folder string, rows_before bigint, rows_after bigint, action string")


# Compaction --------------------------------------------------------------------------------

#: A folder has at most one file for each started ``FILE_BYTES``, and none above ``MAX_FILE_BYTES`` (at least twice as much).
FILE_BYTES, MAX_FILE_BYTES = 64 << 20, 256 << 20
#: Where replacements are kept until they are in place; readers of the lake skip such names.
_JOURNAL = "_compaction"
#: Ending of the new files until they are in place, so that nobody takes them for files of the lake.
_NEW = "new"
#: Mark a copy that is complete, one whose folder was cleared for its files, and one whose rows are in place.
_COPIED, _CLEARED, _DONE = "_COPIED", "_CLEARED", "_DONE"


def _file_sizes(spark: SparkSession, folder: str) -> list[int]:
    fs, _ = filesystem_path(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [int(fs.getFileStatus(path(f)).getLen()) for f in list_data_files(spark, folder)]


def _open_copies(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(month folder, copy) of complete copies that an earlier run did not put in place."""
    fs, path = filesystem_path(spark, f"{root}/{_JOURNAL}/year=*/quarter=*/month=*/*")
    copies = [status.getPath().toString() for status in fs.globStatus(path) or []]
    unfinished = [c for c in copies if exists(spark, f"{c}/{_COPIED}") and not exists(spark, f"{c}/{_DONE}")]
    return [("/".join(c.split("/")[-4:-1]), c) for c in unfinished]


def _groups(files: list[str], sizes: list[int], wanted: int) -> list[list[str]]:
    """Files dealt to at most ``wanted`` groups of about the same size, the largest files first."""
    groups: list[tuple[int, list[str]]] = [(0, []) for _ in range(wanted)]
    for size, file in sorted(zip(sizes, files, strict=True), reverse=True):
        held, group = heapq.heappop(groups)
        heapq.heappush(groups, (held + size, [*group, file]))
    return [group for _, group in groups if group]


def compact_lake(
    spark: SparkSession,
    lake_root: str,
    fmt: CsvFormat = LAKE_FORMAT,
    file_bytes: int = FILE_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
    max_parallel: int = 8,
) -> DataFrame:
    """Rewrite month folders of too many or too large files, each file with its header line.

    One row per month folder: ``folder``, ``files_before`` and ``files_after``.  Fields, NULLs
    and repeated rows stay as they are; the order of rows may change.  Folders within the
    bounds are not touched.  Values with line breaks need a format that reads them.

    A folder's new files are first written in full to a journal inside the lake, which readers of
    the lake skip.  Only then is the folder cleared and the new files moved there.  If a run breaks
    off before they are complete, the folder still has its old files; if later, the next run goes
    on with the move.  So nothing is lost or doubled once a run has finished.  Run it again before
    anything else writes to the folder.

    Small files are put together whole: their rows are written once and not shuffled.  Only
    folders with a file larger than ``file_bytes`` are dealt anew, row by row.
    """
    root = lake_root.rstrip("/")
    # An empty field and a quoted empty text stay what they are when no other text means NULL.
    reader = spark.read.options(**fmt.reader_options()).option("nullValue", "\0")

    def header(file: str) -> T.StructType:
        names = spark.read.options(**fmt.reader_options()).csv(file).columns  # reads the header line only
        return T.StructType([T.StructField(n, T.StringType()) for n in names])

    def put_in_place(folder: str, copy: str) -> None:
        target, headers = f"{root}/{folder}", []
        fs, parts = filesystem_path(spark, f"{copy}/part=*")
        new = [path for part in fs.globStatus(parts) for path in list_data_files(spark, part.getPath().toString())]
        if not exists(spark, f"{copy}/{_CLEARED}"):
            none = spark.createDataFrame([], header(new[0]))
            csv_writer(none, fmt).mode("overwrite").csv(target)
            headers = list_data_files(spark, target)
            mkdirs(spark, f"{copy}/{_CLEARED}")
        for path in new:
            name = path.rpartition("/")[2].removesuffix(_NEW)
            if not rename(spark, path, f"{target}/{name}csv"):
                raise OSError(f"could not move the compacted rows to {target}")
        for path in headers:
            remove_own_folder(spark, path)  # made a moment ago

    for folder, copy in _open_copies(spark, root):
        put_in_place(folder, copy)
        mkdirs(spark, f"{copy}/{_DONE}")

    def compact(folder: str) -> tuple[str, int, int]:
        files = list_data_files(spark, f"{root}/{folder}")
        sizes = _file_sizes(spark, f"{root}/{folder}")
        if len(files) <= max(1, math.ceil(sum(sizes) / file_bytes)) and max(sizes, default=0) <= max_file_bytes:
            return folder, len(files), len(files)
        # Rounded down: the rewritten files hold fewer header lines and are a little smaller.
        wanted = max(1, sum(sizes) // file_bytes)
        copy = f"{root}/{_JOURNAL}/{folder}/{uuid.uuid4().hex[:12]}"
        rows = reader.schema(header(files[0]))
        if max(sizes) <= file_bytes:
            parts = [rows.csv(group).coalesce(1) for group in _groups(files, sizes, wanted)]
        else:
            parts = [rows.csv(files).repartition(wanted)]
        for i, part in enumerate(parts):
            part.write.options(**fmt.writer_options()).option("extension", _NEW).csv(f"{copy}/part={i}")
        mkdirs(spark, f"{copy}/{_COPIED}")
        put_in_place(folder, copy)
        remove_own_folder(spark, copy)  # made a moment ago
        return folder, len(files), len(list_data_files(spark, f"{root}/{folder}"))

    found = in_parallel(compact, month_folders(spark, root), max_parallel)
    return spark.createDataFrame(found, "folder string, files_before int, files_after int")


# Load --------------------------------------------------------------------------------------


def _typed(position: int, field: T.StructField, fmt: CsvFormat) -> Column:
    """A field of a record in its declared type; NULL where the text does not fit it."""
    text = fmt.null_if(F.col(f"c{position}"))
    kind = field.dataType
    if isinstance(kind, T.IntegerType):
        value = F.expr(lenient_int_sql(f"c{position}"))
    elif isinstance(kind, T.DateType):
        value = F.expr(iso_date_sql(f"c{position}"))
    elif isinstance(kind, T.StringType):
        value = text
    else:
        value = F.trim(text).try_cast(kind)
    return value.alias(field.name)


@dataclass(frozen=True)
class LakeLoad:
    """A stored table filled from the month folders of a CSV lake, each taken once.

    Fields are read by position.  Rows with too few or too many fields are loaded all the same.
    A ledger names the folders taken and where their rows are stored.  It is written after the
    rows, so a run that breaks off has loaded nothing and is simply run again.  A folder that
    changes later is not taken again.
    """

    lake_root: str
    table_root: str
    schema: T.StructType
    fmt: CsvFormat = LAKE_FORMAT

    @property
    def ledger(self) -> VersionedTable:
        return VersionedTable(f"{self.table_root}/ledger")

    def loaded(self, spark: SparkSession) -> dict[str, str]:
        """The folder that holds the stored rows of each month folder taken so far."""
        paths = [path for _, path in self.ledger.committed(spark)]
        return {r["folder"]: r["stored"] for r in spark.read.parquet(*paths).collect()} if paths else {}

    def run(self, spark: SparkSession) -> list[str]:
        """Load the folders that are new since the last run; returns them."""
        known = self.loaded(spark)
        new = [f for f in month_folders(spark, self.lake_root) if f not in known]
        if not new:
            return []
        batch = len(self.ledger.committed(spark))
        records = read_records(spark, [f"{self.lake_root}/{f}" for f in new], self.fmt, len(self.schema))
        stored = f"{self.table_root}/rows/{batch}-{uuid.uuid4().hex[:12]}"
        records.select([_typed(i, f, self.fmt) for i, f in enumerate(self.schema, start=1)]).write.parquet(stored)
        self.ledger.write(spark.createDataFrame([(f, stored) for f in new], "folder string, stored string").coalesce(1), batch)
        return new

    def publish(self, spark: SparkSession, qualified_name: str) -> DataFrame:
        """Serve all loaded rows under a layer's table name."""
        ensure_layers(spark)
        parts = [f"SELECT * FROM parquet.`{path}`" for path in sorted(set(self.loaded(spark).values()))]
        spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {' UNION ALL '.join(parts)}")
        return spark.table(qualified_name)
