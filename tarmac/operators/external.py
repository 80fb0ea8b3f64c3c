"""Typed external tables over a CSV lake.

An :class:`ExternalTable` declares a location, a file format and a list of computed
columns.  A column either reads a 1-based payload field of the CSV record (parsed leniently:
a bad field becomes NULL) or takes a ``key=value`` folder name from the file's path (parsed
strictly: a malformed key is an error).

Path columns are computed from ``_metadata.file_path``.  Spark evaluates filters on such
columns against each file's path while listing, so a predicate on year and quarter reads
only the matching folders, while the payload columns are parsed only for the files kept.
Column pruning keeps the CSV parser to the referenced fields.

The same column SQL serves :meth:`ExternalTable.load` (a DataFrame) and
:meth:`ExternalTable.publish` (a catalog table over the files plus a persistent view), so a
view over the lake follows new files once its table is refreshed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from py4j.java_collections import JavaArray
from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.casts import (
    iso_date_sql,
    lenient_int_sql,
    path_key_sql,
    strict_int_sql,
    strict_text_sql,
)
from tarmac.sources.csv_format import LAKE_FORMAT, CsvFormat, positional_schema

FILE_PATH = "_metadata.file_path"


@dataclass(frozen=True)
class PayloadColumn:
    """A column read from the record's 1-based field ``position`` and parsed as ``type``."""

    name: str
    position: int
    type: str  # "int", "date" or "string"

    def sql(self, fmt: CsvFormat) -> str:
        raw = f"c{self.position}"
        tokens = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in fmt.null_tokens)
        text = f"(CASE WHEN {raw} NOT IN ({tokens}) THEN {raw} END)"
        # The parsers already give NULL for text that is not a number or a date, so a
        # null token needs no separate test unless it could itself parse.
        parses = any(re.fullmatch(r"\s*[+-]?[0-9][0-9.\-]*\s*", t) for t in fmt.null_tokens)
        if self.type == "int":
            return f"{lenient_int_sql(text if parses else raw)} AS {self.name}"
        if self.type == "date":
            return f"{iso_date_sql(text if parses else raw)} AS {self.name}"
        return f"{text} AS {self.name}"


@dataclass(frozen=True)
class PathKeyColumn:
    """A column taken from the ``key=value`` folder above each file; strict."""

    name: str
    key: str
    type: str  # "int" or "string"
    pattern: str | None = None  # allowed values (a regular expression); a mismatch raises

    def sql(self, fmt: CsvFormat) -> str:
        raw = path_key_sql(FILE_PATH, self.key)
        if self.type == "int":
            return f"{strict_int_sql(raw, FILE_PATH, self.pattern or '^[0-9]+$')} AS {self.name}"
        return f"{strict_text_sql(raw, FILE_PATH, self.pattern or '^.+$')} AS {self.name}"


@dataclass(frozen=True)
class ExternalTable:
    """Location + format + computed columns; read on demand, never copied."""

    location: str
    columns: tuple
    fmt: CsvFormat = field(default=LAKE_FORMAT)

    @property
    def width(self) -> int:
        """Fields to parse: up to the highest payload position used."""
        return max([c.position for c in self.columns if isinstance(c, PayloadColumn)] or [1])

    def column_sql(self) -> list[str]:
        return [c.sql(self.fmt) for c in self.columns]

    def layout_check_sql(self) -> str | None:
        """A predicate on every folder key, evaluated per file whatever the query reads.

        Folder keys either parse or raise, so the predicate keeps every row; but because
        it always references the keys, a file outside the folder layout stops any read of
        the table, not only reads that select the keys.  It is evaluated on file paths
        while listing, so it costs nothing per row.
        """
        keys = [c.name for c in self.columns if isinstance(c, PathKeyColumn)]
        return " AND ".join(f"{k} IS NOT NULL" for k in keys) or None

    def records(self, spark: SparkSession) -> DataFrame:
        """Raw records ``c1``…``cN`` of every file under the location."""
        return (
            spark.read.schema(positional_schema(self.width))
            .options(**self.fmt.reader_options())
            .option("recursiveFileLookup", "true")
            .csv(self.location)
        )

    def load(self, spark: SparkSession) -> DataFrame:
        """The typed table as a DataFrame, listing the files now."""
        return self._checked(self.records(spark).selectExpr(*self.column_sql()))

    def load_with_path(self, spark: SparkSession) -> DataFrame:
        """As :meth:`load`, plus ``file_path``: each row's source file URI."""
        return self._checked(self.records(spark).selectExpr(*self.column_sql(), f"{FILE_PATH} AS file_path"))

    def _checked(self, df: DataFrame) -> DataFrame:
        check = self.layout_check_sql()
        return df.where(check) if check else df

    # Catalog ---------------------------------------------------------------------------

    def publish(self, spark: SparkSession, qualified_name: str) -> None:
        """Register as ``qualified_name``: a CSV catalog table over the files plus a view.

        The files table is named ``<qualified_name>_files``.  The view follows the lake:
        after :func:`refresh`, new files are visible through it.
        """
        files_table = f"{qualified_name}_files"
        columns = ", ".join(f"c{i} STRING" for i in range(1, self.width + 1))
        options = dict(self.fmt.reader_options(), recursiveFileLookup="true")
        opts = ", ".join(f"'{k}' '{_sql_escape(v)}'" for k, v in options.items())
        spark.sql(f"DROP VIEW IF EXISTS {qualified_name}")
        spark.sql(f"DROP TABLE IF EXISTS {files_table}")
        spark.sql(
            f"CREATE TABLE {files_table} ({columns}) USING csv OPTIONS ({opts}) "
            f"LOCATION '{_sql_escape(self.location)}'"
        )
        select = f"SELECT {', '.join(self.column_sql())} FROM {files_table}"
        check = self.layout_check_sql()
        if check:
            select = f"SELECT * FROM ({select}) WHERE {check}"
        spark.sql(f"CREATE VIEW {qualified_name} AS {select}")


    def publish_partitioned(self, spark: SparkSession, qualified_name: str) -> None:
        """Register with catalog partitions, one per folder, plus a typed view.

        Every folder level of the layout must be a path-key column of this table, in
        order (for example year, quarter, month).  Partitions are registered by listing
        the folders once; afterwards a query filtering on the keys is pruned by the catalog
        and lists only the selected folders, so a lake of very many files is not listed in
        full for every query.  New folders become visible after :func:`refresh_partitions`.
        Folder values are typed by the catalog; the folder layout itself is not re-checked
        per query as the path-expression tables do.
        """
        files_table = f"{qualified_name}_files"
        keys = [c for c in self.columns if isinstance(c, PathKeyColumn)]
        data = ", ".join(f"c{i} STRING" for i in range(1, self.width + 1))
        parts = ", ".join(f"{k.key} {'INT' if k.type == 'int' else 'STRING'}" for k in keys)
        options = ", ".join(f"'{k}' '{_sql_escape(v)}'" for k, v in self.fmt.reader_options().items())
        spark.sql(f"DROP VIEW IF EXISTS {qualified_name}")
        spark.sql(f"DROP TABLE IF EXISTS {files_table}")
        spark.sql(
            f"CREATE TABLE {files_table} ({data}, {parts}) USING csv OPTIONS ({options}) "
            f"PARTITIONED BY ({', '.join(k.key for k in keys)}) LOCATION '{_sql_escape(self.location)}'"
        )
        spark.sql(f"ALTER TABLE {files_table} RECOVER PARTITIONS")
        columns = [
            f"{c.key} AS {c.name}" if isinstance(c, PathKeyColumn) else c.sql(self.fmt) for c in self.columns
        ]
        spark.sql(f"CREATE VIEW {qualified_name} AS SELECT {', '.join(columns)} FROM {files_table}")


def refresh(spark: SparkSession, qualified_name: str) -> None:
    """Bring a published table's file list up to date (new, replaced and removed files)."""
    spark.catalog.refreshTable(f"{qualified_name}_files")


def refresh_partitions(spark: SparkSession, qualified_name: str) -> None:
    """Register folders added since :meth:`ExternalTable.publish_partitioned`, then refresh."""
    spark.sql(f"ALTER TABLE {qualified_name}_files RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"{qualified_name}_files")


def _sql_escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


# Scan evidence ---------------------------------------------------------------------------


def scan_evidence(df: DataFrame) -> tuple[int, list[str]]:
    """Run ``df`` once; return its row count and the files its scans actually read.

    The rows stay on the executors: the query's own physical plan is executed and only
    counted.  The file list is the listing each file-source scan of that same execution
    selected after path pruning, so it shows what was read, not what a filter implies.
    """
    execution = df._jdf.queryExecution()
    rows = int(execution.toRdd().count())
    files: list[str] = []
    for scan in _file_scans(execution.executedPlan()):
        for directory in _items(scan.selectedPartitions().partitionDirectories()):
            files.extend(f.getPath().toString() for f in _items(directory.files()))
    return rows, files


def _items(collection) -> list:
    """Elements of a JVM array or Scala collection."""
    if isinstance(collection, JavaArray):
        return list(collection)
    it, out = collection.iterator(), []
    while it.hasNext():
        out.append(it.next())
    return out


def _file_scans(plan) -> list:
    found, stack = [], [plan]
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        if name == "FileSourceScanExec":
            found.append(node)
            continue
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            stack.append(node.plan())
            continue
        it = node.children().iterator()
        while it.hasNext():
            stack.append(it.next())
    return found
