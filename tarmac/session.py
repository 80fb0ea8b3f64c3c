"""Shared working folders and file-system metadata operations.

Jobs that write intermediate results (lakes, snapshots, stream checkpoints) place them under
the shared folder the cluster names in ``spark.checkpoint.dir``.  That folder must be visible
to every executor (HDFS, object storage, or a shared mount); a machine-local folder would
lose work when an executor disappears.

File-system calls go through Hadoop's ``FileSystem`` on the driver, so they work on any
storage Spark can read.  They only touch metadata (listings, small copies, renames).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def workspace(spark: SparkSession) -> str:
    """The shared folder for intermediate data, read from the session settings.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) is preferred; without
    it, a ``_tarmac`` folder inside the session's warehouse is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tarmac"
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/tarmac/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Run the enclosed jobs with another value of a session setting, then restore it."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def filesystem_path(spark: SparkSession, path: str):
    """Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem_path(spark, path)
    return bool(fs.exists(hpath))


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Files directly inside ``folder`` whose names do not start with '_' or '.'."""
    fs, hpath = filesystem_path(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file, possibly across file systems."""
    jvm = spark.sparkContext._jvm
    src_fs, src = filesystem_path(spark, source)
    dst_fs, dst = filesystem_path(spark, target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src, dst_fs, dst, False, True, conf)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = filesystem_path(spark, source)
    _, dst = filesystem_path(spark, target)
    return bool(fs.rename(src, dst))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = filesystem_path(spark, path)
    fs.mkdirs(hpath)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` as Spark reports it in file metadata."""
    fs, hpath = filesystem_path(spark, path)
    return fs.makeQualified(hpath).toString()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder or file that the calling job created itself during this run.

    Only for what was made in the same run, as by :func:`run_folder`; never pass a path that
    came from a caller, a setting or the data.
    """
    fs, hpath = filesystem_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def materialize(spark: SparkSession, df, purpose: str):
    """Write ``df`` once to a fresh workspace folder and read it back.

    Used where one intermediate feeds several branches of a plan: the branches then read
    the stored rows instead of recomputing them, and the lineage is cut at that point.
    """
    folder = f"{run_folder(spark, purpose)}/data"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
