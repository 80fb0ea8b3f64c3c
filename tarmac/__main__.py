"""Run one job: ``python -m tarmac JOB TABLES_DIR [--out FOLDER] [--show N]``.

The job reads ``<TABLES_DIR>/<table>.parquet``.  With ``--out`` the result is written there
as Parquet; otherwise its first rows are shown.  Session settings (master, checkpoint
folder, time zone) come from the usual Spark configuration; the web UI is not started.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tarmac.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Run one tarmac job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tarmac {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
