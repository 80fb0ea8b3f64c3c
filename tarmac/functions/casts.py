"""Parsers for text fields, written once as SQL expressions.

Each parser is a SQL template over the SQL text of its argument, so the same definition
serves DataFrame code (through :func:`pyspark.sql.functions.expr`) and the SQL of persistent
catalog views.  Everything stays inside Spark's generated code; no Python runs per row.

Lenient parsers return NULL for text they cannot read, so one dirty field never fails a
scan.  Strict parsers raise, for values that decide which files a query reads: a malformed
partition key must stop the query instead of silently moving rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def lenient_int_sql(x: str) -> str:
    """Integer from decimal text, rounded half away from zero; NULL when not a number or out of range.

    Spaces around the text are ignored.  ``-5.00`` gives -5, ``2.5`` gives 3, ``12.00``
    gives 12; ``x``, ``12,345`` and ``3000000000`` give NULL.  Rounding looks only at the
    first fractional digit, so it is exact for any number of digits.
    """
    t = f"trim({x})"
    whole = f"try_cast(regexp_extract({t}, '^[+-]?([0-9]+)', 1) AS DECIMAL(38,0))"
    bump = f"(CASE WHEN regexp_extract({t}, '[.]([0-9])', 1) >= '5' THEN 1 ELSE 0 END)"
    sign = f"(CASE WHEN startswith({t}, '-') THEN -1 ELSE 1 END)"
    value = f"(({whole} + {bump}) * {sign})"
    return (
        f"(CASE WHEN {t} RLIKE '^[+-]?[0-9]+([.][0-9]+)?$' "
        f"AND {value} BETWEEN {INT_MIN} AND {INT_MAX} THEN CAST({value} AS INT) END)"
    )


def iso_date_sql(x: str) -> str:
    """Date from ``yyyy-MM-dd`` text naming a real calendar day, spaces ignored; else NULL."""
    t = f"trim({x})"
    return f"(CASE WHEN {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({t}, 'yyyy-MM-dd') END)"


def strict_int_sql(x: str, context: str, pattern: str = "^[0-9]+$") -> str:
    """Integer from text matching ``pattern`` (digits only by default); anything else raises."""
    return (
        f"(CASE WHEN {x} RLIKE '{pattern}' THEN CAST({x} AS INT) "
        f"ELSE raise_error(concat('malformed integer key in ', coalesce({context}, 'NULL'))) END)"
    )


def strict_text_sql(x: str, context: str, pattern: str = "^.+$") -> str:
    """Text matching ``pattern`` (non-empty by default); anything else raises."""
    return (
        f"(CASE WHEN {x} RLIKE '{pattern}' THEN {x} "
        f"ELSE raise_error(concat('malformed key in ', coalesce({context}, 'NULL'))) END)"
    )


def path_key_sql(path: str, key: str) -> str:
    """Text after the last ``/key=`` folder in ``path``; empty when the path has no such folder.

    Anchoring on ``/`` keeps ``fiscal_year=`` from matching ``year=``, and taking the last
    occurrence keeps folders above the lake root from matching.
    """
    return f"regexp_extract({path}, '.*/{key}=([^/]*)/', 1)"


def folder_of_sql(path: str) -> str:
    """The path without its final file name."""
    return f"regexp_extract({path}, '^(.*)/[^/]*$', 1)"


def lenient_int(x: str) -> Column:
    """Column form of :func:`lenient_int_sql`; ``x`` is SQL text such as a column name."""
    return F.expr(lenient_int_sql(x))


def iso_date(x: str) -> Column:
    """Column form of :func:`iso_date_sql`."""
    return F.expr(iso_date_sql(x))

