"""Named CSV file formats: how the lake is written and how it is read back.

A :class:`CsvFormat` bundles the parsing options of a stage: one header line to skip, a
comma delimiter, fields optionally enclosed in double quotes (doubled inside), several text
tokens that mean NULL, codecs picked by file extension and tolerance of rows with too few or
too many fields.  Spark's CSV reader takes a single ``nullValue``, so the extra tokens are
mapped to NULL with one column expression per field after the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class CsvFormat:
    """Reusable CSV parsing and writing options."""

    delimiter: str = ","
    quote: str = '"'
    skip_header: bool = True
    null_tokens: tuple[str, ...] = ("\\N", "NULL", "")
    multi_line: bool = False

    def reader_options(self) -> dict[str, str]:
        return {
            "header": str(self.skip_header).lower(),
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            # Keep spaces: they are data.
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            # Rows of the wrong width are padded with NULL or cut, never rejected.
            "mode": "PERMISSIVE",
            "multiLine": str(self.multi_line).lower(),
            "enforceSchema": "true",
        }

    def writer_options(self, compression: str = "none") -> dict[str, str]:
        return {
            "header": "true",
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "compression": compression,
        }

    def null_if(self, field: Column) -> Column:
        """NULL when the field's text is one of the null tokens, else the text."""
        return F.when(~field.isin(*self.null_tokens), field)


LAKE_FORMAT = CsvFormat()


def positional_schema(width: int) -> T.StructType:
    """``c1`` … ``c<width>``, all nullable strings: the raw record of a CSV row."""
    return T.StructType([T.StructField(f"c{i}", T.StringType(), True) for i in range(1, width + 1)])


def read_records(
    spark: SparkSession, location: str | list[str], fmt: CsvFormat, width: int, recursive: bool = True
) -> DataFrame:
    """Raw records of every CSV file under ``location`` (one or more), fields ``c1``…``c<width>`` as text.

    Codecs are chosen per file from its extension, so plain and compressed files can sit
    side by side.  Null tokens are not applied here; see :meth:`CsvFormat.null_if`.
    """
    reader = spark.read.schema(positional_schema(width)).options(**fmt.reader_options())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(location)


def csv_writer(df: DataFrame, fmt: CsvFormat, compression: str = "none") -> DataFrameWriter:
    """A writer for headed CSV: NULL as an empty field, quotes doubled, spaces kept."""
    return df.write.options(**fmt.writer_options(compression))


def read_typed(spark: SparkSession, location: str, fmt: CsvFormat, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by :func:`csv_writer` and cast each column to ``schema``.

    Every field is read as text, null tokens become NULL, then each column is cast to its
    declared type.  Writing and reading back is the identity except for values that are
    themselves a null token (the empty string, ``NULL`` or ``\\N``).
    """
    raw = read_records(spark, location, fmt, len(schema.fields))
    return raw.select(
        [
            fmt.null_if(F.col(f"c{i}")).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema.fields, start=1)
        ]
    )
