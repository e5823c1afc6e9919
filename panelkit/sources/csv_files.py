"""Options and readers for lossless CSV round trips and for CSV files from external systems."""

from __future__ import annotations

import csv
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.functions.delimited import BYTE_ORDER_MARK
from panelkit.functions.parsing import to_day
from panelkit.sources import files

# Nulls are written as empty fields and empty strings as "". Whitespace is preserved. Multiline fields make
# files unsplittable, so the number of records per file is capped.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "250000",
}

# Codes and labels repeat on every line, so even the fastest gzip level compresses well.
GZIP_OPTIONS = {
    **WRITE_OPTIONS,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}

# Spark reads "" as null unless nullValue is overridden, so use a sentinel made of Unicode noncharacters.
_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\ufdd0\ufdd1",
    "mode": "FAILFAST",
}


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for files written with ``WRITE_OPTIONS``. A malformed value fails the job."""
    return (
        spark.read.format("csv").schema(schema).options(**_READ_OPTIONS, lineSep="\n")
    )


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build an all-string schema, so that codes keep their leading zeros."""
    return StructType([StructField(name, StringType()) for name in names])


def read_header(
    spark: SparkSession, path: str, separator: str | None = ","
) -> tuple[list[str], str]:
    """Return the column names and separator of a CSV file or directory.

    With ``separator=None``, use a semicolon if the header has more semicolons than commas, otherwise a comma.
    """
    line = files.read_first_line(spark, path).removeprefix(BYTE_ORDER_MARK)
    separator = separator or (";" if line.count(";") > line.count(",") else ",")
    return next(csv.reader([line], delimiter=separator)), separator


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to case-insensitive duplicates, e.g. ``TENOR``, ``Tenor_2``."""
    seen: set[str] = set()
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def read_source_csv(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read a source CSV as string columns, accepting any line ending and an optional byte order mark.

    The separator is detected unless given, and unquoted empty fields are null. Multiline records are
    supported only in a directory of part files, so that a single large file remains splittable.
    """
    headers, separator = read_header(spark, path, separator)
    reader = spark.read.schema(
        build_string_schema(deduplicate_column_names(headers))
    ).options(**_READ_OPTIONS)
    return reader.csv(path, sep=separator, multiLine=files.is_folder(spark, path))


def read_typed_csv(
    spark: SparkSession, path: str, schema: str, lenient_date_cols: Collection[str] = ()
) -> DataFrame:
    """Read the columns in ``schema``, matched by name, from CSV written with ``WRITE_OPTIONS``.

    Missing columns and malformed values fail, except that invalid dates in ``lenient_date_cols`` become null.
    """
    target_schema = StructType.fromDDL(schema)
    headers, _ = read_header(spark, path)
    if missing_cols := [name for name in target_schema.names if name not in headers]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    strict_fields = {
        field.name: field
        for field in target_schema
        if field.name not in lenient_date_cols
    }
    read_schema = StructType(
        [strict_fields.get(name, StructField(name, StringType())) for name in headers]
    )
    df = csv_reader(spark, read_schema).load(path)
    return df.select(
        *[
            to_day(name).alias(name) if name in lenient_date_cols else name
            for name in target_schema.names
        ]
    )
