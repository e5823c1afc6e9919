"""Parsing of CSV text stored in a column, for downloads whose schema varies from row to row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from panelkit.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def text_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF, dropping empty lines and any leading byte order mark."""
    text = as_column(text)
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), "")


def detect_separator(header: ColumnOrName) -> Column:
    """Return a semicolon if the header has more semicolons than commas, otherwise a comma."""
    semicolon_count, comma_count = (
        regexp_count(header, lit(separator)) for separator in ";,"
    )
    return when(semicolon_count > comma_count, ";").otherwise(",")


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _split_on_separator(line: Column, separator: str) -> Column:
    pattern = rf'((?:"{_QUOTED_TEXT}"|(?!"))[^{separator}]*+){separator}'
    terminated = concat(line, lit(separator))
    return when(
        terminated.rlike(rf"\A(?:{pattern})*+\z"),
        regexp_extract_all(terminated, lit(pattern)),
    )


def split_fields(line: ColumnOrName, separator: ColumnOrName) -> Column:
    """Split a comma- or semicolon-delimited line into fields; return null on an unterminated quoted field.

    A field may be enclosed in double quotes, with embedded quotes escaped by doubling. Quotes anywhere
    else are treated as literal characters.
    """
    line = as_column(line)
    separator = as_column(separator)
    fields = when(separator == ";", _split_on_separator(line, ";")).otherwise(
        _split_on_separator(line, ",")
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, separator)
    )


def find_field_index(field_names: ColumnOrName, *candidates: str) -> Column:
    """Return the zero-based index of the first candidate found in ``field_names``, or null if none is."""
    zero = lit(0)
    positions = [nullif(array_position(field_names, name), zero) for name in candidates]
    return (coalesce(*positions) - 1).cast("int")


def field_at(fields: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the field at ``index``, or null if the field is empty or the index is out of range."""
    return nullif(get(fields, as_column(index)), lit(""))
