"""Strict parsers for manually entered and machine-generated text. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hindscore.functions.reuse import as_column, built_once

WHITESPACE_CHARS = " \t\r\n"

# A cast also accepts words, hexadecimal and type suffixes. This pattern detects all of them.
NON_NUMERIC_CHAR_PATTERN = r"[^-+.0123456789eE \t\r\n]"

# The contents of a quoted CSV field, where quotes are escaped by doubling.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


@built_once
def null_if_blank(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return null_if_empty(trim_whitespace(text))


@built_once
def number(text: Column | str) -> Column:
    """Parse a finite decimal number, allowing padding. Markers such as ``M``, ``T`` and ``NaN`` become null."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(
        ~text.rlike(NON_NUMERIC_CHAR_PATTERN) & (F.abs(value) < float("inf")), value
    )


@built_once
def whole_number(text: Column | str) -> Column:
    """Parse a 64-bit integer, allowing a zero fraction: ``24.0`` becomes 24 and ``7.5`` becomes null."""
    text = as_column(text)
    decimal_value = text.try_cast("decimal(38, 19)")
    integer_value = decimal_value.try_cast("bigint")
    digits_only_case = F.when(text.rlike(r"\A\d++\z"), text.try_cast("bigint"))
    return digits_only_case.when(
        (number(text) == integer_value) & (decimal_value == integer_value),
        integer_value,
    )


def first_line(text: Column | str) -> Column:
    """Return the first line without its LF or CRLF terminator."""
    return F.regexp_replace(F.substring_index(text, "\n", 1), r"\r\z", "")


@built_once
def lines_after_first(text: Column | str) -> Column:
    """Return all lines after the first, without their LF or CRLF terminators."""
    lines = F.split(text, r"\r?\n")
    return F.slice(lines, 2, F.size(lines))


@built_once
def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, preserving quotes. An unclosed quote extends to the end of the line."""
    line = as_column(line)
    field_pattern = f',("{QUOTED_TEXT_PATTERN}"?[^,]*|[^,]*)'
    return F.when(
        line.contains('"'),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(field_pattern)),
    ).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    stripped = F.regexp_replace(field, rf'\A"({QUOTED_TEXT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


@built_once
def index_of(names: Column | str, name: str) -> Column:
    """Return the zero-based index of ``name`` in a header, or -1 if absent (``get`` returns null for -1)."""
    return (F.array_position(names, name) - 1).cast("int")
