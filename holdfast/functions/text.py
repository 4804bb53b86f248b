"""Strict parsers for CSV records and field values.

Spark's casts trim whitespace and accept `yes`, `1e3` or `2024-1`, so each value is validated against the
export format for its type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.arithmetic import as_column

# The quantifiers are possessive so that a field of any length matches without backtracking or recursion.
_QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|[^",\r\n]*+)'

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    "boolean": r"(?i)true|false|1|0",
    "int": r"-?\d+(?:\.0)?",
    "double": r"-?0*\d{1,308}(?:\.\d+)?",
}


def parse_csv_fields(record: Column | str) -> Column:
    """Parse a CSV record into an array of unquoted fields, or null if it is malformed."""
    record = as_column(record)
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")),
        lambda field: F.when(field.startswith('"'), _unquote(field)).otherwise(field),
    )
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    return F.when(is_plain, F.split(record, ",")).when(
        is_valid_record(record), unquoted_fields
    )


def is_valid_record(record: Column | str) -> Column:
    return as_column(record).rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def strip_line_ending(line: Column | str) -> Column:
    """Strip the trailing carriage return, if any, left after splitting on line feeds."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def ends_inside_quotes(line: Column | str) -> Column:
    """Check whether a line starts a multiline record. A stray quote inside a field does not count."""
    line = as_column(line)
    return line.contains('"') & line.rlike(
        rf"\A(?:{_FIELD},)*+{_QUOTED_FIELD_PREFIX}\z"
    )


def normalize_header(line: Column | str) -> Column:
    """Unquote a header and replace commas inside names with semicolons, so it can be used without splitting."""
    line = as_column(line)
    names = F.transform(
        parse_csv_fields(line), lambda name: F.translate(name, ",", ";")
    )
    return F.when(line.contains('"'), F.array_join(names, ",")).otherwise(line)


def parse_as_type(text: Column | str, data_type: str) -> Column:
    """Parse a string as the given Spark type, returning null if the format or value is invalid."""
    text = as_column(text)
    if data_type == "string":
        return text
    cast_input = F.substring_index(text, ".", 1) if data_type == "int" else text
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"),
        cast_input.try_cast(data_type),
    )


def _unquote(field: Column) -> Column:
    return F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
