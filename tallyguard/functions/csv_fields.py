"""Strict parsing and casting of CSV fields.

Spark's cast accepts anything Java can parse, such as ``12d`` or ``0x1p3``. In a monetary column
those values are corrupt, so fields are read as strings and cast only if they are decimal numbers.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyguard.functions.columns import ColumnOrName, as_column

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = '(?:"[^"]*+")*+[^,]*+'
_INTEGER_PATTERN = "[+-]?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Every other format Java accepts (type suffix, hexadecimal, NaN, infinity) contains one of these.
_NON_DECIMAL_LETTERS = "dDfFxXnN"
# Patterns for unquoted values that are guaranteed to be valid for each type.
_FAST_PATH_PATTERNS = {
    "int": "[+-]?[0-9]{1,9}",
    "double": _NUMBER_PATTERN,
    "string": '[^,"]++',
}


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def split_leading_fields(line: ColumnOrName, count: int) -> Column:
    """Return an array starting with the line's first ``count`` fields (or all, if fewer), unquoted.

    The remainder is not parsed, so a malformed line can have any number of fields. Spark's CSV
    parser would fail the job once a line exceeded its column limit.
    """
    line = as_column(line)

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(_is_full_match(field, '(?s)".*"'), unescaped).otherwise(field)

    prefix = regexp_extract(
        concat(line, lit(",")), rf"\A(?:{_FIELD_PATTERN},){{0,{count}}}+", 0
    )
    unquoted_fields = transform(
        regexp_extract_all(prefix, lit(f"({_FIELD_PATTERN}),")), unquote
    )
    return when(line.contains('"'), unquoted_fields).otherwise(
        split(line, ",", count + 1)
    )


def field_at(fields: ColumnOrName, index: int) -> Column:
    """Get a field from :func:`split_leading_fields` by 0-based index; null if empty or missing."""
    text = get(fields, index)
    return when(text != "", text)


def parse_field(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast the text to ``data_type``, or return null if invalid. Numbers may be space-padded."""
    text = as_column(text)
    if isinstance(data_type, FractionalType):
        text = when(~reduce(or_, map(text.contains, _NON_DECIMAL_LETTERS)), text)
    return text.try_cast(data_type)


def is_number(text: ColumnOrName, data_type: NumericType) -> Column:
    """Check whether the entire text is a valid number of the given type.

    Failed casts are slow, so a regex filters out non-numeric values first.
    """
    text = as_column(text)
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _NUMBER_PATTERN
    )
    return when(_is_full_match(text, pattern), text).try_cast(data_type).isNotNull()


def field_count(line: ColumnOrName) -> Column:
    """Count the fields in a line. Commas inside quotes are not delimiters."""
    unquoted = regexp_replace(line, '"[^"]*+"', "")
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def matches_schema_fast(line: ColumnOrName, schema: StructType) -> Column:
    """Check a line against the schema with a fast-path regex. Non-matches need a full parse."""
    patterns = (
        _FAST_PATH_PATTERNS.get(field.dataType.simpleString(), "") for field in schema
    )
    return _is_full_match(
        as_column(line), ",".join(f"(?:{pattern})?" for pattern in patterns)
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
