"""Parse and format edges as text: two comma-separated signed 64-bit integers per line.

Each integer is an optional sign followed by ASCII digits, and may be padded with spaces, tabs or carriage
returns. Anything else, including a header, a blank line or a line with a third field, is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, struct, substring_index, when

# Possessive quantifiers never backtrack, so a long malformed line is rejected in linear time.
_PADDING_PATTERN = r"[ \t\r]*+"
_INTEGER_PATTERN = rf"{_PADDING_PATTERN}[+-]?[0-9]++{_PADDING_PATTERN}"
_TWO_INTEGERS_PATTERN = rf"\A{_INTEGER_PATTERN},{_INTEGER_PATTERN}\z"
_TWO_FIELDS_PATTERN = r"\A[^,]*+,[^,]*+\z"
_BLANK_PATTERN = rf"\A{_PADDING_PATTERN}\z"
_DIGITS_PATTERN = r"\A[0-9]++\z"


def parse_edge(line: Column) -> Column:
    """Parse a line into a ``(src, dst)`` struct, or return null if it is malformed."""
    src = substring_index(line, ",", 1).try_cast("bigint")
    dst = substring_index(line, ",", -1).try_cast("bigint")
    is_valid = line.rlike(_TWO_INTEGERS_PATTERN) & src.isNotNull() & dst.isNotNull()
    return when(is_valid, struct(src.alias("src"), dst.alias("dst")))


def get_rejection_reason(bad_line: Column) -> Column:
    """Return the first matching rejection reason for a line that :func:`parse_edge` could not parse."""
    return (
        when(bad_line.rlike(_BLANK_PATTERN), "blank")
        .when(bad_line.startswith("#"), "comment")
        .when(~bad_line.rlike(_TWO_FIELDS_PATTERN), "field_count")
        .when(~bad_line.rlike(_TWO_INTEGERS_PATTERN), "not_integer")
        .otherwise("out_of_range")
    )


def format_edge(src_col: str, dst_col: str) -> Column:
    """Format an edge as two comma-separated decimal IDs, without padding."""
    return concat_ws(",", src_col, dst_col)


def parse_non_negative_int(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, or return null on any other input or on overflow."""
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))
