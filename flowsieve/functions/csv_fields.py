"""Column expressions for splitting CSV lines and parsing numeric fields.

Spark's CSV reader applies one column order to all files and accepts literals such as `0x1p3` or
`1d`. Column order varies between source files, so lines are split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.numbers import as_column

# Possessive quantifiers prevent backtracking, keeping match time linear in the input length.
_ANY_FIELD = r'(?:[^,"]++|"[^"]*+"?+)*+'
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_FIELD = rf'("?+) *+({_DECIMAL}) *+\1'
_EMPTY_FIELD = r"(?<![^,])(?![^,])"

# With at most 99 digits and a two-digit exponent, a number cannot overflow.
_FINITE_NUMBER = r"[+-]?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"

# Case-insensitive strings that represent a missing value.
NULL_MARKERS = ("", "nan", "na", "n/a", "null")


def is_blank(line: Column | str) -> Column:
    """Return true if a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def is_plain_numeric_line(line: Column | str) -> Column:
    """Return true if a line has only plain, finite numbers and needs no per-field validation."""
    return as_column(line).rlike(rf"\A{_FINITE_NUMBER}(?:,{_FINITE_NUMBER})*+\z")


def split_fields(line: Column | str) -> Column:
    """Split a line into raw fields on commas outside double quotes."""
    line_col = as_column(line)
    quote_aware_fields = _extract_from_fields(line_col, f"({_ANY_FIELD})", 1)
    return F.when(line_col.contains('"'), quote_aware_fields).otherwise(
        F.split(line_col, ",")
    )


def field_text(field: Column) -> Column:
    """Strip enclosing quotes from a raw field, then trim surrounding spaces."""
    return F.trim(F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"))


def parse_numeric_field(field: Column) -> Column:
    """Parse a raw field as an ASCII decimal number; null if invalid, infinite on overflow."""
    return F.nullif(
        F.regexp_extract(field, rf"\A{_NUMBER_FIELD}\z", 2), F.lit("")
    ).cast("double")


def parse_numeric_fields(line: Column | str) -> Column:
    """Parse each field of a line like `parse_numeric_field`, with NaN in place of null.

    Lines that are not plain numeric are normalized first. All fields are then cast in one loop,
    which keeps the generated code small enough for the JVM to compile.
    """
    numeric_strings = _extract_from_fields(
        line, rf"(?:{_NUMBER_FIELD}(?![^,])|{_ANY_FIELD})", 2
    )
    normalized_line = F.regexp_replace(
        F.array_join(numeric_strings, ","), _EMPTY_FIELD, "NaN"
    )
    numeric_line = F.when(is_plain_numeric_line(line), as_column(line)).otherwise(
        normalized_line
    )
    return F.split(numeric_line, ",").cast("array<double>")


def is_null_marker(field: Column) -> Column:
    """Return true if a raw field represents a missing value."""
    return F.lower(field_text(field)).isin(*NULL_MARKERS)


def _extract_from_fields(line: Column | str, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",{pattern}"), group)
