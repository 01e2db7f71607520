"""CSV line handling as column expressions: quote-aware field split, unquoting and strict numbers.

Lines without a quote are split on commas directly; only lines holding a quote
take the quote-aware pattern (a comma followed by an even number of quotes).
Numbers must look like decimal, integer or exponent notation, or be the text
NaN; anything else is null rather than whatever Java's parser would accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_AWARE_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
BOM = "\ufeff"


def strip_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark at the start of line 1."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def unquote(field: Column) -> Column:
    """Standard CSV quoting removed: "12.5" is 12.5 and a doubled quote is one quote."""
    quoted = field.rlike('^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, '^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    raw = F.when(line.contains('"'), F.split(line, QUOTE_AWARE_COMMA, -1)).otherwise(F.split(line, ",", -1))
    return F.transform(raw, unquote)


def parse_number(field: Column) -> Column:
    """Double for numeric text and NaN for the text NaN; null for empty, missing or other text."""
    return (
        F.when(field.rlike(NUMBER_PATTERN), field.cast("double"))
        .when(field == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def is_finite(number: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return F.coalesce(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), F.lit(False))


def parse_finite(field: Column) -> Column:
    """Double for numeric text within a double's range; null for NaN, empty, missing or other text."""
    number = F.when(field.rlike(NUMBER_PATTERN), field.cast("double"))
    return F.when(is_finite(number), number)


def field_by_name(fields: Column, header: Column, name: str) -> Column:
    """The raw field under header ``name`` (null when the header lacks it or the line is short)."""
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(fields, idx))
