"""JSON encoding and decoding of transaction messages as column expressions.

Decoding parses each message twice with ``from_json``: once against the typed
schema (numbers, integers included, and the bare token NaN become doubles;
strings, quoted numbers and other values become null), and once as
``map<string,string>`` to learn which keys are present. Spark's double reader
also accepts the quoted strings "NaN" and "Infinity"; the map parse tells them
apart, because a bare non-finite number is rendered there with quotes and a
string is rendered without them. ``streaming.decode`` applies both parses once per message.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.schema import ID_COL, LABEL, MESSAGE_SCHEMA

_NON_FINITE = '"(NaN|Infinity|-Infinity)"'


def encode_row(cols: Sequence[str]) -> Column:
    """JSON object text of the named columns; nulls omitted, NaN written as the bare token NaN.

    Only numeric columns may be passed: quoted non-finite numbers are unquoted
    after ``to_json``, which is safe because no string values are encoded.
    """
    return F.regexp_replace(F.to_json(F.struct(*[F.col(c) for c in cols])), ":" + _NON_FINITE, ":$1")


def encode_binary(cols: Sequence[str]) -> Column:
    return encode_row(cols).cast("binary")


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Passing an option keeps Catalyst from splitting one struct parse into one parse per accessed field.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_typed(text: Column, schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    return F.from_json(text, schema, PARSE_OPTIONS)


def parse_map(text: Column) -> Column:
    return F.from_json(text, "map<string,string>", PARSE_OPTIONS)


__all__ = ["encode_row", "encode_binary", "message_text", "parse_typed", "parse_map", "ID_COL", "LABEL"]
