"""Decoding topic messages into transaction rows, with a reason for every message that cannot be scored.

Decoding is two steps: ``parse_messages`` parses each message once into a
typed struct and a key map, and ``classify_parsed`` derives fields, validity
and reason from those two columns. Callers that filter on validity persist the
parsed step first (the stream does so per micro-batch); otherwise Catalyst
inlines the parse into each predicate and field, and a message would be parsed
once per field instead of once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard.functions.jsoncodec import message_text, parse_map, parse_typed
from txnguard.schema import FEATURES, MESSAGE_SCHEMA


def parse_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, timestamp, value, text, the two parses (``_typed``, ``_keys``) and ``_one_object``."""
    text = message_text(F.col("value"))
    return messages.select(
        "partition", "offset", "timestamp", "value", text.alias("text"),
    ).select(
        "partition", "offset", "timestamp", "value", "text",
        parse_typed(F.col("text"), MESSAGE_SCHEMA).alias("_typed"),
        parse_map(F.col("text")).alias("_keys"),
    ).withColumn("_one_object", is_one_object())


def is_one_object() -> Column:
    """The text parsed, and nothing but JSON white space follows its first object.

    Braces outside of strings tell where an object ends; nested objects are counted only if there are any.
    """
    bare = F.regexp_replace("text", r'"(?:[^"\\]++|\\.)*+"', "")
    braces = F.regexp_replace(bare, "[^{}]", "")
    closings = F.aggregate(
        F.split(braces, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed")),
        lambda a, c: F.struct(
            (a["depth"] + F.when(c == "{", 1).when(c == "}", -1).otherwise(0)).alias("depth"),
            (a["closed"] + F.when((c == "}") & (a["depth"] <= 1), 1).otherwise(0)).alias("closed"),
        ),
        lambda a: a["closed"],
    )
    single = F.when(braces == "{}", True).otherwise(closings == 1)
    return F.col("_keys").isNotNull() & bare.rlike(r"\}[ \t\r\n]*\z") & single


def _field(name: str, dtype: T.DataType) -> str:
    """SQL of one decoded field.

    Spark's double reader also accepts the strings "NaN" / "Infinity"; in the key map a bare non-finite number is
    rendered with quotes and a string without, which tells them apart.
    """
    value = f"_typed.`{name}`"
    if isinstance(dtype, T.DoubleType):
        from_string = f"(isnan({value}) OR abs({value}) = double('inf')) AND NOT startswith(_keys['{name}'], '\"')"
        value = f"IF({from_string}, NULL, {value})"
    return f"IF(_one_object, {value}, NULL) AS `{name}`"


def classify_parsed(parsed: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Decoded fields plus ``valid`` and, for invalid messages, ``reason``.

    'null_value', 'malformed' (not UTF-8 text of exactly one JSON object),
    'missing_key' (a feature key absent, exact case) or 'bad_value' (a feature
    holding null, a string or a non-finite number). The conditions are SQL text, since a stream builds
    them again for every batch and one call for each operator would take longer than a batch's rows.
    """
    fields = [_field(f.name, f.dataType) for f in MESSAGE_SCHEMA.fields]
    decoded = parsed.selectExpr("partition", "offset", "timestamp", "value", "text", "_keys", "_one_object", *fields)
    finite = " AND ".join(f"coalesce(NOT isnan(`{f}`) AND abs(`{f}`) <> double('inf'), false)" for f in features)
    names = ", ".join(f"'{f}'" for f in features)
    well_formed = "is_valid_utf8(CAST(value AS STRING)) AND _one_object"
    # Every feature finite implies every key present, so validity needs no key-map lookups.
    valid = f"(value IS NOT NULL AND {well_formed} AND {finite})"
    reason = (f"CASE WHEN {valid} THEN NULL WHEN value IS NULL THEN 'null_value' WHEN NOT ({well_formed}) THEN 'malformed' "
              f"WHEN exists(array({names}), f -> NOT map_contains_key(_keys, f)) THEN 'missing_key' ELSE 'bad_value' END")
    return decoded.selectExpr("partition", "offset", "timestamp", "text", *[f"`{f.name}`" for f in MESSAGE_SCHEMA.fields],
                              f"{valid} AS valid", f"{reason} AS reason")


def classify_messages(messages: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Parse once (persisted, so predicates on validity do not re-parse), then classify."""
    return classify_parsed(parse_messages(messages).persist(), features)


def decode_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, txn_id, the 30 features and Class, decoded against the fixed schema."""
    fields = [_field(f.name, f.dataType) for f in MESSAGE_SCHEMA.fields]
    return parse_messages(messages).selectExpr("partition", "offset", *fields)
