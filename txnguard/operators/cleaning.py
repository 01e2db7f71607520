"""Deduplication and validation of the transaction history.

Redelivered copies of a transaction share its ``txn_id`` and all values, so one
row per id is kept. ``dropDuplicates`` on the id is a hash aggregate with a
map-side partial step: copies collapse before the shuffle, and a hot merchant
does not matter because the shuffle key is the id.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.functions.validity import features_valid, invalid_reason, label_valid
from txnguard.schema import FEATURES, ID_COL, LABEL


def dedupe_transactions(txns: DataFrame, key: str = ID_COL) -> DataFrame:
    """One row per distinct id, all columns as stored; nothing else is filtered."""
    return txns.dropDuplicates([key])


def valid_rows(txns: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all present and not NaN, copies included: for jobs that drop copies after scoring."""
    return txns.filter(features_valid(features))


def labelled_rows(txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Valid rows whose label is 0 or 1, copies included."""
    return txns.filter(features_valid(features) & label_valid(label))


def valid_transactions(txns: DataFrame, features: Sequence[str] = FEATURES, key: str = ID_COL) -> DataFrame:
    """Distinct transactions whose features are all present and not NaN (label ignored)."""
    return dedupe_transactions(valid_rows(txns, features), key)


def labelled_transactions(
    txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, key: str = ID_COL
) -> DataFrame:
    """Distinct valid transactions whose label is 0 or 1: the rows training and metrics use."""
    return dedupe_transactions(labelled_rows(txns, features, label), key)


def txn_validation(txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, key: str = ID_COL) -> DataFrame:
    """Verdict per distinct id: number of copies and the first reason it is invalid (null when valid).

    Copies are identical, so the reason is computed before the shuffle and the
    aggregate only counts rows per id.
    """
    return (
        txns.select(F.col(key), invalid_reason(features, label).alias("reason"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.first("reason").alias("reason"))
        .select(key, "copies", "reason")
    )


def quarantine_rows(txns: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, key: str = ID_COL) -> DataFrame:
    """Distinct invalid rows with their reason, for the quarantine table."""
    reasoned = txns.withColumn("reason", invalid_reason(features, label))
    return dedupe_transactions(reasoned.filter(F.col("reason").isNotNull()), key)
