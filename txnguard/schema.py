"""Column names and schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The model's feature vector, in this fixed order: Time, V1..V28, Amount.
FEATURES: list[str] = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
LABEL = "Class"
ID_COL = "txn_id"
MERCHANT_COL = "merchant_id"

# Columns of the transaction history table, in stored order.
TXN_COLUMNS: list[str] = [ID_COL, MERCHANT_COL] + FEATURES + [LABEL]

TXN_SCHEMA = T.StructType(
    [T.StructField(ID_COL, T.LongType()), T.StructField(MERCHANT_COL, T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField(LABEL, T.DoubleType())]
)

# Decoded message: optional id, the 30 features and the optional label.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(ID_COL, T.LongType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField(LABEL, T.DoubleType())]
)

# Stored alerts of batch scoring.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField(ID_COL, T.LongType()),
        T.StructField("Time", T.DoubleType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Prediction", T.DoubleType()),
    ]
)

# Alerts of stream scoring, keyed by message position.
STREAM_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField(ID_COL, T.LongType()),
        T.StructField("Time", T.DoubleType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Prediction", T.DoubleType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
