"""Message decoding and uploaded CSV parsing on invented inputs (all values made up for the tests)."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from txnguard.functions.jsoncodec import encode_row
from txnguard.schema import FEATURES
from txnguard.sources import uploads as up
from txnguard.streaming.decode import classify_messages, decode_messages
from txnguard.streaming.topics import TOPIC_SCHEMA


def _good(**over):
    obj = {"txn_id": 7, **{f: float(i) for i, f in enumerate(FEATURES)}, "Class": 0}
    obj.update(over)
    return obj


def _messages(spark, values):
    rows = [(None, v if v is None else v.encode("utf-8"), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_message_reasons(spark):
    missing = _good()
    del missing["V3"]
    wrong_case = _good()
    wrong_case["amount"] = wrong_case.pop("Amount")
    values = [
        json.dumps(_good()),
        None,
        '{"txn_id": 1, "Time": 3.0',
        json.dumps([_good()]),
        "",
        json.dumps(missing),
        json.dumps(wrong_case),
        json.dumps(_good(V5="1.5")),
        json.dumps(_good(V6=None)),
        json.dumps(_good()).replace('"V7": 7.0', '"V7": NaN'),
        json.dumps(_good(channel="web", note="ünïcode text")),
        json.dumps({k: v for k, v in _good().items() if k not in ("Class", "txn_id")}),
        "{}",
    ]
    got = {r["offset"]: (r["valid"], r["reason"]) for r in classify_messages(_messages(spark, values)).collect()}
    assert got[0] == (True, None)
    assert got[1] == (False, "null_value")
    assert got[2] == (False, "malformed")
    assert got[3] == (False, "malformed")
    assert got[4] == (False, "malformed")
    assert got[5] == (False, "missing_key")
    assert got[6] == (False, "missing_key")
    assert got[7] == (False, "bad_value")
    assert got[8] == (False, "bad_value")
    assert got[9] == (False, "bad_value")
    assert got[10] == (True, None)
    assert got[11] == (True, None)
    assert got[12] == (False, "missing_key")


def test_decode_fields(spark):
    values = [json.dumps(_good(V5="1.5", V1=3)).replace('"V7": 7.0', '"V7": NaN'),
              json.dumps(_good(V2="NaN")), "not json"]
    rows = {r["offset"]: r for r in decode_messages(_messages(spark, values)).collect()}
    assert rows[0]["V5"] is None and rows[0]["V1"] == 3.0 and math.isnan(rows[0]["V7"])
    assert rows[1]["V2"] is None
    assert all(rows[2][f] is None for f in FEATURES)


def test_encode_then_decode_round_trip(spark):
    df = spark.createDataFrame(
        [(1, None, *[float(i) / 3 for i in range(30)], 1.0), (2, 5, *[float("nan")] * 30, None)],
        "txn_id long, merchant_id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", Class double")
    text = df.select("txn_id", encode_row(df.columns).alias("value")).collect()
    for r in text:
        obj = json.loads(r["value"])
        assert obj["txn_id"] == r["txn_id"]
    back = decode_messages(_messages(spark, [r["value"] for r in text])).orderBy("offset").collect()
    assert back[0]["V1"] == 1.0 / 3 and back[0]["Class"] == 1.0
    assert math.isnan(back[1]["Amount"]) and back[1]["Class"] is None


HEADER = ",".join(FEATURES + ["Class"])


def _line(vals):
    return ",".join(vals)


def _upload_lines(spark):
    feats = [str(float(i)) for i in range(30)]
    reordered_header = ",".join(["Class"] + FEATURES[::-1])
    rows = [
        (1, 1, "﻿" + HEADER + "\r"),
        (1, 2, _line(feats + ["0"]) + "\r"),
        (1, 3, _line(['"0.5"'] + feats[1:] + ["1"]) + "\r"),
        (1, 4, ""),
        (1, 5, _line(feats[:10])),
        (1, 6, HEADER),
        (1, 7, _line(["NaN"] + feats[1:] + ["0"])),
        (2, 1, reordered_header),
        (2, 2, _line(["1"] + feats[::-1])),
        (3, 1, ",".join([f for f in FEATURES if f != "V9"])),
        (3, 2, _line(feats[:29])),
    ]
    return spark.createDataFrame(rows, "upload_id long, line_no int, line string")


def test_csv_scan_binds_by_header(spark):
    rows = {(r["upload_id"], r["line_no"]): r for r in up.csv_scan(_upload_lines(spark)).collect()}
    assert (3, 2) not in rows
    assert rows[(1, 2)]["Time"] == 0.0 and rows[(1, 2)]["Amount"] == 29.0
    assert rows[(1, 3)]["Time"] == 0.5
    assert rows[(2, 2)]["Time"] == 0.0 and rows[(2, 2)]["Amount"] == 29.0 and rows[(2, 2)]["Class"] == 1.0
    assert rows[(1, 5)]["V20"] is None
    assert rows[(1, 6)]["Time"] is None
    assert math.isnan(rows[(1, 7)]["Time"])


def test_upload_validation_counts(spark):
    uploads = spark.createDataFrame([(1, "a.csv"), (2, "B.CSV"), (3, "c.csv")], "upload_id long, file_name string")
    got = {r["upload_id"]: r for r in up.upload_validation(uploads, _upload_lines(spark)).collect()}
    assert got[1]["accepted"] and got[1]["data_lines"] == 5 and got[1]["blank_lines"] == 1
    assert got[1]["invalid_lines"] == 3
    assert got[2]["accepted"] and got[2]["invalid_lines"] == 0
    assert not got[3]["accepted"] and got[3]["missing"] == "V9" and got[3]["invalid_lines"] == 1


def test_upload_messages_hold_finite_numbers_or_null(spark):
    msgs = {(r["upload_id"], r["line_no"]): json.loads(r["value"]) for r in up.upload_messages(_upload_lines(spark)).collect()}
    assert msgs[(1, 3)]["Time"] == 0.5
    assert msgs[(1, 7)]["Time"] is None
    assert msgs[(1, 5)].get("V20") is None
    assert (1, 4) not in msgs
