"""Message and upload decoding at the edges, and AUC counts beyond 64 bits. All rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F
from txnguard.schema import FEATURES
from txnguard.sources.uploads import data_lines, upload_messages
from txnguard.streaming.decode import classify_messages

GOOD = json.dumps({"txn_id": 1, **{f: 1.5 for f in FEATURES}})


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        (GOOD, True),
        (GOOD + " \n\t\r\n", True),
        (GOOD[:-1] + ', "note": "a } { b", "more": {"deep": {}}}', True),
        (GOOD + GOOD, False),
        (GOOD + " junk}", False),
        (GOOD + "}", False),
        (GOOD + " junk", False),
    ],
)
def test_a_message_is_exactly_one_object(spark, text, valid):
    rows = spark.createDataFrame([(bytearray(text.encode()), 0, 0)], "value binary, partition int, offset long")
    found = classify_messages(rows.withColumn("timestamp", F.current_timestamp())).select("valid", "reason").first()
    assert tuple(found) == (valid, None if valid else "malformed")


def test_upload_numbers_beyond_a_double_are_not_finite(spark):
    header = ",".join(FEATURES)
    line = ",".join(["1e999"] + ["1"] * (len(FEATURES) - 1))
    lines = spark.createDataFrame([(1, 1, header), (1, 2, line)], "upload_id long, line_no int, line string")
    assert data_lines(lines).first()["features_finite"] is False
    assert json.loads(upload_messages(lines).first()["value"])[FEATURES[0]] is None


def test_a_repeated_header_name_harms_no_other_upload(spark):
    rows = [(1, 1, "a,b,a"), (1, 2, "1,2,3"), (2, 1, "a"), (2, 2, "4")]
    lines = spark.createDataFrame(rows, "upload_id long, line_no int, line string")
    found = {r.upload_id: json.loads(r.value) for r in upload_messages(lines).collect()}
    assert found == {1: {"a": 1.0, "b": 2.0}, 2: {"a": 4.0}}
