"""File jobs, stream monitor, drift and neighbour search on small invented tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from txnguard.operators.ordering import running_totals
from txnguard.operators.scoring import LinearRiskModel
from txnguard.plans.file_jobs import score_csv_files
from txnguard.plans.monitoring import distribution_distance
from txnguard.streaming.decode import classify_messages
from txnguard.streaming.monitor import hourly_alerts, read_alert_monitor, run_alert_monitor
from txnguard.streaming.topics import TOPIC_SCHEMA, read_topic_stream

SMALL = LinearRiskModel(("Time", "Amount"), (1.0, 2.0), (0.0, 0.0), (1.0, 1.0), -10.0)


def write_file(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_csv_files_bind_by_their_own_headers(spark, scratch):
    write_file(f"{scratch}/in", "a b.csv", "Time,Amount,Class", "1,4,0", "9,9,1", '"9","9",', ",9,1", "9", "Time,Amount,Class")
    write_file(f"{scratch}/in", "c.csv", "﻿note,Amount,Time", '"x,y",0.5,20', "z,20,NaN", "z,-8.0,20")
    alerts = score_csv_files(spark, SMALL, f"{scratch}/in", f"{scratch}/out", f"{scratch}/bad").collect()
    assert sorted((r.Time, r.Amount, r.Prediction) for r in alerts) == [(9.0, 9.0, 1.0), (9.0, 9.0, 1.0), (20.0, 0.5, 1.0)]
    assert spark.read.parquet(f"{scratch}/bad").count() == 4
    write_file(f"{scratch}/in", "d.csv", "Time,amount", "1,2")
    with pytest.raises(ValueError, match="d.csv lacks required columns: Amount"):
        score_csv_files(spark, SMALL, f"{scratch}/in", f"{scratch}/out", f"{scratch}/bad")


def message(partition, offset, value, time):
    return None, None if value is None else value.encode(), "t", partition, offset, time, 0


def test_monitor_goes_on_after_a_restart(spark, scratch):
    stamps = spark.sql("SELECT timestamp'2026-01-01 10:59:59' AS a, timestamp'2026-01-01 11:00:00' AS b").first()
    good, calm = '{"Time": 9, "Amount": 9}', '{"Time": 1, "Amount": 1}'
    first = [message(0, 0, good, stamps.a), message(0, 1, calm, stamps.b), message(0, 2, None, stamps.b)]
    late = [message(1, 0, good, stamps.a), message(1, 1, "{'Time': 9, 'Amount': 9}", stamps.a)]
    for part in (first, late):
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        run_alert_monitor(spark, read_topic_stream(spark, folder=f"{scratch}/topic"), SMALL, f"{scratch}/hours", f"{scratch}/state")
    found = sorted((r.hour_start, r.messages, r.invalid, r.alerts, r.alert_rate) for r in read_alert_monitor(spark, f"{scratch}/hours").collect())
    assert [r[1:] for r in found] == [(3, 1, 2, 1.0), (2, 1, 0, 0.0)]
    once = hourly_alerts(spark.read.schema(TOPIC_SCHEMA).parquet(f"{scratch}/topic"), SMALL).collect()
    assert sorted(tuple(r) for r in once) == [r[:4] for r in found]


def test_single_quotes_are_no_json(spark):
    rows = spark.createDataFrame([message(0, 0, "{'Time': 1}", None), message(0, 1, '{"Time": 1}', None)], TOPIC_SCHEMA)
    found = {r.offset: (r.valid, r.reason, r.Time) for r in classify_messages(rows, ["Time"]).collect()}
    assert found == {0: (False, "malformed", None), 1: (True, None, 1.0)}


def test_drift_laws(spark):
    low = spark.createDataFrame([(float(v), 1.0) for v in range(10)], "x double, y double")
    high = low.select((F.col("x") + 10).alias("x"), "y")
    assert [r.ks for r in distribution_distance(low, high, ["x", "y"]).orderBy("position").collect()] == [1.0, 0.0]
    half = distribution_distance(low, low.filter("x < 5"), ["x"]).first()
    assert (half.ks, half.n_history, half.n_live, half.mean_live) == (0.5, 10, 5, 2.0)
    empty = distribution_distance(low, low.filter("x < 0"), ["x"]).first()
    assert (empty.ks, empty.n_live, empty.mean_live, empty.mean_history) == (None, 0, None, 4.5)


def test_running_totals_over_ranges_and_unknown_groups(spark):
    rows = [(None if i % 3 == 0 else i % 3, float(i), 1) for i in range(60)]
    table = spark.createDataFrame(rows, "g int, v double, n long")
    found = running_totals(table, ["v"], ["n"], ["g"], rows_per_bucket=7).collect()
    assert {(r.g, r.v): r.cum_n for r in found} == {(g, v): int(v) // 3 + 1 for g, v, _ in rows}
