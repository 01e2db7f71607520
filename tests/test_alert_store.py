"""Alert store edge cases: absent store, empty export, column checks."""

from __future__ import annotations

import json
import os

import pytest

from txnguard.operators import alerts
from txnguard.plans import uploads
from txnguard.plans.scoring_jobs import load_fixed_model
from txnguard.schema import ALERT_SCHEMA, FEATURES


def test_absent_store_reads_empty(spark, scratch):
    df = alerts.read_alert_table(spark, os.path.join(scratch, "never_written"))
    assert df.count() == 0 and df.schema == ALERT_SCHEMA
    assert alerts.alert_records(df).count() == 0


def test_export_without_alerts_is_header_only(spark, scratch, sf0001):
    model = load_fixed_model(spark, sf0001, 1).with_threshold(1.0)
    txns = spark.read.parquet(os.path.join(sf0001, "card_txns.parquet"))
    target = os.path.join(scratch, "alerts.csv")
    alerts.export_alerts_csv(alerts.flagged_alerts(model, txns), target)
    assert [r["value"] for r in spark.read.text(target).collect()] == ["Time,Amount,Prediction"]


def test_missing_columns_are_named(spark, sf0001):
    model = load_fixed_model(spark, sf0001, 1)
    txns = spark.read.parquet(os.path.join(sf0001, "card_txns.parquet")).drop("V9", "Amount")
    with pytest.raises(ValueError, match="Amount, V9"):
        alerts.flagged_alerts(model, txns)


def test_every_run_logs_its_excluded_rows(spark, scratch, sf0001):
    txns = spark.read.parquet(os.path.join(sf0001, "card_txns.parquet"))
    target = os.path.join(scratch, "alerts")
    holes = txns.where(" OR ".join(f"{c} IS NULL OR isnan({c})" for c in FEATURES)).count()
    for _ in range(2):
        alerts.write_alert_table(spark, load_fixed_model(spark, sf0001, 1), txns, target)
    assert [(r["rows"], r["excluded"]) for r in alerts.read_runs(spark, target).collect()] == [(txns.count(), holes)] * 2


def test_dashboard_serves_the_alerts_of_the_upload(spark, scratch, sf0001):
    store = os.path.join(scratch, "dashboard")
    stored = uploads.dashboard_upload_run(spark, sf0001, store=store).collect()
    served = [json.loads(r["value"]) for r in spark.read.text(uploads.feed_path(store)).collect()]
    key = lambda r: (r["Time"], r["Amount"])
    assert sorted(map(key, served)) == sorted(map(key, stored))
    assert all(r["Prediction"] == 1.0 for r in served)


def test_published_messages_have_their_own_positions(spark, scratch, sf0001):
    topic = os.path.join(scratch, "topic")
    n = uploads.publish_upload(spark, sf0001, topic_dir=topic).count()
    assert n == spark.read.parquet(topic).select("partition", "offset").distinct().count() > 0
