"""Laws of the jobs over the generated tables (sf0.01, and the odd copy with nulls and repeats)."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F
from txnguard.operators.scoring import LinearRiskModel
from txnguard.plans import anomaly_jobs, history, scoring_jobs, training, uploads
from txnguard.schema import FEATURES, ID_COL
from txnguard.streaming import jobs as streams
from txnguard.streaming.decode import classify_messages


def test_stream_alerts_equal_batch_scoring(spark, sf001):
    streamed = {(r["partition"], r["offset"]): r for r in streams.stream_score(spark, sf001).collect()}
    model = scoring_jobs.load_fixed_model(spark, sf001, 1)
    classified = classify_messages(spark.read.parquet(os.path.join(sf001, "txn_messages.parquet")))
    prob = LinearRiskModel.probability_of(model.margin_col())
    batch = classified.filter("valid").filter(prob > model.threshold).select("partition", "offset").collect()
    assert set(streamed) == {(r["partition"], r["offset"]) for r in batch}
    quarantined = {(r["partition"], r["offset"]) for r in streams.stream_quarantine(spark, sf001).collect()}
    assert not (quarantined & set(streamed))
    n_invalid = classified.filter(~F.col("valid")).count()
    assert len(quarantined) == n_invalid


def test_batch_scoring_replaces_store_and_exports_csv(spark, sf001):
    first = scoring_jobs.batch_score_table(spark, sf001).count()
    second = scoring_jobs.batch_score_table(spark, sf001).count()
    assert first == second > 0
    lines = [r["line"] for r in scoring_jobs.csv_export_alerts(spark, sf001).collect()]
    assert lines.count("Time,Amount,Prediction") == 1 and len(lines) == first + 1
    feed = scoring_jobs.alert_feed(spark, sf001).collect()
    assert len(feed) == first and all(json.loads(r["record"])["Prediction"] == 1.0 for r in feed)


def test_upload_alerts_equal_stream_of_published_rows(spark, sf001):
    uid = uploads.latest_complete_upload(spark, sf001)
    direct = {r["line_no"] for r in uploads.upload_score(spark, sf001).filter(F.col("upload_id") == uid).collect()}
    served = {r["line_no"] for r in uploads.dashboard_upload_run(spark, sf001, upload_id=uid).collect()}
    assert direct == served


def test_rejected_upload_fails_naming_columns(spark, sf001):
    verdicts = uploads.upload_validation(spark, sf001).filter(~F.col("accepted")).collect()
    if not verdicts:
        pytest.skip("every upload is complete at this scale")
    with pytest.raises(ValueError, match=verdicts[0]["missing"].split(",")[0]):
        uploads.dashboard_upload_run(spark, sf001, upload_id=verdicts[0]["upload_id"])


def test_dedupe_and_sort_laws(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "card_txns.parquet"))
    deduped = history.dedupe_transactions(spark, sf001)
    assert deduped.count() == raw.select(ID_COL).distinct().count()
    positions = [r["position"] for r in history.sort_by_amount(spark, sf001).select("position").collect()]
    assert sorted(positions) == list(range(1, raw.count() + 1))


def test_recipe1_holdout(spark, sf001):
    out = training.holdout_metrics(spark, sf001).first()
    assert out["tp"] + out["fp"] + out["fn"] + out["tn"] == out["n_test"]
    n = training.labelled(spark, sf001).count()
    assert abs(out["n_test"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1
    assert 0.0 <= out["auc"] <= 1.0


def test_iforest_flag_count(spark, sf001):
    rows = anomaly_jobs.iforest_anomalies(spark, sf001).collect()
    n = len(rows)
    flagged = sum(r["Anomaly"] for r in rows)
    assert flagged == n - 1 - math.floor(0.95 * (n - 1))
    assert all(0 < r["anomaly_score"] <= 1 for r in rows)


def test_feature_importance_ranks(spark, sf001):
    ranked = scoring_jobs.feature_importance(spark, sf001).orderBy("rank").collect()
    assert len(ranked) == len(FEATURES)
    assert [r["Importance"] for r in ranked] == sorted((r["Importance"] for r in ranked), reverse=True)
